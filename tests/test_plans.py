"""Tests for physical plan properties whose effects are only visible at scale."""

import re

import pytest

from almanac.cli import find_jobs
from tests.support import (
    LARGE_DATA_CONF,
    make_dataset,
    make_download,
    get_query_plan,
    collect_sorted_rows,
    settings,
    get_shuffle_keys,
    write_tables,
)

JOBS = find_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "approx_fetch_quantiles",
        "asset_freshness",
        "asset_version_history",
        "check_series_names",
        "fetch_outage_streaks",
        "fingerprint_md5",
        "fingerprint_multipart",
        "source_reliability",
    ],
)
@pytest.mark.parametrize("mode", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_file_metric_jobs_do_not_shuffle_content(spark, awkward_dir, name, mode):
    with settings(spark, mode):
        shuffled_columns = get_shuffle_keys(JOBS[name](spark, awkward_dir))
    assert shuffled_columns and not {"content", "text"} & shuffled_columns


@pytest.mark.parametrize(
    "name", ["missed_runs", "reconcile_store_with_sources", "storage_usage_rollup"]
)
def test_metadata_only_jobs_prune_content_column(spark, awkward_dir, name):
    assert "content:binary" not in get_query_plan(
        JOBS[name](spark, awkward_dir), "formatted"
    )


@pytest.mark.parametrize("name", ["series_as_of", "series_coverage_break"])
def test_release_date_filter_is_pushed_down(spark, awkward_dir, name):
    assert "LessThanOrEqual(released_on" in get_query_plan(
        JOBS[name](spark, awkward_dir), "formatted"
    )


@pytest.mark.parametrize("name", ["read_series"])
def test_latest_run_filter_is_pushed_down_regardless_of_run_age(spark, tmp_path, name):
    downloads = [
        make_download("dormant", "x", b"", week=-52),
        *(make_download("busy", "x", b"", week) for week in (-1, 0)),
    ]
    tables = {
        "dataset_catalog": [make_dataset("dormant"), make_dataset("busy")],
        "downloads": downloads,
    }
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        result = JOBS[name](spark, write_tables(tmp_path, tables))
        [pushed_filters] = re.findall(
            r"PushedFilters: (.*)\nReadSchema: .*content:binary",
            get_query_plan(result, "formatted"),
        )
    assert re.findall(r"EqualTo\(run_date,(.*?)\)", pushed_filters) == [
        "2023-01-06",
        "2024-01-05",
    ]
    assert (
        f"GreaterThanOrEqual(download_id,{downloads[-1]['download_id']})"
        in pushed_filters
    )
    assert collect_sorted_rows(result, "dataset_name") == [("busy",), ("dormant",)]
