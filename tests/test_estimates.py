"""Check sketch and sample estimates against exact values."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from almanac.reports.sketches import (
    DAILY_SKETCHES,
    approx_distinct_contents_job,
    estimate_distinct_counts,
)
from almanac.reports.store import (
    AUDIT_SAMPLE,
    draw_audit_sample,
    sample_store_audit_job,
)
from almanac.sources.inputs import read_table
from almanac.sources.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_CONF,
    friday_of_week,
    md5,
    multipart,
    collect_sorted_rows,
    run_sql,
    get_sample_tables_dir,
    settings,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return (
        awkward_dir
        if request.param == "awkward"
        else str(get_sample_tables_dir("sf0.1"))
    )


def test_distinct_counts_are_within_five_percent(spark, root, data_dir):
    query = "SELECT run_date, md5(content), dataset_name, asset_name FROM downloads WHERE content IS NOT NULL"
    downloads = collect_sorted_rows(run_sql(query, data_dir))

    def count_distinct(start_date, end_date):
        rows = [row for row in downloads if start_date <= row[0] <= end_date]
        return len({row[1] for row in rows}), len({row[2:] for row in rows})

    estimates = collect_sorted_rows(approx_distinct_contents_job(spark, data_dir, root))
    assert [day for day, *_ in estimates] == sorted({row[0] for row in downloads})
    for day, *counts in estimates:
        assert counts == pytest.approx(
            [*count_distinct(day, day), count_distinct(downloads[0][0], day)[0]],
            rel=0.05,
            abs=2,
        )
    range_estimates = estimate_distinct_counts(
        Warehouse(spark, root).read(DAILY_SKETCHES),
        friday_of_week(7),
        friday_of_week(11),
    )
    assert tuple(range_estimates.first()) == pytest.approx(
        count_distinct(friday_of_week(7), friday_of_week(11)), rel=0.05, abs=2
    )


def test_audit_draws_unbiased_ten_percent_sample_per_bucket(spark, root, data_dir):
    etag_mismatches = defaultdict(dict)
    objects = run_sql(
        "SELECT bucket, object_key, etag, content FROM stored_objects", data_dir
    )
    for bucket, key, etag, content in collect_sorted_rows(objects):
        etag_mismatches[bucket][key] = etag[1:-1] not in (
            md5(content),
            multipart(content),
        )

    report = collect_sorted_rows(sample_store_audit_job(spark, data_dir, root))
    assert [row[:3] for row in report] == sorted(
        (bucket, len(keys), math.ceil(len(keys) / 10))
        for bucket, keys in etag_mismatches.items()
    )
    for bucket, n_objects, n_sampled, n_faulty, fault_rate in report:
        expected = sum(etag_mismatches[bucket].values()) / n_objects * n_sampled
        assert abs(n_faulty - expected) <= 3 + 5 * math.sqrt(expected)
        assert fault_rate == n_faulty / n_sampled
    for bucket, key, is_faulty, _ in collect_sorted_rows(
        Warehouse(spark, root).read(AUDIT_SAMPLE)
    ):
        assert is_faulty == etag_mismatches[bucket].pop(key)


def test_audit_sample_depends_only_on_seed(spark, awkward_dir):
    objects = read_table(spark, awkward_dir, "stored_objects")
    sample = collect_sorted_rows(draw_audit_sample(objects, 10, seed=1))
    assert collect_sorted_rows(draw_audit_sample(objects, 10, seed=2)) != sample
    with settings(spark, LARGE_DATA_CONF):
        assert (
            collect_sorted_rows(
                draw_audit_sample(objects.repartition(5, F.md5("content")), 10, seed=1)
            )
            == sample
        )
