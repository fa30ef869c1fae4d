"""Streaming jobs must produce the same tables regardless of batch boundaries, input order and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from almanac.cli import find_jobs
from almanac.sources.inputs import read_stream
from almanac.sources.ledger import DOWNLOADS
from almanac.sources.warehouse import Warehouse
from almanac.streaming.downloads import (
    ASSET_INDEX,
    COUNTED_TRIES,
    CURRENT_SERIES,
    ERROR_RATES,
    FAILED_TRIES,
    LATE_TRIES,
    UNUSABLE_SNAPSHOTS,
    stream_fetch_error_rates_job,
    stream_object_index,
    stream_series_table_job,
)
from almanac.streaming.imports import (
    JOB_STATES,
    POLLS,
    STALLED_JOBS,
    stream_stalled_jobs_job,
)
from tests.support import (
    make_arrow_table,
    at,
    make_download,
    make_input_df,
    make_import_job,
    collect_sorted_rows,
    crash_before_commit,
)


def add_stream_file(data_dir, table_name, arrow_table):
    """Atomically add a Parquet file to an input table, with a later modification time than its existing files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_arriving"
    pq.write_table(arrow_table, temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(table_dir / f"{file_index}.parquet")


def test_uncommitted_write_is_ignored_and_its_retry_is_counted(spark, root, tmp_path):
    add_stream_file(tmp_path, "downloads", make_arrow_table("downloads", []))
    warehouse = Warehouse(spark, f"{root} 50% [é]", "fetch")

    def write_downloads(*contents):
        return warehouse.write(
            DOWNLOADS,
            make_input_df(
                spark,
                "downloads",
                [make_download("a", "x", content) for content in contents],
            ),
        )

    crash_before_commit("downloads", lambda: write_downloads(None, None, None))
    assert stream_fetch_error_rates_job(spark, str(tmp_path), warehouse.root).isEmpty()
    write_downloads(None, b"")
    rates_df = stream_fetch_error_rates_job(spark, str(tmp_path), warehouse.root)
    assert collect_sorted_rows(rates_df, "window_start", "n_tries", "n_failed") == [
        (at(0), 2, 1)
    ]


def test_running_stream_keeps_its_table_up_to_date(spark, root, tmp_path, monkeypatch):
    monkeypatch.setattr("almanac.sources.warehouse.MAX_PENDING_UPSERTS", 1)
    warehouse = Warehouse(spark, root)
    add_stream_file(
        tmp_path,
        "downloads",
        make_arrow_table("downloads", [make_download("a", "quiet", b"")]),
    )
    query = stream_object_index(
        warehouse, read_stream(spark, str(tmp_path), "downloads"), interval="1 second"
    )

    def ingest_and_read_index(content, week):
        add_stream_file(
            tmp_path,
            "downloads",
            make_arrow_table("downloads", [make_download("a", "x", content, week)]),
        )
        # Call twice: the first call may return after a file listing that started before this file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_rows(
            warehouse.read(ASSET_INDEX), "asset_name", "size", "failures_since"
        )

    try:
        assert ingest_and_read_index(None, week=1) == [("quiet", 0, 0), ("x", None, 1)]
        assert ingest_and_read_index(b"late", week=0) == [("quiet", 0, 0), ("x", 4, 1)]
        assert ingest_and_read_index(b"newest", week=2) == [
            ("quiet", 0, 0),
            ("x", 6, 0),
        ]
    finally:
        query.stop()


def test_stalled_job_alert_is_retracted_by_late_poll(spark, root, tmp_path):
    def ingest_and_get_alerts(job_id, seconds, state):
        poll = {
            "job_id": job_id,
            "seq": seconds,
            "observed_at": at(0, seconds),
            "state": state,
        }
        add_stream_file(tmp_path, "job_events", make_arrow_table("job_events", [poll]))
        return collect_sorted_rows(
            stream_stalled_jobs_job(spark, str(tmp_path), root), "job_id"
        )

    assert ingest_and_get_alerts("silent", 0, "WAITING") == []
    assert ingest_and_get_alerts("other", 901, "WAITING") == [("silent",)]
    assert ingest_and_get_alerts("silent", 900, "COMPLETED") == []


def test_number_of_directories_read_per_batch_is_bounded(
    spark, root, tmp_path, monkeypatch
):
    monkeypatch.setattr("almanac.sources.warehouse.MAX_PENDING_UPSERTS", 2)
    polls = [
        {"job_id": str(week), "seq": 1, "observed_at": at(week), "state": "WAITING"}
        for week in range(9)
    ]
    for poll in [*polls, {**polls[0], "seq": 2, "state": "COMPLETED"}]:
        add_stream_file(tmp_path, "job_events", make_arrow_table("job_events", [poll]))
    path_counts = []
    original_read = DataFrameReader.parquet

    def count_and_read(reader, *paths):
        path_counts.append(len(paths))
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", count_and_read)
    alerts_df = stream_stalled_jobs_job(spark, str(tmp_path), root, files_per_batch=1)
    assert collect_sorted_rows(alerts_df, "job_id") == [
        (str(week),) for week in range(1, 8)
    ]
    assert max(path_counts) <= 3 < Warehouse(spark, root).version(POLLS)
    upsert_files = Path(root, STALLED_JOBS.name).glob("*~delta~*/*.parquet")
    assert (
        sum(pq.read_metadata(file).num_rows for file in upsert_files) == 9
    ), "alerts that didn't change were rewritten"


def test_error_rates_batch_prunes_unaffected_week_partitions(spark, root, tmp_path):
    def ingest_and_get_rates(*downloads):
        add_stream_file(tmp_path, "downloads", make_arrow_table("downloads", downloads))
        return stream_fetch_error_rates_job(spark, str(tmp_path), root)

    duplicate_download = make_download("a", "x", b"", week=2)
    ingest_and_get_rates(make_download("a", "x", None), duplicate_download)
    first_week_files = {
        file: file.read_bytes()
        for table in (ERROR_RATES, COUNTED_TRIES)
        for file in Path(root, table.name).glob("*/week=2024-01-01/*.parquet")
    }
    assert len(first_week_files) == 2
    # Temporarily corrupt these files so the next batch fails if it reads them.
    for file, content in first_week_files.items():
        file.write_bytes(bytes(len(content)))
    rates_df = ingest_and_get_rates(
        duplicate_download, make_download("a", "y", None, week=2)
    )
    for file, content in first_week_files.items():
        file.write_bytes(content)
    assert collect_sorted_rows(rates_df, "n_tries", "n_failed", "failure_rate") == [
        (1, 1, 1.0),
        (2, 1, 0.5),
    ]


@pytest.mark.parametrize(
    ("name", "table", "columns", "expected"),
    [
        (
            "stream_object_index",
            FAILED_TRIES,
            ["asset_name", "failures_since"],
            [("0", 1), ("5", 1)],
        ),
        ("stream_series_table", CURRENT_SERIES, ["series_id"], [("S0",), ("S5",)]),
        (
            "stream_revision_progress",
            JOB_STATES,
            ["revision_id", "status"],
            [("0", "ready"), ("5", "ready")],
        ),
    ],
)
def test_batch_does_not_read_state_of_inactive_keys(
    spark, root, tmp_path, name, table, columns, expected
):
    def ingest_week_and_run(week):
        key = str(week)
        csv_content = f"DATE,S{week}\n2020-01-01,1\n".encode()
        new_rows_by_table = {
            "downloads": [
                make_download("a", key, csv_content, week),
                make_download("a", key, None, week),
            ],
            "import_jobs": [{**make_import_job(key, key), "started_at": at(week)}],
            "job_events": [
                {"job_id": key, "seq": 1, "observed_at": at(week), "state": "COMPLETED"}
            ],
        }
        for table_name, rows in new_rows_by_table.items():
            add_stream_file(tmp_path, table_name, make_arrow_table(table_name, rows))
        return find_jobs()[name](spark, str(tmp_path), root)

    ingest_week_and_run(0)
    state_files = {
        file: file.read_bytes() for file in Path(root, table.name).rglob("*.parquet")
    }
    assert state_files
    # Temporarily corrupt these files so the next batch fails if it reads them.
    for file, content in state_files.items():
        file.write_bytes(bytes(len(content)))
    result_df = ingest_week_and_run(5)
    for file, content in state_files.items():
        file.write_bytes(content)
    assert collect_sorted_rows(result_df, *columns) == expected


def test_late_and_invalid_rows_are_quarantined(spark, root, tmp_path):
    late_download = make_download("a", "x", None, received_at=at(1, 1))
    invalid_download = make_download("a", "y", b"DATE,A\n")
    add_stream_file(
        tmp_path,
        "downloads",
        make_arrow_table("downloads", [late_download, invalid_download] * 2),
    )
    stream_fetch_error_rates_job(spark, str(tmp_path), root)
    stream_series_table_job(spark, str(tmp_path), root)
    warehouse = Warehouse(spark, root)
    assert collect_sorted_rows(warehouse.read(LATE_TRIES), "download_id") == [
        (late_download["download_id"],)
    ]
    assert collect_sorted_rows(warehouse.read(UNUSABLE_SNAPSHOTS)) == [
        (invalid_download["download_id"], "no_rows", b"DATE,A\n")
    ]
