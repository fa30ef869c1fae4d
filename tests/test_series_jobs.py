"""Tests for the output of the series jobs. All input files, including the malformed ones, are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from almanac.series.archive import series_as_of_job
from almanac.series.comparing import (
    CLEARED_DATASETS,
    HELD_PAYLOADS,
    screen_payloads_job,
)
from almanac.series.extending import (
    HISTORY_ADDITIONS,
    QUARANTINED_LINES,
    extend_series_history_job,
)
from almanac.series.loading import (
    MERGE_QUARANTINE,
    load_series_files,
    read_loaded_observations,
    merge_series_releases_job,
    normalize_csv_headers,
    read_quarantined_lines,
    read_csv_files,
    with_sql_header,
)
from almanac.series.reading import read_series_job
from almanac.sources.inputs import read_table
from almanac.sources.ledger import read_current_table
from almanac.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    corrupt_content,
    make_dataset,
    make_download,
    read_all_files,
    make_input_df,
    friday_of_week,
    restart_until_done,
    collect_sorted_rows,
    settings,
    get_shuffle_keys,
    stored,
    write_tables,
)


def test_read_series_supports_custom_column_names_and_null_tokens(spark, inputs):
    lines = b"\n2024-01-01,-999\n2024-02-01,n.a.\n2024-03-01,-999.5\n2024-04-01,.\n2024-05-01,nxax\n"
    headers = {"own": b"day (UTC),A+B", "other": b"day (UTC),AAB", "usual": b"DATE,A+B"}
    data_dir = inputs(
        [make_download("a", name, header + lines) for name, header in headers.items()]
    )
    parsed_df = read_series_job(
        spark,
        data_dir,
        date_column="day (UTC)",
        value_column="A+B",
        null_tokens=["-999", "n.a."],
    )
    assert collect_sorted_rows(
        parsed_df, "asset_name", "line_no", "status", "value"
    ) == [
        ("other", 1, "bad_file", None),
        ("own", 2, "ok", None),
        ("own", 3, "ok", None),
        ("own", 4, "ok", Decimal("-999.5")),
        ("own", 5, "malformed", None),
        ("own", 6, "malformed", None),
        ("usual", 1, "bad_file", None),
    ]
    strict_df = read_series_job(spark, data_dir, null_tokens=[]).filter("status = 'ok'")
    assert collect_sorted_rows(strict_df, "asset_name", "value") == [
        ("usual", Decimal("-999.5")),
        ("usual", Decimal("-999")),
    ]


def test_reloading_a_file_replaces_all_its_rows(spark, root, tmp_path):
    bucket = tmp_path / "store" / "main"
    bucket.mkdir(parents=True)

    def write_and_load(files):
        for name, content in files.items():
            (bucket / name).write_bytes(content)
        warehouse = Warehouse(spark, root)
        load_series_files(warehouse, read_csv_files(spark, str(bucket.parent)))
        assert files.items() <= read_all_files(bucket).items()
        return (
            collect_sorted_rows(
                read_loaded_observations(warehouse), "object_key", "obs_date", "value"
            ),
            collect_sorted_rows(
                read_quarantined_lines(warehouse), "object_key", "line_no", "reason"
            ),
        )

    readable_files = {
        "_a.csv": b"DATE,A\r\n1960-01-01,1.5\r\nbad,7\r\n",
        "b.csv": b"DATE,B\n1960-02-01,.",
    }
    assert write_and_load({**readable_files, "c.csv": b"", "d.CSV": b""}) == (
        [
            ("_a.csv", date(1960, 1, 1), Decimal("1.5")),
            ("b.csv", date(1960, 2, 1), None),
        ],
        [("_a.csv", 3, "malformed_line"), ("c.csv", 1, "empty_file")],
    )
    assert write_and_load(
        {"_a.csv": b"DATE,A\n", "b.csv": b"<html>", "c.csv": b"DATE,C\n\xff"}
    ) == (
        [],
        [("b.csv", 1, "wrong_header"), ("c.csv", 1, "invalid_utf8")],
    )


def test_release_merge_is_idempotent(spark, root, awkward_dir):
    first_df = merge_series_releases_job(spark, awkward_dir, root)
    quarantined_rows = collect_sorted_rows(
        Warehouse(spark, root).read(MERGE_QUARANTINE),
        "status",
        "download_id",
        "line_no",
    )
    second_df = merge_series_releases_job(spark, awkward_dir, root)

    assert collect_sorted_rows(
        second_df, "series_id", "month", "value"
    ) == collect_sorted_rows(first_df, "series_id", "month", "value")
    assert set(collect_sorted_rows(second_df, "action")) == {("kept",), ("unchanged",)}
    assert {status for status, *_ in quarantined_rows} == {"bad_file", "malformed"}
    assert Warehouse(spark, root).read(MERGE_QUARANTINE).count() == len(
        quarantined_rows
    )


def test_one_invalid_payload_blocks_its_dataset(spark, root, tmp_path):
    complete = b"DATE,A\n2020-01-01,1\n2020-02-01,2\n"
    truncated = b"DATE,A\n2020-01-01,1\n2020-0"
    tables = {
        "dataset_catalog": [make_dataset("a"), make_dataset("b")],
        "downloads": [
            make_download("a", "x", truncated),
            make_download("a", "y", complete),
            make_download("b", "x", complete),
        ],
        "stored_objects": [stored("a/dataset/x.csv", complete)],
    }
    screen_payloads_job(spark, write_tables(tmp_path / "in", tables), root)
    warehouse = Warehouse(spark, root)
    assert collect_sorted_rows(warehouse.read(HELD_PAYLOADS), "verdict", "content") == [
        ("shrunk", truncated)
    ]
    assert collect_sorted_rows(warehouse.read(CLEARED_DATASETS)) == [("b",)]


def test_delivered_copies_differ_only_in_their_header(spark, root):
    originals = {
        "a.csv": b"\xef\xbb\xbfDATE,1st Value,\r\nA B,\xff",
        "b.csv": b"\xff\n1",
        "c.bin": b"DATE",
    }
    normalize_csv_headers(
        Warehouse(spark, root),
        make_input_df(
            spark, "stored_objects", [stored(*file) for file in originals.items()]
        ),
    )
    assert read_all_files(Path(root, "delivery", "main")) == {
        "a.csv": b"date,col_1st_value,col\r\nA B,\xff",
        "b.csv": b"\xff\n1",
    }


def test_header_normalization_is_idempotent(spark, awkward_dir):
    normalized_df = with_sql_header(read_table(spark, awkward_dir, "stored_objects"))
    assert_same_rows(with_sql_header(normalized_df), normalized_df)


def test_delivery_failure_raises_after_other_copies_are_written(spark, root):
    Path(root, "delivery/main/x.csv").mkdir(parents=True)
    objects_df = make_input_df(
        spark, "stored_objects", [stored("x.csv", b"X"), stored("y.csv", b"Y")]
    )
    with pytest.raises(OSError, match="1 copies weren't written, such as main/x.csv"):
        normalize_csv_headers(Warehouse(spark, root), objects_df)
    assert read_all_files(Path(root, "delivery")) == {"main/y.csv": b"y"}


def test_history_is_appended_exactly_once_and_visible_to_reports(spark, root, tmp_path):
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    files = [
        b"2020-01-01,1.0",
        b"2020-01-01,2\n2020-02-15,5\nbad",
        b"2020-02-01,.",
        b"2020-01-01,1\n2020-02-01,",
    ]
    history_row = {
        "obs_id": 7,
        "dataset_name": "a",
        "series_id": "S",
        "released_on": friday_of_week(-9),
        "obs_date": january,
    }
    tables = {
        "downloads": [
            make_download("a", "x", b"DATE,S\n" + lines, week)
            for week, lines in enumerate(files)
        ],
        "series_history": [{**history_row, "value": Decimal(1)}],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    added_df = restart_until_done(
        lambda: extend_series_history_job(spark, data_dir, root, "first")
    )
    assert collect_sorted_rows(
        added_df, "month", "released_on", "value", "old_value", "kind"
    ) == [
        (january, friday_of_week(1), 2, 1, "restated"),
        (january, friday_of_week(3), 1, 2, "restated"),
        (february, friday_of_week(1), 5, None, "new"),
        (february, friday_of_week(2), None, 5, "withdrawn"),
    ]
    assert extend_series_history_job(spark, data_dir, root).isEmpty()
    obs_ids = collect_sorted_rows(
        read_current_table(spark, data_dir, root, "series_history"), "obs_id"
    )
    assert obs_ids[0] == (7,) and len(set(obs_ids)) == len(obs_ids) == 5
    assert collect_sorted_rows(
        series_as_of_job(spark, data_dir, root, friday_of_week(1)), "value"
    ) == [(2,), (5,)]
    assert collect_sorted_rows(
        Warehouse(spark, root).read(QUARANTINED_LINES), "corrupt_record"
    ) == [("bad",)]


def test_history_job_reads_incrementally_and_reprocesses_series_with_late_data(
    spark, root, tmp_path
):
    downloads_dir = tmp_path / "in" / "downloads.parquet"
    downloads_dir.mkdir(parents=True)

    def add_files_and_run(**files):
        for name, rows in files.items():
            pq.write_table(
                make_arrow_table("downloads", rows), downloads_dir / f"{name}.parquet"
            )
        added_df = extend_series_history_job(spark, str(downloads_dir.parent), root)
        return collect_sorted_rows(
            added_df, "series_id", "released_on", "value", "old_value"
        )

    def make_weekly_downloads(series_id, value, weeks, **overrides):
        content = f"DATE,{series_id}\n2020-01-01,{value}\nbad\n".encode()
        return [
            make_download("a", series_id, content, week, **overrides) for week in weeks
        ]

    initial_rows = add_files_and_run(
        quiet=make_weekly_downloads("Q", 1, [0, 1]),
        busy=make_weekly_downloads("B", 1, [0, 1, 60], attempt=2),
    )
    assert initial_rows == [
        ("B", friday_of_week(0), 1, None),
        ("Q", friday_of_week(0), 1, None),
    ]
    corrupt_content(downloads_dir / "quiet.parquet")
    assert add_files_and_run(late=make_weekly_downloads("B", 2, [1])) == [
        ("B", friday_of_week(1), 2, 1),
        ("B", friday_of_week(60), 1, 2),
    ]
    for name in ("busy", "late"):
        corrupt_content(downloads_dir / f"{name}.parquet")
    assert add_files_and_run() == []
    assert add_files_and_run(
        newest=make_weekly_downloads("Q", 1, [2]) + make_weekly_downloads("Q", 3, [3])
    ) == [("Q", friday_of_week(3), 3, 1)]
    assert (
        collect_sorted_rows(
            Warehouse(spark, root).read(QUARANTINED_LINES), "corrupt_record"
        )
        == [("bad",)] * 8
    )


def test_history_job_does_not_materialize_or_shuffle_parsed_lines(
    spark, root, inputs, monkeypatch
):
    shuffle_keys = set()
    original_write = Warehouse.write

    def record_shuffles_and_write(warehouse, table, df, step=""):
        if table == HISTORY_ADDITIONS:
            shuffle_keys.update(get_shuffle_keys(df))
        return original_write(warehouse, table, df, step)

    monkeypatch.setattr(Warehouse, "write", record_shuffles_and_write)
    downloads = [
        make_download(
            "a", "x", f"DATE,S\n2020-01-01,1\n2020-02-01,{week}\n".encode(), week
        )
        for week in (0, 1)
    ]
    added_df = extend_series_history_job(spark, inputs(downloads), root)
    assert collect_sorted_rows(added_df, "kind") == [("new",), ("new",), ("restated",)]
    assert "content" in shuffle_keys and not {"line_no", "is_delivered"} & shuffle_keys


def test_history_job_handles_series_too_large_for_one_task(spark, root, inputs):
    downloads = [
        make_download("a", str(n), f"DATE,BIG\n2020-01-01,{n}\n".encode(), n % 2)
        for n in range(10)
    ]
    downloads += [make_download("b", "x", b"DATE,SMALL\n2020-01-01,1\n")] * 2
    with settings(spark, {"spark.almanac.seriesBytesPerTask": "100"}):
        added_df = extend_series_history_job(spark, inputs(downloads), root)
    assert collect_sorted_rows(
        added_df, "series_id", "released_on", "value", "old_value"
    ) == [
        ("BIG", friday_of_week(0), 8, None),
        ("BIG", friday_of_week(1), 9, 8),
        ("SMALL", friday_of_week(0), 1, None),
    ]
