"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, time, timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from almanac.scaling.joins import BROADCAST_BYTES_SETTING
from almanac.scaling.ordering import GROUP_ROWS_SETTING
from almanac.schemas import SCHEMAS
from almanac.sources.ledger import REVISIONS
from almanac.sources.snapshots import SnapshotStore
from almanac.sources.warehouse import Warehouse

Row = dict[str, Any]
FIRST_FRIDAY = date(2024, 1, 5)
_id_counter = count(1)

# Force the large-data code paths on small tables: treat every group as skewed and disable broadcast joins.
LARGE_DATA_CONF = {
    GROUP_ROWS_SETTING: "0",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Make a test's few import jobs share files, as they would in a large run.
SHARED_FILES_CONF = {"spark.almanac.maxJobFiles": "0"}


def get_sample_tables_dir(name: str) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / name


def make_arrow_table(name: str, rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_table(directory: Path, name: str, rows: Iterable[Row]) -> None:
    pq.write_table(make_arrow_table(name, rows), directory / f"{name}.parquet")


def write_tables(directory: Path, tables: Mapping[str, Iterable[Row]]) -> str:
    """Write all input tables to a directory; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(directory, name, tables.get(name, ()))
    return str(directory)


def corrupt_content(file: Path) -> None:
    """Corrupt a Parquet file's ``content`` column so that any job reading the column fails."""
    metadata = pq.read_metadata(file)
    data = bytearray(file.read_bytes())
    column = metadata.row_group(0).column(metadata.schema.names.index("content"))
    start = column.dictionary_page_offset or column.data_page_offset
    data[start : start + column.total_compressed_size] = (
        b"\xff" * column.total_compressed_size
    )
    file.write_bytes(data)


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    # Disable spilling so that a runaway query fails instead of filling the disk.
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (value is None, value) for value in row if not isinstance(value, (float, list))
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or all(map(_is_close, row, other)), f"{row} is not {other}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in table.schema
    ]


def _is_close(value: Any, other: Any) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_shuffle_keys(df: DataFrame) -> set[str]:
    exchanges = re.findall(
        r"\(\d+\) \w*Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df, "formatted")
    )
    return {
        column.partition("#")[0]
        for columns in exchanges
        for column in columns.split(", ")
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def dying_before(is_fatal: Callable[[str], bool]) -> Iterator[None]:
    """Simulate a crash before any Parquet write whose output path satisfies ``is_fatal``."""
    original_write = DataFrameWriter.parquet

    def write_or_crash(writer: DataFrameWriter, path: str, **options: Any) -> None:
        if is_fatal(path):
            raise Stopped(path)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", write_or_crash):
        yield


def crash_before_write(table: str, job: Callable[[], DataFrame]) -> None:
    """Run a job and crash it just before its first write to ``table``."""
    with dying_before(lambda path: f"/{table}/" in path), pytest.raises(Stopped):
        job()


def crash_before_commit(table: str, job: Callable[[], DataFrame]) -> None:
    """Run a job and crash it after the tasks writing ``table`` finish, but before the write is committed."""
    original_write = DataFrameWriter.parquet

    def write_or_crash(writer: DataFrameWriter, path: str, **options: Any) -> None:
        if f"/{table}/" in path:
            original_write(
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
                ),
                path,
                **options,
            )
            raise Stopped(path)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", write_or_crash), pytest.raises(
        Stopped
    ):
        job()


def restart_until_done(
    job: Callable[[], DataFrame], writes_per_life: int = 1
) -> DataFrame:
    """Retry a job until it completes, crashing any attempt that needs more than ``writes_per_life`` writes."""
    for attempt in range(100):
        write_counter = count()
        try:
            with dying_before(lambda _: next(write_counter) >= writes_per_life):
                result = job()
        except (Stopped, StreamingQueryException) as error:
            if "Stopped" not in repr(error) + str(error):
                raise
        else:
            assert attempt > 0, "the job was never stopped"
            return result
    raise AssertionError("the job makes no progress")


def read_all_files(directory: Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(directory)): file.read_bytes()
        for file in directory.rglob("*")
        if file.is_file()
    }


def read_finalized_snapshots(warehouse: Warehouse) -> list[dict[str, bytes]]:
    """Return the files of each finalized revision, oldest revision first."""
    files_df = (
        SnapshotStore(warehouse)
        .files()
        .join(warehouse.read(REVISIONS).where("finalized"), "revision_id")
    )
    snapshots: dict[str, dict[str, bytes]] = {}
    for _, revision_id, key, content in collect_sorted_rows(
        files_df, "created_at", "revision_id", "object_key", "content"
    ):
        assert key not in snapshots.setdefault(
            revision_id, {}
        ), f"{key} was copied twice"
        snapshots[revision_id][key] = content
    return list(snapshots.values())


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def multipart(content: bytes, part_size: int = 8 * 1024 * 1024) -> str:
    part_digests = [
        md5(content[start : start + part_size])
        for start in range(0, len(content), part_size)
    ]
    return f"{md5(bytes.fromhex(''.join(part_digests)))}-{len(part_digests)}"


def friday_of_week(week: int) -> date:
    return FIRST_FRIDAY + timedelta(weeks=week)


def at(week: int, seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after the scheduled start of the given week's run."""
    return datetime.combine(friday_of_week(week), time(7, 45), UTC) + timedelta(
        seconds=seconds
    )


def make_dataset(name: str, **changes: Any) -> Row:
    return {
        "dataset_name": name,
        "bucket": "main",
        "data_set_arn": f"arn:x/{name}",
        "product_id": "p",
        **changes,
    }


def make_product(product_id: str = "p") -> Row:
    return {
        "product_id": product_id,
        "entity_identifier": f"{product_id}@1",
        "entity_type": "Product",
    }


def make_download(
    dataset_name: str,
    asset_name: str,
    content: bytes | None,
    week: int = 0,
    **changes: Any,
) -> Row:
    return {
        "download_id": next(_id_counter),
        "dataset_name": dataset_name,
        "asset_name": asset_name,
        "run_date": friday_of_week(week),
        "attempt": 1,
        "fetched_at": at(week),
        "received_at": at(week, 60),
        "content": content,
        **changes,
    }


def stored(key: str, content: bytes, **changes: Any) -> Row:
    return {
        "object_key": key,
        "bucket": "main",
        "etag": f'"{md5(content)}"',
        "size": len(content),
        "modified_at": at(-1),
        "content": content,
        **changes,
    }


def make_import_job(job_id: str, revision_id: str, *keys: str) -> Row:
    assets = [{"bucket": "main", "object_key": key} for key in keys]
    return {
        "job_id": job_id,
        "revision_id": revision_id,
        "started_at": at(0),
        "assets": assets,
    }


def make_change_set(revision_id: str, week: int = 0, **changes: Any) -> Row:
    return {
        "revision_id": revision_id,
        "change_set_id": "c",
        "requested_at": at(week),
        **changes,
    }


def revision(revision_id: str, dataset_name: str, week: int = 0, **changes: Any) -> Row:
    return {
        "revision_id": revision_id,
        "dataset_name": dataset_name,
        "revision_arn": f"arn:x/{dataset_name}/revisions/{revision_id}",
        "product_id": "p",
        "created_at": at(week),
        "finalized": True,
        **changes,
    }
