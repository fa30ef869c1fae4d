"""Jobs that load series into a typed table, merge them into the archive, or export them with SQL-safe headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.digests import DEFAULT_PART_SIZE, byte_count
from almanac.functions.labels import first_matching_label
from almanac.functions.series_text import CsvLayout, decode_utf8, header_series_id
from almanac.scaling.ordering import last_per_group
from almanac.schemas import OBJECT_KEYS
from almanac.series.archive import SERIES_MONTH_KEYS, get_latest_releases
from almanac.series.reading import get_latest_files, parse_files
from almanac.session import checkpoint, run_concurrently, spread
from almanac.sources.ledger import read_current_tables
from almanac.sources.line_blocks import LargeFiles
from almanac.sources.object_files import list_files, read_files, write_files
from almanac.sources.object_store import ObjectStore
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

IS_CSV = "endswith(object_key, '.csv')"
BYTE_ORDER_MARK = "X'EFBBBF'"

MERGE_ACTION_RULES = {
    "inserted": "in_target IS NULL",
    "kept": "in_source IS NULL",
    "unchanged": "new_value <=> old_value",
}

# All parsed rows for a file are stored in this one table, so reloading the file replaces them atomically.
# Partitioned by status: 'ok' holds the observations, while 'malformed' and 'bad_file' form the quarantine.
SERIES_LINES = Table(
    "series_lines",
    """bucket string, object_key string, line_no bigint, status string, series_id string, obs_date date,
    value decimal(18,4), corrupt_record string, reason string""",
    key=tuple(OBJECT_KEYS),
    partition_by=("status",),
)
LOAD_REPORTS = Table(
    "load_reports",
    """bucket string, object_key string, status string, series_id string, n_loaded bigint, n_null bigint,
    n_quarantined bigint, first_date date, last_date date, value_sum decimal(38,4)""",
    key=tuple(OBJECT_KEYS),
)
MERGED_SERIES = Table(
    "merged_series",
    "series_id string, month date, value decimal(18,4), old_value decimal(18,4), action string",
)
MERGE_QUARANTINE = Table(
    "merge_quarantine",
    "dataset_name string, asset_name string, download_id bigint, line_no bigint, status string, corrupt_record string",
    key=("download_id",),
)
DELIVERED_COPIES = Table(
    "delivered_copies",
    "bucket string, object_key string, new_header string, md5 string, size bigint, error string",
    key=tuple(OBJECT_KEYS),
)


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file in an object store folder as ``(bucket, object_key, content)``."""
    return read_files(list_files(spark, folder).filter(IS_CSV), folder)


def load_series_files(
    warehouse: Warehouse, files_df: DataFrame, large_files: LargeFiles | None = None
) -> DataFrame:
    """Load ``(bucket, object_key, content)`` rows and any large files into ``series_lines``, and report per file."""
    lines_df = _parse_with_error_reasons(files_df)
    if large_files is not None:
        lines_df = lines_df.unionByName(
            _parse_large_files(large_files), allowMissingColumns=True
        )
    reports_df = (
        warehouse.write(SERIES_LINES, lines_df)
        .groupBy(*OBJECT_KEYS, "series_id")
        .agg(
            F.expr("count(obs_date) AS n_loaded"),
            F.expr("count(obs_date) - count(value) AS n_null"),
            F.expr("count(corrupt_record) AS n_quarantined"),
            F.expr("min(obs_date) AS first_date"),
            F.expr("max(obs_date) AS last_date"),
            F.expr("sum(value) AS value_sum"),
        )
        .withColumn(
            "status", first_matching_label({"rejected": "series_id IS NULL"}, "loaded")
        )
    )
    return warehouse.write(LOAD_REPORTS, reports_df)


def _parse_with_error_reasons(files_df: DataFrame) -> DataFrame:
    file_error = F.when(F.octet_length("content") == 0, "empty_file").when(
        decode_utf8().isNull(), "invalid_utf8"
    )
    reason_sql = """CASE status WHEN 'bad_file' THEN coalesce(file_fault, 'wrong_header')
                            WHEN 'malformed' THEN 'malformed_line' END"""
    return parse_files(files_df.withColumn("file_fault", file_error)).withColumn(
        "reason", F.expr(reason_sql)
    )


def _parse_large_files(large_files: LargeFiles) -> DataFrame:
    """Parse large files block by block, producing the same rows as reading each file whole.

    The first pass counts lines per block and detects invalid UTF-8. The second parses each block with its file's
    header prepended. For a rejected file, only one block that reproduces the error is reread.
    """
    text = decode_utf8()
    is_first_block = F.col("start") == 0
    block_stats_df = large_files.read(large_files.blocks()).withColumns(
        {
            "invalid_at": F.when(text.isNull(), F.col("start")),
            "named": F.when(is_first_block, header_series_id(text)),
            "n_lines": F.regexp_count(text, F.lit("\n")),
        }
    )
    # The window processes one narrow row per block, about 130,000 rows per terabyte.
    file_window = Window.partitionBy(*OBJECT_KEYS)
    block_offsets_df = block_stats_df.select(
        *OBJECT_KEYS,
        "start",
        "end",
        F.min("invalid_at").over(file_window).alias("invalid_at"),
        F.max("named").over(file_window).alias("named"),
        (F.sum("n_lines").over(file_window.orderBy("start")) - F.col("n_lines")).alias(
            "lines_before"
        ),
    )
    is_valid_file = F.isnull("invalid_at") & F.isnotnull("named")
    blocks_df = large_files.read(
        block_offsets_df.filter(
            is_valid_file | F.expr("start = coalesce(invalid_at, 0)")
        )
    )

    needs_header = is_valid_file & ~is_first_block
    header = F.concat(F.lit(f"{CsvLayout.date_column},"), "named", F.lit("\r\n")).cast(
        "binary"
    )
    with_header_df = blocks_df.withColumn(
        "content",
        F.when(needs_header, F.concat(header, "content")).otherwise(F.col("content")),
    )
    return (
        _parse_with_error_reasons(with_header_df)
        .filter(~needs_header | (F.col("line_no") > 1))
        .withColumn(
            "line_no",
            F.col("line_no")
            + F.when(needs_header, F.col("lines_before") - 1).otherwise(0),
        )
    )


def read_loaded_observations(warehouse: Warehouse) -> DataFrame:
    """Read the typed observations from all loaded files, each with its source file and line number."""
    return (
        warehouse.read(SERIES_LINES)
        .filter("status = 'ok'")
        .drop("status", "corrupt_record", "reason")
    )


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Read the malformed lines and rejected files, each with its ``reason``."""
    return (
        warehouse.read(SERIES_LINES)
        .filter("status IN ('malformed', 'bad_file')")
        .drop("obs_date", "value")
    )


def merge_series_releases(
    warehouse: Warehouse, history_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    """Upsert the payloads' observations into the merged series table, which is initialized from the archive.

    Observations are deduplicated by series and month, keeping the last line of the latest download. The table is
    replaced in a single commit, so the previous version stays readable if the job is interrupted.
    """
    target_df = (
        warehouse.read(MERGED_SERIES)
        if warehouse.has_writes(MERGED_SERIES)
        else get_latest_releases(history_df)
    )
    lines_df = parse_files(checkpoint(payloads_df))
    valid_df = lines_df.filter("status = 'ok'").withColumn(
        "month", F.trunc("obs_date", "month")
    )
    source_df = last_per_group(
        valid_df, SERIES_MONTH_KEYS, "fetched_at", "download_id", "line_no"
    )
    merged_df = (
        target_df.selectExpr(
            *SERIES_MONTH_KEYS, "value AS old_value", "true AS in_target"
        )
        .join(
            source_df.selectExpr(
                *SERIES_MONTH_KEYS, "value AS new_value", "true AS in_source"
            ),
            SERIES_MONTH_KEYS,
            "full",
        )
        .withColumn("value", F.expr("if(in_source, new_value, old_value)"))
        .withColumn("action", first_matching_label(MERGE_ACTION_RULES, "updated"))
    )
    result_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(MERGED_SERIES, merged_df),
        lambda: warehouse.write(
            MERGE_QUARANTINE, lines_df.filter("status IN ('malformed', 'bad_file')")
        ),
    )
    return result_df


def with_sql_header(files_df: DataFrame) -> DataFrame:
    """Normalize the column names in each file's ``content`` to SQL identifiers, and add the result as ``new_header``.

    Bytes after the header are preserved. An empty or non-UTF-8 header is left unchanged, and ``new_header`` is null.
    """
    first_line_sql = (
        r"binary(substring_index(substring_index(string(content), '\n', 1), '\r', 1))"
    )
    header_without_bom = F.expr(
        f"if(startswith(first_line, {BYTE_ORDER_MARK}), substring(first_line, 4), first_line)"
    )
    sanitized_names_sql = "transform(split(header, ','), name -> lower(btrim(regexp_replace(name, '[^A-Za-z0-9]+', '_'), '_')))"
    identifiers_sql = f"""transform({sanitized_names_sql}, word ->
        CASE WHEN word = '' THEN 'col' WHEN word RLIKE '^[0-9]' THEN concat('col_', word) ELSE word END)"""
    return (
        files_df.withColumn("first_line", F.expr(first_line_sql))
        .withColumn("header", F.nullif(decode_utf8(header_without_bom), F.lit("")))
        .withColumn("new_header", F.expr(f"array_join({identifiers_sql}, ',')"))
        .withColumn(
            "content",
            F.expr(
                "coalesce(concat(binary(new_header), substring(content, octet_length(first_line) + 1)), content)"
            ),
        )
        .drop("first_line", "header")
    )


def normalize_csv_headers(
    warehouse: Warehouse, objects_df: DataFrame, large_files: LargeFiles | None = None
) -> DataFrame:
    """Copy every CSV object and any large files to ``<root>/delivery`` with SQL-safe column names.

    If any write fails, the remaining copies are still written before ``OSError`` is raised.
    """
    copies_df = with_sql_header(
        spread(objects_df.filter(IS_CSV).select(*OBJECT_KEYS, "content"), *OBJECT_KEYS)
    )
    checksummed_df = copies_df.withColumns(
        {"md5": F.md5("content"), "size": byte_count("content")}
    )
    write_results_df = write_files(checksummed_df, warehouse.path("delivery"))
    if large_files is not None:
        first_blocks_df = large_files.read(
            large_files.blocks().filter("start = 0")
        ).withColumn("n_replaced", byte_count("content"))
        large_results_df = large_files.copy(
            with_sql_header(first_blocks_df), warehouse.path("delivery")
        )
        write_results_df = write_results_df.unionByName(
            large_results_df.select(*write_results_df.columns)
        )
    delivered_df = warehouse.write(DELIVERED_COPIES, write_results_df)
    n_failed, sample_error = delivered_df.selectExpr(
        "count(error)", "min(concat(bucket, '/', object_key, ': ', error))"
    ).first()
    if n_failed:
        raise OSError(
            f"{n_failed} copies weren't written, such as {sample_error}. See the table {DELIVERED_COPIES.name}."
        )
    return delivered_df.drop("error")


@with_own_run_ids
def load_series_files_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    block_bytes: int = DEFAULT_PART_SIZE,
) -> DataFrame:
    """Load the object store's CSV files into a typed observation table, with a quarantine and a per-file report.

    Returns one row per file, with row counts and a control total. Observations and quarantined lines are written to
    the series_lines table, partitioned by status. Reloading a file replaces all its rows. Files larger than
    --block-bytes are split across tasks, with identical results.
    """
    warehouse = Warehouse.over(spark, data_dir, root, run_id, "stored_objects")
    return load_series_files(
        warehouse, *ObjectStore(warehouse).texts(IS_CSV, block_bytes)
    )


@with_own_run_ids
def merge_series_releases_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert the latest downloaded observations into the archived series, inserting new months and updating revised ones.

    Returns one row per series and month, with its action: inserted, updated, unchanged or kept (not in the source).
    No rows are deleted. Malformed lines and bad files are written to the merge_quarantine table.
    """
    history_df, downloads_df = read_current_tables(
        spark, data_dir, root, "series_history", "downloads"
    )
    return merge_series_releases(
        Warehouse(spark, root, run_id), history_df, get_latest_files(downloads_df)
    )


@with_own_run_ids
def normalize_csv_headers_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    block_bytes: int = DEFAULT_PART_SIZE,
) -> DataFrame:
    """Export copies of the CSV files with SQL-safe column names, preserving all other bytes.

    Returns one row per copy, with its new header and checksum. If a write fails, the job writes the remaining copies
    and then fails; errors are recorded in the delivered_copies table. For files larger than --block-bytes, only the
    first block is held in memory.
    """
    warehouse = Warehouse.over(spark, data_dir, root, run_id, "stored_objects")
    return normalize_csv_headers(
        warehouse, *ObjectStore(warehouse).texts(IS_CSV, block_bytes)
    )
