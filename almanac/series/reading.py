"""Parse downloaded files into typed observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.series_text import (
    CsvLayout,
    decode_utf8,
    has_value,
    header_series_id,
    is_observation,
    observation_date,
    observation_value,
    split_lines,
)
from almanac.operators.payloads import get_latest_payloads
from almanac.schemas import ASSET_KEYS
from almanac.sources.ledger import read_current_table

LINE_COLUMNS = ["line_no", "status", "series_id", "obs_date", "value", "corrupt_record"]


def get_latest_files(downloads_df: DataFrame) -> DataFrame:
    """Return the successfully downloaded files from each dataset's latest run."""
    return (
        get_latest_payloads(downloads_df)
        .filter("NOT failed")
        .select(*ASSET_KEYS, "fetched_at", "download_id", "content")
    )


def decode_files(files_df: DataFrame, layout: CsvLayout = CsvLayout()) -> DataFrame:
    """Replace ``content`` with ``series_id`` and ``text``. Both are null for invalid UTF-8 or a missing header."""
    decoded_df = files_df.withColumn("text", decode_utf8()).withColumn(
        "series_id", header_series_id("text", layout)
    )
    return decoded_df.withColumn(
        "text", F.expr("CASE WHEN series_id IS NOT NULL THEN text END")
    ).drop("content")


def parse_files(files_df: DataFrame, layout: CsvLayout = CsvLayout()) -> DataFrame:
    """Explode each file's ``content`` into one row of ``LINE_COLUMNS`` per non-empty line.

    Line 1 has status 'header', so every file produces at least one row. Later lines are 'ok' or 'malformed'. A file
    with invalid UTF-8 or no valid header produces only line 1, with status 'bad_file'.
    """
    passthrough_columns = [name for name in files_df.columns if name != "content"]
    line, status = F.col("line"), F.col("status")
    line_status = (
        F.when(line.isNull(), "bad_file")
        .when(F.col("index") == 0, "header")
        .when(is_observation(line, layout), "ok")
        .otherwise("malformed")
    )
    return (
        decode_files(files_df, layout)
        .select(
            *passthrough_columns,
            "series_id",
            F.posexplode_outer(split_lines("text")).alias("index", "line"),
        )
        .filter("line IS DISTINCT FROM ''")
        .withColumn("status", line_status)
        .select(
            *passthrough_columns,
            F.expr("coalesce(index, 0) + 1L AS line_no"),
            "status",
            "series_id",
            F.when(status == "ok", observation_date(line)).alias("obs_date"),
            F.when(
                (status == "ok") & has_value(line, layout), observation_value(line)
            ).alias("value"),
            F.when(status == "malformed", line).alias("corrupt_record"),
        )
    )


def read_series(files_df: DataFrame, layout: CsvLayout = CsvLayout()) -> DataFrame:
    """Return the parsed data lines of each asset's file, plus one 'bad_file' row per unreadable file."""
    return (
        parse_files(files_df, layout)
        .filter("status <> 'header'")
        .select(*ASSET_KEYS, *LINE_COLUMNS)
    )


def read_series_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    date_column: str = CsvLayout.date_column,
    value_column: str | None = None,
    null_tokens: Sequence[str] = CsvLayout.null_tokens,
) -> DataFrame:
    """Parse the latest run's payloads into typed observations, flagging malformed lines and bad files.

    Returns one row per asset and data line, including duplicates. The raw text of a malformed line is stored in
    corrupt_record. Use the options for sources with different column names or null markers.
    """
    layout = CsvLayout(date_column, value_column, null_tokens)
    return read_series(
        get_latest_files(read_current_table(spark, data_dir, root, "downloads")), layout
    )
