"""Data quality checks of downloaded files against their documented series ID, monthly frequency and start date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.arrays import bind_once
from almanac.functions.labels import first_matching_label
from almanac.functions.series_text import (
    MONTH_LENGTH,
    count_data_lines,
    decode_utf8,
    header_series_id,
    observation_date,
    observation_lines,
)
from almanac.functions.times import month_number
from almanac.operators.assets import get_latest_sources
from almanac.operators.payloads import get_latest_payloads
from almanac.schemas import ASSET_KEYS
from almanac.series.reading import decode_files, get_latest_files
from almanac.sources.ledger import read_current_tables

# Default start date for a series whose source does not specify one.
DOCUMENTED_START_DATE = date(1960, 1, 1)
DEFECT_COUNT_COLUMNS = [
    "missing_months",
    "repeated_months",
    "n_off_day",
    "n_null",
    "n_malformed",
]

NAME_CHECK_RULES = {
    "not_delivered": "failed IS NOT FALSE",
    "bad_file": "delivered_id IS NULL",
    "undocumented": "documented_id IS NULL",
    "matches": "delivered_id = documented_id",
    "case_differs": "lower(delivered_id) = lower(documented_id)",
}


def check_series(downloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Check that each series starts on its documented date and has one value on the first of every month since.

    Each file is summarized within its own row, after the files have been repartitioned. The latest run occupies only a
    few input splits of the download log, and parsing costs far more than the shuffle that distributes it.
    """
    month_span = month_number("last_date") - month_number("first_date") + 1
    return (
        decode_files(get_latest_files(downloads))
        .filter("series_id IS NOT NULL")
        .withColumns(
            {
                "n_lines": count_data_lines("text"),
                "summary": bind_once(observation_lines("text"), _summarize_lines),
            }
        )
        .select(*ASSET_KEYS, "series_id", "n_lines", "summary.*")
        .join(
            get_latest_sources(sources).select(*ASSET_KEYS, "first_month"),
            ASSET_KEYS,
            "left",
        )
        .withColumns(
            {
                "expected_start": F.coalesce(
                    "first_month", F.lit(DOCUMENTED_START_DATE)
                ),
                "missing_months": F.coalesce(
                    month_span - F.col("months.n_distinct"), F.lit(0)
                ),
                "repeated_months": F.col("months.n_repeated"),
                "n_malformed": F.col("n_lines") - F.col("n_rows"),
            }
        )
        .selectExpr(
            *ASSET_KEYS,
            "series_id",
            "expected_start",
            "first_date",
            "last_date",
            "n_rows",
            *DEFECT_COUNT_COLUMNS,
            f"first_date <=> expected_start AND {' + '.join(DEFECT_COUNT_COLUMNS)} = 0 AS passes",
        )
    )


def check_series_names(downloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Compare each listed asset's documented series ID with the value column name in its latest file."""
    latest_payloads = get_latest_payloads(
        downloads, delivered_id=header_series_id(decode_utf8())
    )
    return (
        get_latest_sources(sources)
        .selectExpr(*ASSET_KEYS, "series_id AS documented_id")
        .join(latest_payloads, ASSET_KEYS, "left")
        .select(
            *ASSET_KEYS,
            "documented_id",
            "delivered_id",
            first_matching_label(NAME_CHECK_RULES, "other_series").alias("verdict"),
        )
    )


def _array_size_long(array_col: Column) -> Column:
    return F.array_size(array_col).cast("bigint")


def _summarize_lines(lines: Column) -> Column:
    """Compute summary statistics for well-formed lines. Each starts with its date, so they sort chronologically."""
    months = F.sort_array(
        F.transform(lines, lambda line: F.substring(line, 1, MONTH_LENGTH))
    )
    return F.struct(
        observation_date(F.array_min(lines)).alias("first_date"),
        observation_date(F.array_max(lines)).alias("last_date"),
        _array_size_long(lines).alias("n_rows"),
        _array_size_long(F.filter(lines, lambda line: ~line.contains("-01,"))).alias(
            "n_off_day"
        ),
        _array_size_long(
            F.filter(lines, lambda line: line.endswith(",") | line.endswith(",."))
        ).alias("n_null"),
        bind_once(months, _month_counts).alias("months"),
    )


def _month_counts(ordered: Column) -> Column:
    duplicate_months = F.filter(
        ordered, lambda month, index: month == F.get(ordered, index - 1)
    )
    return bind_once(
        duplicate_months,
        lambda duplicates: F.struct(
            (_array_size_long(ordered) - _array_size_long(duplicates)).alias(
                "n_distinct"
            ),
            _array_size_long(F.array_distinct(duplicates)).alias("n_repeated"),
        ),
    )


def check_series_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check that each downloaded series has its documented start date, one value per month and no malformed lines.

    Returns one row per readable file in the latest run, with its first and last date and a count per defect type.
    """
    return check_series(
        *read_current_tables(spark, data_dir, root, "downloads", "asset_sources")
    )


def check_series_names_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find sources whose files contain a different series than documented, which breaks subscribers' queries.

    Returns one row per listed asset. The verdict is matches, case_differs or other_series, or the reason no comparison
    was possible: not_delivered, bad_file or undocumented.
    """
    return check_series_names(
        *read_current_tables(spark, data_dir, root, "downloads", "asset_sources")
    )
