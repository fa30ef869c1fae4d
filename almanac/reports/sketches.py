"""Approximate distinct counts and quantiles over the download log, using mergeable sketches of bounded size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.digests import byte_count
from almanac.functions.names import url_host
from almanac.schemas import ASSET_KEYS
from almanac.sources.ledger import read_current_table
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

# 2**14 registers take 16 KiB and give a standard error of 0.8%.
SKETCH_BITS = 14
# The rank error of a quantile is at most the number of values divided by this setting.
QUANTILE_ACCURACY = 2_000

DAILY_SKETCHES = Table(
    "daily_sketches", "run_date date, contents binary, assets binary", key=("run_date",)
)


def build_daily_sketches(downloads: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of file contents and one of assets for each run date."""
    # Sketches ignore empty values, so hash the content first to ensure that empty files are counted.
    return (
        downloads.filter("content IS NOT NULL")
        .groupBy("run_date")
        .agg(
            F.hll_sketch_agg(F.xxhash64("content"), SKETCH_BITS).alias("contents"),
            F.hll_sketch_agg(F.xxhash64(*ASSET_KEYS), SKETCH_BITS).alias("assets"),
        )
    )


def estimate_distinct_counts(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct files and assets in an inclusive range of run dates, without scanning the download log."""
    return sketches.filter(F.col("run_date").between(start_date, end_date)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("contents")).alias("n_contents"),
        F.hll_sketch_estimate(F.hll_union_agg("assets")).alias("n_assets"),
    )


def approx_distinct_contents(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Upsert the sketches for the run dates in ``downloads`` and return estimates for all stored dates."""
    warehouse.write(DAILY_SKETCHES, build_daily_sketches(downloads))
    # An unpartitioned window is safe here: the table has one row per date, regardless of the log's size.
    cumulative_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return warehouse.read(DAILY_SKETCHES).select(
        "run_date",
        F.hll_sketch_estimate("contents").alias("n_contents"),
        F.hll_sketch_estimate("assets").alias("n_assets"),
        F.hll_sketch_estimate(
            F.hll_union_agg("contents").over(cumulative_window)
        ).alias("n_contents_so_far"),
    )


def approx_fetch_quantiles(downloads: DataFrame) -> DataFrame:
    """Estimate quantiles of attempt duration and file size per host. Duplicate rows are counted once."""
    attempts = downloads.select(
        "download_id",
        url_host().alias("host"),
        F.col("elapsed_ms").cast("bigint"),
        byte_count("content").alias("size"),
    ).distinct()
    return (
        attempts.unpivot("host", ["elapsed_ms", "size"], "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("host", "measure")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "q"
            ),
            F.max("value").alias("max_value"),
        )
        .selectExpr(
            "host",
            "measure",
            "n",
            "q[0] AS p50",
            "q[1] AS p95",
            "q[2] AS p99",
            "max_value",
        )
    )


@with_own_run_ids
def approx_distinct_contents_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Estimate the distinct files and assets downloaded per run date, and the cumulative number of distinct files.

    Each date's sketches are written to the daily_sketches table, so any date range can be estimated later.
    """
    return approx_distinct_contents(
        Warehouse(spark, root, run_id),
        read_current_table(spark, data_dir, root, "downloads"),
    )


def approx_fetch_quantiles_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate median and tail download times and file sizes per host, to help set timeouts and memory limits.

    Returns one row per host and measure. The count and the maximum are exact.
    """
    return approx_fetch_quantiles(
        read_current_table(spark, data_dir, root, "downloads")
    )
