"""Anomaly detection that ranks the latest downloads for review by their deviation from each source's baseline.

Each delivery is described by a few signals. A source's baseline for a signal is the median and spread over earlier
deliveries, and the score is a robust z-score: the distance from the median divided by the spread. Using medians keeps
past corrupt files from skewing the baseline.

An asset has one reading per run date and a series has one per month, so every collected list is bounded in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.arrays import quantile, bind_once
from almanac.functions.digests import byte_count
from almanac.functions.series_text import (
    decode_utf8,
    header_series_id,
    observation_lines,
    observation_value,
)
from almanac.functions.times import scheduled_start
from almanac.operators.payloads import (
    get_latest_runs,
    get_payload_history,
    join_download_content,
)
from almanac.scaling.joins import prepare_for_skew_join
from almanac.scaling.ordering import WindowGroups, row_position
from almanac.schemas import ASSET_KEYS, FETCH_KEYS, RUN_KEYS
from almanac.series.archive import get_monthly_values
from almanac.series.indicators import lag_calendar_month
from almanac.session import checkpoint
from almanac.sources.ledger import read_current_tables
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

# Minimum spread per signal, so that a source with no past variation isn't flagged for a negligible deviation.
# Sizes and times are on a log scale, and value_step is the relative change between consecutive values.
MIN_SPREADS = {
    "size": 0.05,
    "format": 0.05,
    "duration": 0.3,
    "start_time": 0.5,
    "value_step": 0.03,
}
TRANSFER_SIGNALS = ["size", "format", "duration", "start_time"]
# The interquartile range of a normal distribution, in standard deviations.
IQR_TO_SIGMA = 1.349

DELIVERY_KEY = [*FETCH_KEYS, "download_id"]
# The latest reading and the baseline it is compared with, per asset and signal.
BASELINES = Table(
    "delivery_habits",
    "dataset_name string, asset_name string, run_date date, download_id bigint, "
    + ", ".join(
        f"{signal} struct<reading: double, centre: double, spread: double>"
        for signal in MIN_SPREADS
    ),
)


def compute_baselines(downloads: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the ``BASELINES`` rows, one per payload in each dataset's latest run.

    The change in a file's latest value is compared with the monthly changes of its archived series. If the series
    isn't archived, the baseline falls back to the earlier changes in the file itself.
    """
    transfers = checkpoint(_transfer_signals(downloads))
    files = join_download_content(
        transfers.filter("series_id IS NOT NULL").select("download_id"), downloads
    )
    file_baselines = files.select(
        "download_id", _latest_with_baseline(_value_changes()).alias("by_file")
    )
    baseline = F.coalesce("by_archive", F.col("by_file").dropFields("reading"))
    return (
        transfers.join(file_baselines, "download_id", "left")
        .join(prepare_for_skew_join(_archive_baselines(history)), "series_id", "left")
        .withColumn(
            "value_step",
            F.struct("by_file.reading", baseline["centre"], baseline["spread"]),
        )
    )


def score_deliveries(baselines: DataFrame) -> DataFrame:
    """Compute anomaly scores per delivery. The overall ``score`` is the highest, and ``oddest_signal`` names its signal.

    A signal without a baseline has a null score. The exception is ``format``, whose baseline defaults to a readable
    file.
    """

    def robust_z_score(signal: str) -> Column:
        centre = (
            f"coalesce({signal}.centre, 0)"
            if signal == "format"
            else f"{signal}.centre"
        )
        return F.expr(
            f"abs({signal}.reading - {centre}) / greatest({signal}.spread, {MIN_SPREADS[signal]}D)"
        )

    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("score"), F.lit(name).alias("signal"))
            for name in MIN_SPREADS
        )
    )
    return baselines.withColumns(
        {signal: robust_z_score(signal) for signal in MIN_SPREADS}
    ).select(
        *DELIVERY_KEY,
        F.col("size").alias("size_score"),
        F.greatest("duration", "start_time").alias("timing_score"),
        F.greatest("format", "value_step").alias("value_score"),
        top_signal["score"].alias("score"),
        top_signal["signal"].alias("oddest_signal"),
    )


def score_delivery_anomalies(
    warehouse: Warehouse, downloads: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute and save the baselines, then score the payloads of each dataset's latest run, most anomalous at rank 1."""
    scores = score_deliveries(
        warehouse.replace(BASELINES, compute_baselines(downloads, history))
    )
    queue = scores.withColumns({"queue": F.lit(0), "plainness": -F.col("score")})
    ranked = WindowGroups.of(queue, "queue").in_order(
        queue, ["plainness", "download_id"], review_rank=row_position()
    )
    return ranked.drop("queue", "plainness")


def _transfer_signals(downloads: DataFrame) -> DataFrame:
    """Return the ``TRANSFER_SIGNALS`` and ``series_id`` of each asset with a payload in its dataset's latest run."""
    payloads = get_payload_history(
        downloads, size=byte_count("content"), series_id=header_series_id(decode_utf8())
    )
    run_signals = F.struct(
        "run_date",
        "download_id",
        "series_id",
        F.log1p("size").alias("size"),
        F.expr("double(series_id IS NULL) AS format"),
        F.log1p("elapsed_ms").alias("duration"),
        F.asinh(
            (F.unix_seconds("fetched_at") - F.unix_seconds(scheduled_start())) / 60
        ).alias("start_time"),
    )
    latest_run = F.element_at("runs", -1)
    return (
        payloads.groupBy(*ASSET_KEYS)
        .agg(F.sort_array(F.collect_list(run_signals)).alias("runs"))
        .select(
            *ASSET_KEYS,
            *(
                latest_run[name].alias(name)
                for name in ("run_date", "download_id", "series_id")
            ),
            *(
                _latest_with_baseline(F.col("runs")[name]).alias(name)
                for name in TRANSFER_SIGNALS
            ),
        )
        .join(get_latest_runs(downloads), RUN_KEYS, "left_semi")
    )


def _archive_baselines(history: DataFrame) -> DataFrame:
    changes = get_monthly_values(history).withColumn(
        "step", _relative_change(F.col("value"), lag_calendar_month("value"))
    )
    return (
        changes.filter("step IS NOT NULL")
        .groupBy("series_id")
        .agg(_compute_baseline(F.collect_list("step")).alias("by_archive"))
    )


def _value_changes() -> Column:
    """Return the relative changes between consecutive values of the file in ``content``, oldest first."""
    values = F.array_compact(
        F.transform(F.sort_array(observation_lines(decode_utf8())), observation_value)
    )
    return bind_once(
        values,
        lambda arr: F.transform(
            arr, lambda value, index: _relative_change(value, F.get(arr, index - 1))
        ),
    )


def _relative_change(value: Column, previous: Column) -> Column:
    """Return asinh of the change relative to the smaller magnitude, so that a tenfold rise and fall are symmetric."""
    value = value.cast("double")
    previous = previous.cast("double")
    return F.asinh(
        F.try_divide(value - previous, F.least(F.abs(value), F.abs(previous)))
    )


def _latest_with_baseline(readings: Column) -> Column:
    """Return a struct of the last reading and the baseline of the preceding readings."""

    def summarize(values: Column) -> Column:
        last_index = F.array_size(values) - 1
        preceding = F.slice(values, 1, F.greatest(last_index, F.lit(0)))
        return bind_once(
            _compute_baseline(preceding),
            lambda baseline: F.struct(
                F.get(values, last_index).alias("reading"),
                baseline["centre"].alias("centre"),
                baseline["spread"].alias("spread"),
            ),
        )

    return bind_once(readings, summarize)


def _compute_baseline(readings: Column) -> Column:
    """Return the ``centre`` (median) and ``spread`` (scaled IQR) of the non-null readings, both null if none exist."""

    def summarize(sorted_values: Column) -> Column:
        q1, median, q3 = (quantile(sorted_values, q) for q in (0.25, 0.5, 0.75))
        return F.struct(
            median.alias("centre"), ((q3 - q1) / IQR_TO_SIGMA).alias("spread")
        )

    return bind_once(F.sort_array(F.array_compact(readings)), summarize)


@with_own_run_ids
def score_unusual_deliveries_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rank the latest downloads by anomalies in their size, timing and values, for review before publication.

    Returns one row per payload in each dataset's latest run. Scores are robust z-scores against the source's
    historical baseline. The baselines are written to the delivery_habits table.
    """
    downloads, history = read_current_tables(
        spark, data_dir, root, "downloads", "series_history"
    )
    return score_delivery_anomalies(Warehouse(spark, root, run_id), downloads, history)
