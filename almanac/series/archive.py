"""Queries over the release archive, in which later releases can restate or withdraw a month's value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.scaling.ordering import WindowGroups, last_per_group
from almanac.sources.ledger import read_current_table

SERIES_MONTH_KEYS = ["series_id", "month"]
# This release expanded coverage from 19,000 to 20,000 places.
COVERAGE_BREAK_DATE = date(2005, 2, 16)


def get_valid_observations(history: DataFrame) -> DataFrame:
    """Return the well-formed archive rows, adding ``month`` as the first day of the observation month."""
    valid_rows = history.filter("obs_date IS NOT NULL AND corrupt_record IS NULL")
    return valid_rows.withColumn("month", F.trunc("obs_date", "month"))


def repartition_by_series(history: DataFrame) -> DataFrame:
    """Repartition the archive so that per-release, per-month and per-series steps can share one shuffle."""
    return WindowGroups.of(history, "series_id").gather(history)


def get_latest_releases(history: DataFrame) -> DataFrame:
    """Return the latest row per series and month by release date, using load order only to break ties."""
    return last_per_group(
        get_valid_observations(history), SERIES_MONTH_KEYS, "released_on", "obs_id"
    )


def get_monthly_values(history: DataFrame) -> DataFrame:
    """Return the current value per series and month. Withdrawn months are dropped, with no fallback to older values."""
    latest_releases = get_latest_releases(repartition_by_series(history))
    return latest_releases.filter("value IS NOT NULL").select(
        "dataset_name", *SERIES_MONTH_KEYS, "value"
    )


def series_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the value (null if withdrawn) and release count per series and month as of the given date."""
    return (
        _deduplicate_releases(history.filter(F.col("released_on") <= as_of))
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(
            F.expr("max_by(value, released_on) AS value"),
            F.expr("max(released_on) AS released_on"),
            F.expr("count(*) AS n_releases"),
        )
    )


def series_restatements(history: DataFrame) -> DataFrame:
    """Summarize restatements per series. A month's shift is its final value minus its first published value."""
    monthly_shifts = (
        _deduplicate_releases(history)
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(
            F.expr(
                "min_by(value, released_on) FILTER (WHERE value IS NOT NULL) AS first_value"
            ),
            F.expr("max_by(value, released_on) AS final_value"),
        )
        .filter("first_value IS NOT NULL")
        .withColumn("shift", F.expr("nullif(final_value - first_value, 0)"))
    )
    return monthly_shifts.groupBy("series_id").agg(
        F.expr("count(*) AS n_months"),
        F.expr("count_if(final_value IS NULL) AS n_withdrawn"),
        F.expr("count(shift) AS n_restated"),
        F.expr("try_divide(double(sum(shift)), count(shift)) AS mean_shift"),
        F.expr("try_divide(double(sum(abs(shift))), count(shift)) AS mean_abs_shift"),
        F.expr(
            "min_by(month, struct(-abs(shift), month)) FILTER (WHERE shift IS NOT NULL) AS largest_month"
        ),
    )


def series_coverage_break(
    history: DataFrame, break_date: date = COVERAGE_BREAK_DATE
) -> DataFrame:
    """Compare the months that have a value both before the coverage break and in the release on ``break_date``.

    Multiplying older values by ``link_factor`` rescales them to the level of the wider coverage.
    """
    is_break_release = F.col("released_on") == break_date
    overlapping_months = (
        _deduplicate_releases(history.filter(F.col("released_on") <= break_date))
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(
            F.max_by("value", F.when(~is_break_release, F.col("released_on"))).alias(
                "old_value"
            ),
            F.max(F.when(is_break_release, F.col("value"))).alias("new_value"),
        )
        .filter("old_value IS NOT NULL AND new_value IS NOT NULL")
    )
    return overlapping_months.groupBy("series_id").agg(
        F.expr("count(*) AS n_months"),
        F.expr("min(month) AS first_month"),
        F.expr("max(month) AS last_month"),
        F.expr("cast(sum(old_value) AS decimal(38,4)) AS old_sum"),
        F.expr("cast(sum(new_value) AS decimal(38,4)) AS new_sum"),
        F.expr(
            "try_divide(double(sum(new_value)), double(sum(old_value))) AS link_factor"
        ),
    )


def series_release_lags(history: DataFrame) -> DataFrame:
    """Summarize release lags per series: the days from the end of a month to its first release with a value.

    A series' first release backfills all earlier months, so those are excluded as unrepresentative of its schedule.
    """
    monthly_lags = (
        get_valid_observations(repartition_by_series(history))
        .filter("value IS NOT NULL")
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(F.min("released_on").alias("first_released_on"))
        .withColumn(
            "archived_since",
            F.min("first_released_on").over(Window.partitionBy("series_id")),
        )
        .filter("first_released_on > archived_since")
        .withColumn("lag", F.date_diff("first_released_on", F.last_day("month")))
    )
    lag_stats = monthly_lags.groupBy("series_id").agg(
        F.expr("count(*) AS n_months"),
        F.expr("min(lag) AS min_lag_days"),
        F.expr(
            "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)) AS median_lag_days"
        ),
        F.expr("max(lag) AS max_lag_days"),
        F.expr("max(month) AS last_month"),
    )
    return lag_stats.withColumn(
        "next_due", F.expr("last_day(add_months(last_month, 1)) + median_lag_days")
    )


def _deduplicate_releases(history: DataFrame) -> DataFrame:
    observations = get_valid_observations(repartition_by_series(history))
    return observations.groupBy(*SERIES_MONTH_KEYS, "released_on").agg(
        F.max_by("value", "obs_id").alias("value")
    )


def series_as_of_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = date(2023, 6, 30),
) -> DataFrame:
    """Build a point-in-time snapshot of every series, ignoring later restatements.

    Returns one row per series and month. A late-arriving older release never overrides a newer one.
    """
    return series_as_of(
        read_current_table(spark, data_dir, root, "series_history"), as_of
    )


def series_restatements_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure how often and by how much each series' first published values were restated.

    Returns one row per series, with counts of restated and withdrawn months, the mean shift and the month with the
    largest shift.
    """
    return series_restatements(
        read_current_table(spark, data_dir, root, "series_history")
    )


def series_coverage_break_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    break_date: date = COVERAGE_BREAK_DATE,
) -> DataFrame:
    """Measure the level shift in each series caused by a release with wider coverage.

    Returns one row per series that the release restated, with the factor that links its older values to the new level.
    """
    return series_coverage_break(
        read_current_table(spark, data_dir, root, "series_history"), break_date
    )


def series_release_lags_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure the publication lag of each series and estimate when its next month is due.

    Returns one row per series that has added a month since its first release, showing which weekly run can expect new
    data.
    """
    return series_release_lags(
        read_current_table(spark, data_dir, root, "series_history")
    )
