"""Statistical checks on month-over-month changes in the output of ``get_monthly_values``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.arrays import exact_median
from almanac.series.archive import SERIES_MONTH_KEYS
from almanac.series.indicators import read_monthly_values, lag_calendar_month

MIN_CHANGES = 12
OUTLIER_THRESHOLD = Decimal(8)


def compute_monthly_changes(monthly_df: DataFrame) -> DataFrame:
    """Add the month-over-month ``change``, dropping rows with no value in the previous calendar month."""
    return monthly_df.withColumn(
        "change", F.col("value") - lag_calendar_month("value")
    ).filter("change IS NOT NULL")


def series_outliers(
    monthly_df: DataFrame, spreads: Decimal = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return changes more than ``spreads`` median absolute deviations (MAD) from their series' median change.

    A series has at most one change per month, so the collected array is bounded by the number of months.
    """

    def absolute_deviation(record: Column) -> Column:
        return F.abs(record["change"] - F.col("centre"))

    def is_outlier(record: Column) -> Column:
        return (F.col("spread") > 0) & (
            absolute_deviation(record) > F.col("spread") * spreads
        )

    return (
        compute_monthly_changes(monthly_df)
        .groupBy("series_id")
        .agg(F.collect_list(F.struct("month", "value", "change")).alias("months"))
        .filter(F.array_size("months") >= MIN_CHANGES)
        .withColumn("centre", exact_median("months.change"))
        .withColumn("spread", exact_median(F.transform("months", absolute_deviation)))
        .select(
            "series_id", "centre", "spread", F.inline(F.filter("months", is_outlier))
        )
        .selectExpr(
            *SERIES_MONTH_KEYS,
            "value",
            "change",
            "double(change - centre) / double(spread) AS score",
        )
    )


def check_seasonal_adjustment(monthly_df: DataFrame) -> DataFrame:
    """Run a one-way ANOVA on each series' changes, grouped by month of the year.

    For a seasonally adjusted series, ``seasonal_share`` stays close to ``chance_share``.
    """
    per_series_window = Window.partitionBy("series_id")
    # Subtract the series' minimum change so that a common offset doesn't cause floating-point precision loss.
    changes_df = compute_monthly_changes(monthly_df).withColumn(
        "excess", F.col("change") - F.min("change").over(per_series_window)
    )
    month_stats_df = changes_df.groupBy(
        "series_id", F.month("month").alias("month_of_year")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(excess) AS total"),
        F.expr("var_pop(excess) * count(*) AS within"),
    )
    overall_mean = F.sum("total").over(per_series_window).cast("double") / F.sum(
        "n"
    ).over(per_series_window)
    # A scale of 13 is enough to distinguish any two means of scale-4 values over at most 9,999 years.
    exact_mean_sql = "cast(total AS decimal(33,13)) / cast(n AS decimal(5,0))"
    return (
        month_stats_df.withColumn("overall_mean", overall_mean)
        .withColumn("between", F.expr("n * pow(double(total) / n - overall_mean, 2)"))
        .groupBy("series_id")
        .agg(
            F.expr("count_if(n >= 2) = 12 AS is_testable"),
            F.expr("sum(n) AS n_changes"),
            F.expr(
                "try_divide(sum(`between`), sum(`between` + within)) AS seasonal_share"
            ),
            F.expr("try_divide(11, sum(n) - 1) AS chance_share"),
            F.expr(
                f"max_by(month_of_year, struct({exact_mean_sql}, -month_of_year)) AS peak_month"
            ),
        )
        .filter("is_testable")
        .drop("is_testable")
    )


def series_outliers_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    spreads: Decimal = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Flag outliers in month-over-month changes, such as misplaced decimal points or sign errors.

    Returns one row per flagged month. Series with fewer than 12 changes or a median absolute deviation of zero are
    skipped.
    """
    return series_outliers(read_monthly_values(spark, data_dir, root), spreads)


def check_seasonal_adjustment_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check seasonal adjustment by measuring how much of the variance in monthly changes the calendar month explains.

    Returns one row per series with at least two changes for each month of the year. A seasonal_share well above
    chance_share suggests that the series is not seasonally adjusted.
    """
    return check_seasonal_adjustment(read_monthly_values(spark, data_dir, root))
