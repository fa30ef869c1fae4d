"""Time series indicators derived from ``get_monthly_values``.

The input has one row per series and month regardless of revisions, so window sizes are bounded by the number of months.
Sums use exact decimals; only the final ratios use floating point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from almanac.functions.times import month_number
from almanac.series.archive import SERIES_MONTH_KEYS, get_monthly_values
from almanac.sources.ledger import read_current_table

UNITS_PER_VALUE = 1000


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by month."""
    return Window.partitionBy("series_id").orderBy("month")


def lag_calendar_month(column: str) -> Column:
    """Return the column's value in the series' previous calendar month, or null if that month is missing."""
    is_adjacent = F.lag("month").over(series_window()) == F.add_months("month", -1)
    return F.when(is_adjacent, F.lag(column).over(series_window()))


def growth(current: Column, previous: Column) -> Column:
    """Return the relative change, or null if the previous value is null or zero."""
    return F.try_divide(current.cast("double"), previous.cast("double")) - 1


def series_monthly_grid(monthly_df: DataFrame) -> DataFrame:
    """Add a row for each missing month between observations, with forward-filled and interpolated values."""
    spans_df = monthly_df.withColumns(
        {
            "next_value": F.lead("value").over(series_window()),
            "span": F.coalesce(
                month_number(F.lead("month").over(series_window()))
                - month_number("month"),
                F.lit(1),
            ),
        }
    )
    return spans_df.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS step"
    ).selectExpr(
        "series_id",
        "add_months(month, step) AS month",
        "CASE WHEN step = 0 THEN value END AS value",
        "step > 0 AS is_filled",
        "value AS carried",
        "double(value) + if(step = 0, 0, double(next_value - value) * step / span) AS interpolated",
    )


def series_annual_totals(monthly_df: DataFrame) -> DataFrame:
    """Compute annual totals per series. Values are annualized rates, so months are averaged rather than summed."""
    annual_df = monthly_df.groupBy("series_id", F.year("month").alias("year")).agg(
        F.expr("count(*) AS n_months"),
        F.expr("count(*) = 12 AS complete"),
        F.expr(f"double(sum(value)) / count(*) * {UNITS_PER_VALUE} AS units"),
    )
    complete_units = F.when(F.col("complete"), F.col("units"))
    prev_year_window = (
        Window.partitionBy("series_id").orderBy("year").rangeBetween(-1, -1)
    )
    return annual_df.withColumn(
        "growth", growth(complete_units, F.max(complete_units).over(prev_year_window))
    )


def series_growth_rates(monthly_df: DataFrame) -> DataFrame:
    """Compute growth rates and a 12-month moving average. Offsets are calendar months, so gaps never misalign them."""
    month_window = Window.partitionBy("series_id").orderBy("month_no")
    value = F.col("value")
    running_total = F.sum(value).over(
        month_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    trailing_year_total = F.col("running_total") - F.lag("running_total", 12, 0).over(
        month_window
    )
    is_full_year = F.col("month_no") - F.lag("month_no", 11).over(month_window) == 11
    return (
        monthly_df.withColumn("month_no", month_number("month"))
        .withColumn("running_total", running_total)
        .select(
            *SERIES_MONTH_KEYS,
            "value",
            growth(value, F.max(value).over(month_window.rangeBetween(-1, -1))).alias(
                "monthly_growth"
            ),
            growth(value, F.max(value).over(month_window.rangeBetween(-12, -12))).alias(
                "yearly_growth"
            ),
            F.when(is_full_year, trailing_year_total.cast("double") / 12).alias(
                "mean_12"
            ),
        )
    )


def dataset_monthly_totals(monthly_df: DataFrame) -> DataFrame:
    """Aggregate values by dataset and month.

    Growth uses only series present in both months, so a series that starts or ends doesn't distort it.
    """
    is_same_dataset = lag_calendar_month("dataset_name") == F.col("dataset_name")
    lagged_df = monthly_df.withColumn(
        "value_before", F.when(is_same_dataset, lag_calendar_month("value"))
    )
    matched_total = F.expr("sum(value) FILTER (WHERE value_before IS NOT NULL)")
    return lagged_df.groupBy("dataset_name", "month").agg(
        F.expr("count(*) AS n_series"),
        F.expr("cast(sum(value) AS decimal(38,4)) AS total"),
        F.expr("min_by(series_id, struct(-value, series_id)) AS top_series_id"),
        F.expr("count(value_before) AS n_matched"),
        growth(matched_total, F.sum("value_before")).alias("matched_growth"),
    )


def read_monthly_values(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the archive's monthly values, including any rows appended under ``root``."""
    return get_monthly_values(
        read_current_table(spark, data_dir, root, "series_history")
    )


def series_monthly_grid_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Resample each series to a continuous monthly calendar, filling and flagging missing months.

    Each missing month gets both a forward-filled and a linearly interpolated value. Series are not extrapolated.
    """
    return series_monthly_grid(read_monthly_values(spark, data_dir, root))


def series_annual_totals_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert monthly annualized rates in thousands to annual unit totals, with year-over-year growth.

    Returns one row per series and year. Growth is computed only when both years are complete.
    """
    return series_annual_totals(read_monthly_values(spark, data_dir, root))


def series_growth_rates_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and a 12-month moving average for each series.

    Returns one row per series and month with a value. A metric is null if any month it requires is missing.
    """
    return series_growth_rates(read_monthly_values(spark, data_dir, root))


def dataset_monthly_totals_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sum each dataset's series by month, with growth computed over series present in both months.

    Returns one row per dataset and month, including the ID of the largest series.
    """
    return dataset_monthly_totals(read_monthly_values(spark, data_dir, root))
