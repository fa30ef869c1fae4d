"""One-month-ahead forecasts with prediction intervals, for checking newly delivered values.

Each series uses the simple method with the lowest historical error, and its interval is a multiple of that
method's mean error. The multiplier is shared by all series. It is calibrated on the months just before the
forecast, which are held out from method selection, so the interval achieves its target coverage without
distributional assumptions (split conformal prediction).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.series.indicators import series_window, read_monthly_values
from almanac.session import checkpoint
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

MIN_MONTHS = 24
CALIBRATION_MONTHS = 4
INTERVAL_COVERAGE = 0.8
# Cap the error from a spike at half the series level, and give constant series a tiny non-zero interval.
MAX_ERROR = 0.5
MIN_ERROR = 1e-9
MAX_MULTIPLE = 100

# v1 is the value at lag 1, v2 the value at lag 2, and so on.
_MEDIAN_OF_THREE = "greatest(least(v1, v2), least(greatest(v1, v2), v3))"
METHODS = {
    "last": "v1",
    "median": _MEDIAN_OF_THREE,
    "smoothed": "0.65D * v1 + 0.25D * v2 + 0.1D * v3",
    "seasonal": "coalesce(v1 * try_divide(v12, v13), v1)",
}
_BASELINE_LEVEL = f"abs({_MEDIAN_OF_THREE})"

FORECAST_PARAMETERS = Table(
    "forecast_parameters",
    "series_id string, method string, typical_error double, multiple double",
)


def build_forecast_samples(monthly_values: DataFrame) -> DataFrame:
    """Build lag features for series with at least ``MIN_MONTHS`` values. ``months_follow`` counts the later months."""
    window = series_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    double_value = F.col("value").cast("double")
    has_last_year = F.lag("month", 13).over(window) == F.add_months("month", -13)
    samples = monthly_values.select(
        "series_id",
        "month",
        "value",
        F.lag("value").over(window).alias("previous"),
        *(F.lag(double_value, lag).over(window).alias(f"v{lag}") for lag in (1, 2, 3)),
        *(
            F.when(has_last_year, F.lag(double_value, lag).over(window)).alias(
                f"v{lag}"
            )
            for lag in (12, 13)
        ),
        F.count("*").over(unbounded_window).alias("n_months"),
        (F.count("*").over(unbounded_window) - F.row_number().over(window)).alias(
            "months_follow"
        ),
    )
    return samples.filter(f"n_months >= {MIN_MONTHS} AND v3 IS NOT NULL")


def _forecast_by_method() -> Column:
    """Return the forecast computed with the row's ``method``."""
    return F.expr(
        f"CASE method {' '.join(f'WHEN {name!r} THEN {formula}' for name, formula in METHODS.items())} END"
    )


def _scaled_error(forecast_expr: str, scale_expr: str, cap: float) -> Column:
    """Return the absolute forecast error divided by ``scale_expr``, capped at ``cap``."""
    abs_error = F.expr(f"abs(double(value) - ({forecast_expr}))")
    return F.when(abs_error == 0, 0).otherwise(
        F.least(F.try_divide(abs_error, F.expr(scale_expr)), F.lit(cap))
    )


def fit_forecasts(samples: DataFrame) -> DataFrame:
    """Select each series' method and calibrate its prediction interval, holding out the latest month."""
    method_errors = (
        F.struct(
            F.avg(_scaled_error(formula, _BASELINE_LEVEL, MAX_ERROR)).alias("error"),
            F.lit(name).alias("method"),
        )
        for name, formula in METHODS.items()
    )
    best_methods = (
        samples.filter(f"months_follow > {CALIBRATION_MONTHS}")
        .groupBy("series_id")
        .agg(F.least(*method_errors).alias("best"))
        .selectExpr(
            "series_id",
            "best.method",
            f"greatest(best.error, {MIN_ERROR}) AS typical_error",
        )
    )
    # Rounding the errors to two decimals bounds their cardinality, which keeps the exact percentile cheap.
    calibration_error = _scaled_error(
        "forecast", f"typical_error * {_BASELINE_LEVEL}", MAX_MULTIPLE
    )
    multiplier = (
        samples.filter(f"months_follow BETWEEN 1 AND {CALIBRATION_MONTHS}")
        .join(best_methods, "series_id")
        .withColumn("forecast", _forecast_by_method())
        .select(
            F.greatest(
                F.percentile(F.round(calibration_error, 2), INTERVAL_COVERAGE),
                F.lit(0.01),
            )
        )
    )
    return best_methods.withColumn("multiple", multiplier.scalar())


def apply_forecasts(samples: DataFrame, parameters: DataFrame) -> DataFrame:
    """Forecast each sample with its series' fitted method, adding the prediction interval ``low`` to ``high``."""
    half_width = f"multiple * typical_error * {_BASELINE_LEVEL}"
    return (
        samples.join(parameters, "series_id")
        .withColumn("forecast", _forecast_by_method())
        .withColumns(
            {
                "low": F.expr(f"forecast - {half_width}"),
                "high": F.expr(f"forecast + {half_width}"),
            }
        )
        .selectExpr(
            "series_id",
            "month",
            "value AS actual",
            "previous",
            "forecast",
            "low",
            "high",
        )
    )


def forecast_series(warehouse: Warehouse, monthly_values: DataFrame) -> DataFrame:
    """Fit and save the parameters, then use them to forecast each series' latest month."""
    samples = checkpoint(build_forecast_samples(monthly_values))
    parameters = warehouse.replace(FORECAST_PARAMETERS, fit_forecasts(samples))
    return apply_forecasts(samples.filter("months_follow = 0"), parameters)


@with_own_run_ids
def forecast_series_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Forecast each series' latest month from its history, with an 80% prediction interval.

    Returns one row per series with at least 24 values. The fitted parameters are written to the forecast_parameters
    table.
    """
    return forecast_series(
        Warehouse(spark, root, run_id), read_monthly_values(spark, data_dir, root)
    )
