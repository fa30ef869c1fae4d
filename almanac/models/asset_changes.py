"""Predict the probability that an asset's next download differs from the previous one.

Monthly data is fetched weekly, so the strongest predictor is the asset's position in its release cycle. The
model counts how often past examples with the same feature vector (``situation``) changed. Counts are kept for
every prefix of the vector, so that rare combinations back off to the rate of a shorter prefix. Because it is
count-based, the model trains in one aggregation, is deterministic and has a bounded size regardless of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.digests import byte_count, content_id
from almanac.operators.payloads import last_run_date, get_payload_history
from almanac.schemas import ASSET_KEYS, FETCH_KEYS
from almanac.session import checkpoint
from almanac.sources.ledger import read_current_table
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

# Ordered from most to least predictive. Each is a small integer, giving at most 3 * 9 * 6 * 4 * 9 combinations.
FEATURES = {
    "last_step": "CASE WHEN size_before < greatest_size THEN 2 WHEN changed_before THEN 1 ELSE 0 END",
    "weeks_since_growth": "coalesce(least(ceil(date_diff(run_date, grew_on) / 7), 8) * int(grew_on IS NOT NULL), 0)",
    "release_day_share": "coalesce(ceil(5 * try_divide(bit_count(days & ~quiet_days), 31 - bit_count(quiet_days))), 0)",
    "weeks_since_run": "least(ceil(date_diff(run_date, run_before) / 7), 4)",
    "weeks_since_change": "least(ceil(date_diff(run_date, changed_on) / 7), 8)",
}
# Smoothing strength: the pseudo-count given to the parent level's rate.
PRIOR_WEIGHT = 20
PRIOR_PROBABILITY = 0.5
ALL_DAYS_MASK = 2**31 - 1

CHANGE_MODEL = Table(
    "change_model", "situation array<int>, n_cases bigint, n_changed bigint"
)


def build_change_examples(downloads: DataFrame) -> DataFrame:
    """Build one example per payload, excluding each asset's first.

    The label is ``changed``. The feature vector, ``situation``, uses only information available before the download.
    """
    payloads = get_payload_history(
        downloads, content_id=content_id("content"), size=byte_count("content")
    )
    # Each window partition has at most one row per date.
    asset_window = Window.partitionBy(*ASSET_KEYS).orderBy("run_date")
    preceding_window = asset_window.rowsBetween(Window.unboundedPreceding, -1)
    lagged = payloads.select(
        *FETCH_KEYS,
        "size",
        (F.col("content_id") != F.lag("content_id").over(asset_window)).alias(
            "changed"
        ),
        F.lag("run_date").over(asset_window).alias("run_before"),
        F.lag("size").over(asset_window).alias("size_before"),
        F.max("size").over(preceding_window).alias("greatest_size"),
    )
    history = lagged.withColumn("days", _elapsed_days_mask()).withColumns(
        {
            "changed_before": F.lag("changed").over(asset_window),
            "changed_on": F.max(
                F.expr("CASE WHEN changed IS NOT FALSE THEN run_date END")
            ).over(preceding_window),
            "grew_on": F.max(
                F.expr("CASE WHEN size > greatest_size THEN run_date END")
            ).over(preceding_window),
            # Days of the month that previously passed without a change are unlikely to be the asset's release day.
            "quiet_days": F.coalesce(
                F.bit_or(F.expr("CASE WHEN NOT changed THEN days END")).over(
                    preceding_window
                ),
                F.lit(0),
            ),
        }
    )
    features_expr = (
        f"cast(array({', '.join(FEATURES.values())}) AS array<int>) AS situation"
    )
    return history.filter("changed IS NOT NULL").selectExpr(
        *FETCH_KEYS, "changed", features_expr
    )


def _elapsed_days_mask() -> Column:
    """Return a bitmask of the days of the month from ``run_before`` (exclusive) to ``run_date`` (inclusive)."""

    def month_to_date_mask(date_column: str) -> Column:
        return F.expr(f"shiftleft(1L, day({date_column})) - 1")

    between_mask = month_to_date_mask("run_date").bitwiseXOR(
        month_to_date_mask("run_before")
    )
    return (
        F.when(F.col("run_date") >= F.add_months("run_before", 1), ALL_DAYS_MASK)
        .when(F.day("run_date") > F.day("run_before"), between_mask)
        .otherwise(between_mask.bitwiseXOR(ALL_DAYS_MASK))
    )


def _explode_backoff_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one per backoff ``depth``, with the feature prefix of that length in ``described``."""
    levels = df.withColumn("depth", F.explode(F.lit(list(range(len(FEATURES) + 1)))))
    return levels.withColumn("described", F.slice("situation", 1, "depth"))


def fit_change_model(examples: DataFrame) -> DataFrame:
    """Count the examples and changes for every feature vector and each of its prefixes."""
    counts = examples.groupBy("situation").agg(
        F.count("*").alias("n_cases"), F.count_if("changed").alias("n_changed")
    )
    return (
        _explode_backoff_levels(counts)
        .groupBy(F.col("described").alias("situation"))
        .agg(F.sum("n_cases").alias("n_cases"), F.sum("n_changed").alias("n_changed"))
    )


def score_change_examples(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``p_change``, starting from ``PRIOR_PROBABILITY`` and updating it at each level, from coarse to fine."""

    def smooth_rate(prior: Column, level: Column) -> Column:
        return (level["n_changed"] + PRIOR_WEIGHT * prior) / (
            level["n_cases"] + PRIOR_WEIGHT
        )

    levels = _explode_backoff_levels(examples.select("situation").distinct())
    level_counts = levels.join(
        model.withColumnRenamed("situation", "described"), "described"
    )
    coarse_to_fine = F.sort_array(
        F.collect_list(F.struct("depth", "n_cases", "n_changed"))
    )
    rates = level_counts.groupBy("situation").agg(
        F.aggregate(coarse_to_fine, F.lit(PRIOR_PROBABILITY), smooth_rate).alias(
            "p_change"
        )
    )
    # Safe to broadcast: there is one row per feature vector, and only a few thousand are possible.
    return examples.join(F.broadcast(rates), "situation", "left").fillna(
        PRIOR_PROBABILITY, ["p_change"]
    )


def predict_asset_changes(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Train on all run dates except the latest, save the model, and use the saved model to score the latest."""
    examples = checkpoint(build_change_examples(downloads))
    latest_date = last_run_date(downloads)
    model = warehouse.replace(
        CHANGE_MODEL, fit_change_model(examples.filter(F.col("run_date") < latest_date))
    )
    return score_change_examples(
        examples.filter(F.col("run_date") == latest_date), model
    ).select(*ASSET_KEYS, "changed", "p_change")


@with_own_run_ids
def predict_asset_changes_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Train a model on past runs to predict which assets change in the next run, and score the latest run.

    Returns one row per asset for the latest run date, which is held out from training, with the predicted change
    probability and the actual outcome. The model is written to the change_model table.
    """
    return predict_asset_changes(
        Warehouse(spark, root, run_id),
        read_current_table(spark, data_dir, root, "downloads"),
    )
