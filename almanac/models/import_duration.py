"""A linear model of import job duration: a fixed overhead plus a cost per asset and per mebibyte."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.times import MICROS_PER_SECOND, RUN_TIMEOUT_INTERVAL
from almanac.operators.jobs import explode_job_assets, get_terminal_events
from almanac.schemas import REVISION_ASSET_KEYS
from almanac.session import checkpoint
from almanac.sources.ledger import read_current_tables
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

MEBIBYTE = 1024 * 1024
MIN_DURATION_SECONDS = 0.01

DURATION_MODEL = Table(
    "duration_model",
    "fixed_seconds double, seconds_per_asset double, seconds_per_mebibyte double",
)


class DurationModel(NamedTuple):
    """The fitted coefficients. All are zero if there is no training data."""

    fixed_seconds: float = 0.0
    seconds_per_asset: float = 0.0
    seconds_per_mebibyte: float = 0.0

    @classmethod
    def load(cls, warehouse: Warehouse) -> DurationModel:
        return cls(*warehouse.read(DURATION_MODEL).first())

    def save(self, warehouse: Warehouse) -> None:
        columns = (F.lit(value).alias(name) for name, value in self._asdict().items())
        warehouse.replace(
            DURATION_MODEL, warehouse.spark.range(1, numPartitions=1).select(*columns)
        )

    def predict(self) -> Column:
        """Predict a job's duration in seconds from its ``n_assets`` and ``n_bytes`` columns."""
        variable_seconds = (
            F.col("n_assets") * self.seconds_per_asset
            + F.col("n_bytes") / MEBIBYTE * self.seconds_per_mebibyte
        )
        return F.greatest(variable_seconds + self.fixed_seconds, F.lit(0.0))


def get_completed_job_durations(
    jobs: DataFrame, events: DataFrame, revision_assets: DataFrame
) -> DataFrame:
    """Return the jobs that completed within the timeout, with their batch size and ``actual_seconds``."""
    asset_sizes = revision_assets.select(*REVISION_ASSET_KEYS, "size").distinct()
    batch_sizes = (
        explode_job_assets(jobs.select("job_id", "revision_id", "assets"))
        .distinct()
        .join(asset_sizes, REVISION_ASSET_KEYS, "left")
        .groupBy("job_id")
        .agg(F.count("*").alias("n_assets"), F.sum("size").alias("n_bytes"))
    )
    return (
        jobs.join(get_terminal_events(events), "job_id")
        .filter(
            f"state = 'COMPLETED' AND ended_at BETWEEN started_at AND started_at + {RUN_TIMEOUT_INTERVAL}"
        )
        .join(batch_sizes, "job_id", "left")
        .selectExpr(
            "job_id",
            "started_at",
            "coalesce(n_assets, 0) AS n_assets",
            "coalesce(n_bytes, 0) AS n_bytes",
            f"(unix_micros(ended_at) - unix_micros(started_at)) / {MICROS_PER_SECOND} AS actual_seconds",
        )
    )


def fit_duration_model(job_durations: DataFrame) -> DurationModel:
    """Fit the model by minimizing relative error on the median duration per size bin, which is robust to stuck jobs.

    Sizes and durations are binned on log scales. This bounds both the distinct values behind each median and the
    number of size bins, so at most a few thousand rows are collected for the least-squares step.
    """
    size_bins = job_durations.groupBy(
        F.expr("floor(2 * log2(n_assets + 1))"),
        F.expr("floor(log2(greatest(n_bytes, 1)))"),
    ).agg(
        F.expr("count(*) AS n_jobs"),
        F.expr("sum(n_assets) / count(*) AS n_assets"),
        F.expr(f"sum(n_bytes) / count(*) / {MEBIBYTE} AS mebibytes"),
        F.expr(
            f"exp(median(round(ln(greatest(actual_seconds, {MIN_DURATION_SECONDS})), 2))) AS seconds"
        ),
    )
    rows = sorted(
        size_bins.select("n_jobs", "n_assets", "mebibytes", "seconds").collect()
    )
    if not rows:
        return DurationModel()
    n_jobs, n_assets, mebibytes, seconds = np.array(rows, dtype=float).T
    weights = np.sqrt(n_jobs) / seconds
    design_matrix = (
        np.column_stack([np.ones_like(seconds), n_assets, mebibytes]) * weights[:, None]
    )
    return DurationModel(
        *np.linalg.lstsq(design_matrix, seconds * weights, rcond=None)[0].tolist()
    )


def predict_import_duration(
    warehouse: Warehouse, job_durations: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on the jobs started before ``train_before``, save the model, and predict durations for the rest.

    ``job_durations`` is the output of ``get_completed_job_durations``.
    """
    job_durations = checkpoint(job_durations)
    model = fit_duration_model(job_durations.filter(F.col("started_at") < train_before))
    model.save(warehouse)
    holdout = job_durations.filter(F.col("started_at") >= train_before).drop(
        "started_at"
    )
    return holdout.withColumn("predicted_seconds", model.predict())


@with_own_run_ids
def predict_import_duration_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    train_before: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict import job durations from batch sizes, to identify revisions at risk of timing out.

    Returns one row per completed job held out from training, with its predicted and actual duration in seconds. The
    model is written to the duration_model table.
    """
    job_durations = get_completed_job_durations(
        *read_current_tables(
            spark, data_dir, root, "import_jobs", "job_events", "revision_assets"
        )
    )
    return predict_import_duration(
        Warehouse(spark, root, run_id), job_durations, train_before
    )
