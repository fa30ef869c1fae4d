"""Derive the outcome of each past run from the recorded state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.times import utc_date
from almanac.operators.catalog import validate_catalog
from almanac.operators.jobs import job_state_counts, with_job_states
from almanac.operators.payloads import aggregate_fetch_results, get_attempt_results
from almanac.operators.publishing import with_revision_outcome, with_run_outcome
from almanac.scaling.ordering import last_per_group
from almanac.schemas import RUN_KEYS
from almanac.sources.ledger import (
    CHANGE_SETS,
    IMPORT_JOBS,
    JOB_EVENTS,
    REVISIONS,
    read_current_tables,
)
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

RUN_OUTCOMES = Table(
    "run_outcomes",
    "dataset_name string, run_date date, revision_id string, outcome string, status_code int",
    partition_by=("run_date",),
)

EARLY_EXIT_RULES = {
    "invalid_config": "is_valid IS NOT TRUE",
    "fetch_failed": "any_failed",
}


def run_outcomes(
    warehouse: Warehouse, downloads: DataFrame, catalog: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the outcome of each run in ``downloads`` and write the results partitioned by run date."""
    runs = (
        aggregate_fetch_results(get_attempt_results(downloads))
        .groupBy(*RUN_KEYS)
        .agg(F.bool_or("failed").alias("any_failed"))
        .join(_get_run_revisions(warehouse, products), RUN_KEYS, "left")
        .join(
            validate_catalog(catalog).select("dataset_name", "is_valid"),
            "dataset_name",
            "left",
        )
    )
    return warehouse.replace(
        RUN_OUTCOMES,
        with_run_outcome(runs, EARLY_EXIT_RULES).hint("rebalance", "run_date"),
    )


def _get_run_revisions(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Return the latest revision for each dataset and run date, with its ``revision_outcome``."""
    revisions, jobs, events, change_sets = map(
        warehouse.read, (REVISIONS, IMPORT_JOBS, JOB_EVENTS, CHANGE_SETS)
    )
    job_counts = (
        with_job_states(jobs, events).groupBy("revision_id").agg(*job_state_counts())
    )
    run_revisions = last_per_group(
        revisions.withColumn("run_date", utc_date("created_at")),
        RUN_KEYS,
        "created_at",
        "revision_id",
    )
    revision_outcomes = with_revision_outcome(
        run_revisions.join(job_counts, "revision_id", "left"), products, change_sets
    )
    return revision_outcomes.select(*RUN_KEYS, "revision_id", "revision_outcome")


@with_own_run_ids
def run_outcomes_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    before: date = date(2024, 4, 1),
) -> DataFrame:
    """Derive exactly one outcome and status code for every run before a cutoff date, from the recorded state.

    Returns one row per dataset and run date. The outcome identifies the first step the run didn't complete, from
    invalid_config to publish_failed; otherwise it is up_to_date or published. Runs on or after the cutoff are treated
    as not yet processed.
    """
    downloads, catalog, products = read_current_tables(
        spark, data_dir, root, "downloads", "dataset_catalog", "products"
    )
    warehouse = Warehouse.over(
        spark,
        data_dir,
        root,
        run_id,
        "revisions",
        "import_jobs",
        "job_events",
        "change_sets",
    )
    return run_outcomes(
        warehouse, downloads.filter(F.col("run_date") < before), catalog, products
    )
