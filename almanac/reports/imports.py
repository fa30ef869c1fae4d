"""Reports on import job errors, import duration, and consistency between planned and imported assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.labels import first_matching_label
from almanac.functions.times import RUN_TIMEOUT_INTERVAL, RUN_TIMEOUT_SECONDS
from almanac.operators.jobs import (
    MAX_PARALLEL_JOBS,
    get_terminal_events,
    with_job_states,
)
from almanac.operators.revisions import reconcile_planned_assets
from almanac.scaling.ordering import WindowGroups, running_sum
from almanac.schemas import REVISION_ASSET_KEYS
from almanac.sources.ledger import read_current_tables

CONTENT_AUDIT_RULES = {
    "not_imported": "NOT is_imported",
    "not_planned": "times_planned = 0",
    "planned_twice": "times_planned > 1",
}


def build_import_error_report(
    events: DataFrame, jobs: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Aggregate the error messages of failed jobs by error code, the text before the first ':'.

    A missing code or message is reported as UNKNOWN.
    """
    failures = (
        get_terminal_events(events)
        .filter("state = 'ERROR'")
        .join(jobs, "job_id", "left")
        .join(revisions, "revision_id", "left")
    )
    error_code = F.expr(
        "coalesce(nullif(upper(trim(substring_index(message, ':', 1))), ''), 'UNKNOWN') AS code"
    )
    return (
        failures.withColumn("message", F.explode_outer(F.array_compact("errors")))
        .groupBy(error_code)
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("count(DISTINCT job_id) AS n_jobs"),
            F.expr("count(DISTINCT revision_id) AS n_revisions"),
            F.expr("count(DISTINCT dataset_name) AS n_datasets"),
            F.expr("min(ended_at) AS first_at"),
            F.expr("max(ended_at) AS last_at"),
        )
    )


def compute_import_timing(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the wall-clock import time and peak job concurrency of each revision.

    Unfinished jobs are assumed to run for the full timeout.
    """
    job_intervals = with_job_states(jobs, events).selectExpr(
        "revision_id",
        "started_at",
        f"greatest(started_at, coalesce(ended_at, started_at + {RUN_TIMEOUT_INTERVAL})) AS stopped_at",
        "int(ended_at IS NULL) AS is_unfinished",
    )
    revision_groups = WindowGroups.of(jobs, "revision_id")
    # Net out starts and stops with the same timestamp so that back-to-back jobs don't count as concurrent.
    endpoints_expr = "stack(2, started_at, 1, is_unfinished, stopped_at, -1, 0) AS (instant, step, is_unfinished)"
    concurrency_deltas = (
        revision_groups.gather(job_intervals)
        .selectExpr("revision_id", endpoints_expr)
        .groupBy("revision_id", "instant")
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("count_if(step = 1) AS n_jobs"),
            F.expr("sum(is_unfinished) AS n_unfinished"),
        )
    )
    return (
        revision_groups.in_order(
            concurrency_deltas, ["instant"], running=running_sum("step")
        )
        .groupBy("revision_id")
        .agg(
            F.expr("sum(n_jobs) AS n_jobs"),
            F.expr("sum(n_unfinished) AS n_unfinished"),
            F.expr(
                "(unix_micros(max(instant)) - unix_micros(min(instant))) div 1000 AS wall_ms"
            ),
            F.expr("max(running) AS peak_jobs"),
        )
        .withColumn("over_time", F.col("wall_ms") >= RUN_TIMEOUT_SECONDS * 1000)
        .withColumn("over_limit", F.col("peak_jobs") > MAX_PARALLEL_JOBS)
    )


def audit_revision_contents(
    revisions: DataFrame, jobs: DataFrame, revision_assets: DataFrame
) -> DataFrame:
    """Return the assets of finalized revisions flagged by ``CONTENT_AUDIT_RULES``, regardless of job state."""
    return (
        reconcile_planned_assets(jobs, revision_assets)
        .withColumn("finding", first_matching_label(CONTENT_AUDIT_RULES))
        .filter("finding IS NOT NULL")
        .join(revisions.filter("finalized"), "revision_id")
        .select(
            *REVISION_ASSET_KEYS, "dataset_name", "finding", "times_planned", "job_id"
        )
    )


def import_error_report_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the jobs, revisions and datasets affected by each import error.

    Returns one row per error code, taken from the terminal event of each failed job.
    """
    return build_import_error_report(
        *read_current_tables(
            spark, data_dir, root, "job_events", "import_jobs", "revisions"
        )
    )


def import_timing_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check each revision's import duration and peak job concurrency against their limits.

    Returns one row per revision with jobs. A run is limited to 900 seconds and ten concurrent jobs.
    """
    return compute_import_timing(
        *read_current_tables(spark, data_dir, root, "import_jobs", "job_events")
    )


def audit_revision_contents_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find finalized revisions whose snapshot differs from the assets planned for their import jobs.

    Returns one row per revision and asset that was planned but not imported, imported but not planned, or planned
    more than once.
    """
    tables = read_current_tables(
        spark, data_dir, root, "revisions", "import_jobs", "revision_assets"
    )
    return audit_revision_contents(*tables)
