"""Import job states, derived from the poll event log.

A job's final state comes from its earliest poll event whose state is exactly COMPLETED or ERROR. Until then the job
is PENDING, and later events don't change its final state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.scaling.ordering import first_per_group
from almanac.sources.ledger import read_current_tables

MAX_PARALLEL_JOBS = 10
IS_TERMINAL = "state IN ('COMPLETED', 'ERROR')"


def get_terminal_events(events: DataFrame) -> DataFrame:
    """Return the first terminal event of each finished job as ``(job_id, state, ended_at, errors)``."""
    terminal_events = first_per_group(
        events.filter(IS_TERMINAL), ["job_id"], "observed_at", "seq"
    )
    return terminal_events.selectExpr(
        "job_id", "state", "observed_at AS ended_at", "errors"
    )


def first_terminal_event(*fields: str) -> Column:
    """Return an aggregate that selects the first terminal event as ``struct(observed_at, seq, state, *fields)``."""
    return F.min(
        F.when(F.expr(IS_TERMINAL), F.struct("observed_at", "seq", "state", *fields))
    )


def with_job_states(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Add each job's ``state``, ``ended_at`` and ``errors``."""
    return jobs.join(get_terminal_events(events), "job_id", "left").fillna(
        {"state": "PENDING"}
    )


def job_state_counts() -> list[Column]:
    """Return aggregate expressions that count jobs by ``state``."""
    return [
        F.expr("count(*) AS n_jobs"),
        F.expr("count_if(state = 'COMPLETED') AS n_completed"),
        F.expr("count_if(state = 'ERROR') AS n_failed"),
        F.expr("count_if(state = 'PENDING') AS n_pending"),
    ]


def explode_job_assets(jobs: DataFrame) -> DataFrame:
    """Explode ``assets`` into one row per entry, keeping duplicates and dropping entries with a null bucket or key."""
    other_columns = [name for name in jobs.columns if name != "assets"]
    return jobs.select(*other_columns, F.inline("assets")).filter(
        "bucket IS NOT NULL AND object_key IS NOT NULL"
    )


def resolve_job_states(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the resolved state and distinct poll count of every job that appears in either table."""
    polls = events.unionByName(jobs.select("job_id"), allowMissingColumns=True)
    return (
        polls.groupBy("job_id")
        .agg(
            first_terminal_event("errors").alias("ending"),
            F.count_distinct("seq").alias("n_polls"),
        )
        .selectExpr(
            "job_id",
            "coalesce(ending.state, 'PENDING') AS state",
            "ending.observed_at AS ended_at",
            "CASE WHEN ending.state = 'ERROR' THEN ending.errors END AS errors",
            "n_polls",
        )
    )


def get_outstanding_jobs(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Return failed and pending jobs with their distinct asset count and last poll time."""
    poll_summary = events.groupBy("job_id").agg(
        first_terminal_event()["state"].alias("state"),
        F.max("observed_at").alias("last_seen_at"),
    )
    # Use string keys because array_distinct hashes strings but compares structs pairwise.
    # The length prefix prevents collisions between different (bucket, object_key) pairs.
    asset_keys_sql = "transform(assets, asset -> concat(length(asset.bucket), ':', asset.bucket, asset.object_key))"
    return (
        jobs.join(poll_summary, "job_id", "left")
        .filter("state IS DISTINCT FROM 'COMPLETED'")
        .selectExpr(
            "job_id",
            "revision_id",
            "coalesce(state, 'PENDING') AS state",
            f"cast(size(array_distinct(array_compact({asset_keys_sql}))) AS bigint) AS n_assets",
            "last_seen_at",
        )
    )


def resolve_job_states_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reduce the poll log to each import job's first terminal state and its errors.

    Returns one row per job. A job that has reported neither COMPLETED nor ERROR is PENDING.
    """
    return resolve_job_states(
        *read_current_tables(spark, data_dir, root, "import_jobs", "job_events")
    )


def outstanding_jobs_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the incomplete import jobs, which block a revision until they are retried.

    Includes jobs that were never polled and jobs that reported ERROR before COMPLETED.
    """
    return get_outstanding_jobs(
        *read_current_tables(spark, data_dir, root, "import_jobs", "job_events")
    )
