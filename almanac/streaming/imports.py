"""Streaming tables over import job poll events.

Neither stream has a watermark, because a poll may arrive arbitrarily late and must still correct the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almanac.functions.labels import first_matching_label
from almanac.functions.times import RUN_TIMEOUT_INTERVAL, utc_week_start
from almanac.operators.jobs import IS_TERMINAL, first_terminal_event, job_state_counts
from almanac.scaling.joins import prepare_for_skew_join
from almanac.session import checkpoint, run_concurrently
from almanac.sources.commit_feed import stream_commits
from almanac.sources.ledger import read_current_stream, read_current_table
from almanac.sources.warehouse import Table, Warehouse
from almanac.streaming.batches import in_weeks_of, start_stream, touched_by

# All jobs of a revision share one week partition: the week in which its first registered job started.
FOLLOWED_JOBS = Table("followed_jobs", "job_id string, revision_id string, week date")
JOB_STATES = Table(
    "job_states",
    f"{FOLLOWED_JOBS.schema}, state string, ended_at timestamp",
    key=("job_id",),
    partition_by=("week",),
)
REVISION_PROGRESS = Table(
    "revision_progress",
    "revision_id string, n_jobs bigint, n_completed bigint, n_failed bigint, status string, decided_at timestamp",
    key=("revision_id",),
)

_ALERT_DDL = "job_id string, deadline timestamp, n_polls bigint, last_state string, ended_at timestamp"
POLLS = Table(
    "polls",
    "job_id string, seq bigint, observed_at timestamp, state string, week date",
    partition_by=("week",),
)
POLL_CLOCK = Table("poll_clock", "observed_at timestamp")
# Unfinished jobs that are still within their deadline. A job is marked stalled once event time passes its deadline.
WATCHED_JOBS = Table("watched_jobs", _ALERT_DDL)
STALLED_JOBS = Table(
    "stalled_jobs", _ALERT_DDL, key=("job_id",), removal="deadline IS NULL"
)
_MISSED_DEADLINE_CONDITION = "ended_at IS NULL OR ended_at > deadline"


def stream_revision_progress(
    warehouse: Warehouse,
    events: DataFrame,
    jobs: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``job_states`` and ``revision_progress``.

    ``jobs`` is read once, and unregistered jobs are added to the stream because a job may never be polled. The state
    store then holds each job's revision and first terminal event, so a micro-batch reads only the week partitions of
    the affected revisions.
    """
    _register_new_jobs(warehouse, jobs)
    states = (
        events.filter(IS_TERMINAL)
        .unionByName(stream_commits(warehouse, FOLLOWED_JOBS), allowMissingColumns=True)
        .groupBy("job_id")
        .agg(
            F.max("revision_id").alias("revision_id"),
            F.max("week").alias("week"),
            first_terminal_event().alias("poll"),
        )
        .selectExpr(
            "job_id",
            "revision_id",
            "week",
            "poll.state",
            "poll.observed_at AS ended_at",
        )
    )
    return start_stream(
        warehouse, REVISION_PROGRESS.name, states, _update_progress, interval, "update"
    )


def _register_new_jobs(warehouse: Warehouse, jobs: DataFrame) -> None:
    registered = warehouse.read(FOLLOWED_JOBS)
    new_jobs = checkpoint(
        jobs.select("job_id", "revision_id", "started_at").join(
            registered, "job_id", "left_anti"
        )
    )
    if not new_jobs.isEmpty():
        revision_jobs = new_jobs.unionByName(
            registered.transform(touched_by(new_jobs, ["revision_id"])),
            allowMissingColumns=True,
        )
        week = F.coalesce(F.min("week"), utc_week_start(F.min("started_at"))).alias(
            "week"
        )
        jobs_with_week = new_jobs.join(
            prepare_for_skew_join(revision_jobs.groupBy("revision_id").agg(week)),
            "revision_id",
        )
        warehouse.write(
            FOLLOWED_JOBS,
            jobs_with_week,
            step=f"after{warehouse.version(FOLLOWED_JOBS)}",
        )


def _update_progress(warehouse: Warehouse, batch: DataFrame) -> None:
    updated_jobs = (
        checkpoint(batch).filter("revision_id IS NOT NULL").fillna({"state": "PENDING"})
    )
    warehouse.write(JOB_STATES, updated_jobs.hint("rebalance", "week"))
    filter_by_keys = touched_by(updated_jobs, ["revision_id"])
    week_filter = in_weeks_of(updated_jobs)
    states = warehouse.read(
        JOB_STATES, lambda df: filter_by_keys(df.filter(week_filter))
    )
    warehouse.write(REVISION_PROGRESS, _aggregate_progress(states))


def _aggregate_progress(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("revision_id")
        .agg(
            *job_state_counts(),
            F.expr("min(ended_at) FILTER (WHERE state = 'ERROR') AS first_failure_at"),
            F.expr("max(ended_at) AS last_end_at"),
        )
        .withColumn(
            "status",
            first_matching_label(
                {"failed": "n_failed > 0", "ready": "n_completed = n_jobs"}, "waiting"
            ),
        )
        .withColumn(
            "decided_at", F.expr("if(status = 'ready', last_end_at, first_failure_at)")
        )
    )


def stream_stalled_jobs(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``stalled_jobs``. Event time advances with any job's polls, so idle jobs also time out."""
    jobs = events.groupBy("job_id").agg(
        F.expr(f"min(observed_at) + {RUN_TIMEOUT_INTERVAL} AS deadline"),
        F.expr(f"min(observed_at) FILTER (WHERE {IS_TERMINAL}) AS ended_at"),
    )
    # Each micro-batch contains the new polls and, from the state store, one row per affected job.
    updates = events.drop("errors").unionByName(jobs, allowMissingColumns=True)
    return start_stream(
        warehouse, STALLED_JOBS.name, updates, _update_alerts, interval, "update"
    )


def _update_alerts(warehouse: Warehouse, batch: DataFrame) -> None:
    batch = checkpoint(batch)
    new_polls = (
        batch.filter("deadline IS NULL")
        .withColumn("week", utc_week_start("observed_at"))
        .select(*POLLS.struct.names)
    )
    jobs = batch.filter("deadline IS NOT NULL").select("job_id", "deadline", "ended_at")
    existing_polls = warehouse.read_before_run(POLLS, touched_by(jobs, ["job_id"]))
    existing_polls = existing_polls.filter(
        in_weeks_of(jobs, F.expr(f"deadline - {RUN_TIMEOUT_INTERVAL}"), "deadline")
    )
    idle_jobs = warehouse.read_before_run(WATCHED_JOBS).join(
        jobs, "job_id", "left_anti"
    )
    candidates = checkpoint(
        idle_jobs.unionByName(
            _with_poll_summary(jobs, new_polls.unionByName(existing_polls))
        )
    )

    previous_max_time = warehouse.read_before_run(POLL_CLOCK)
    max_time = previous_max_time.union(new_polls.select("observed_at")).agg(
        F.max("observed_at").alias("observed_at")
    )
    is_expired = F.col("deadline") < warehouse.replace(POLL_CLOCK, max_time).scalar()
    # Only a job whose deadline passed before this batch can have an alert to retract.
    retractions = (
        candidates.filter(f"NOT ({_MISSED_DEADLINE_CONDITION})")
        .filter(F.col("deadline") < previous_max_time.scalar())
        .select("job_id")
    )
    alerts = (
        candidates.filter(_MISSED_DEADLINE_CONDITION)
        .filter(is_expired)
        .unionByName(retractions, allowMissingColumns=True)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(POLLS, new_polls),
        lambda: warehouse.write(STALLED_JOBS, alerts),
        lambda: warehouse.replace(
            WATCHED_JOBS,
            candidates.filter(_MISSED_DEADLINE_CONDITION)
            .filter(~is_expired)
            .hint("rebalance"),
        ),
    )


def _with_poll_summary(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Add each job's poll count and last reported state as of its deadline."""
    return (
        polls.distinct()
        .join(jobs, "job_id")
        .filter("observed_at <= deadline")
        .groupBy(*jobs.columns)
        .agg(
            F.expr("count(*) AS n_polls"),
            F.expr("max_by(state, struct(observed_at, seq)) AS last_state"),
        )
    )


def stream_revision_progress_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process pending import polls and return each revision's status: ready to finalize, failed or waiting.

    Returns one row per revision that has jobs. A late-arriving earlier terminal poll corrects the result.
    """
    warehouse = Warehouse(spark, root)
    events = read_current_stream(warehouse, data_dir, "job_events", files_per_batch)
    stream_revision_progress(
        warehouse, events, read_current_table(spark, data_dir, root, "import_jobs")
    ).awaitTermination()
    return warehouse.read(REVISION_PROGRESS)


def stream_stalled_jobs_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process pending import polls and return the jobs that did not reach a terminal state before the timeout.

    A job times out 900 seconds after its first poll. A late-arriving poll can retract an alert.
    """
    warehouse = Warehouse(spark, root)
    events = read_current_stream(warehouse, data_dir, "job_events", files_per_batch)
    stream_stalled_jobs(warehouse, events).awaitTermination()
    return warehouse.read(STALLED_JOBS)
