"""Revisions: full snapshots of a dataset, opened before their imports and finalized after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import stable_id
from almanac.functions.names import REVISIONS_FOLDER
from almanac.functions.times import utc_date
from almanac.operators.jobs import explode_job_assets, job_state_counts, with_job_states
from almanac.scaling.joins import prepare_for_skew_join
from almanac.scaling.ordering import WindowGroups, last_per_group, running_min
from almanac.schemas import REVISION_ASSET_KEYS
from almanac.sources.ledger import read_current_tables

COMMENT_PREFIX = "Revision Updates v"
IS_OPEN = "finalized IS NOT TRUE"
PROGRESS_COUNT_COLUMNS = [
    "n_jobs",
    "n_completed",
    "n_failed",
    "n_pending",
    "n_planned",
    "n_imported",
]


def build_open_revisions(datasets: DataFrame, opened_by: str) -> DataFrame:
    """Build a job's open revisions from catalog rows, deriving each ID from ``dataset_name`` and ``created_at``."""
    revision_id = stable_id("revision", "dataset_name", F.unix_micros("created_at"))
    return datasets.withColumns(
        {"revision_id": revision_id, "opened_by": F.lit(opened_by)}
    ).selectExpr(
        "*",
        f"concat(data_set_arn, '{REVISIONS_FOLDER}', revision_id) AS revision_arn",
        "false AS finalized",
        "cast(NULL AS string) AS comment",
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each dataset's latest revision, breaking ties by the highest ``revision_id``."""
    return last_per_group(revisions, ["dataset_name"], "created_at", "revision_id")


def get_abandoned_revisions(revisions: DataFrame) -> DataFrame:
    """Return open revisions that have a strictly later finalized revision, with the earliest as ``superseded_by``."""
    # Sort newest first, with open before finalized on ties, so only strictly later finalized revisions precede a row.
    timeline = revisions.selectExpr(
        "revision_id",
        "dataset_name",
        "created_at",
        "-unix_micros(created_at) AS age",
        "finalized IS TRUE AS is_final",
    )
    successor = running_min(
        F.expr("CASE WHEN is_final THEN struct(created_at, revision_id) END")
    )
    return (
        WindowGroups.of(revisions, "dataset_name")
        .in_order(timeline, ["age", "is_final", "revision_id"], successor=successor)
        .filter("NOT is_final AND successor IS NOT NULL")
        .selectExpr(
            "revision_id", "dataset_name", "successor.revision_id AS superseded_by"
        )
    )


def reconcile_planned_assets(jobs: DataFrame, revision_assets: DataFrame) -> DataFrame:
    """Return ``times_planned``, ``is_imported`` and the lowest ``job_id`` for each revision and asset."""
    planned_assets = explode_job_assets(jobs).select(*REVISION_ASSET_KEYS, "job_id")
    return (
        planned_assets.unionByName(
            revision_assets.select(*REVISION_ASSET_KEYS), allowMissingColumns=True
        )
        .groupBy(*REVISION_ASSET_KEYS)
        .agg(
            F.expr("count(job_id) AS times_planned"),
            F.expr("bool_or(job_id IS NULL) AS is_imported"),
            F.expr("min(job_id) AS job_id"),
        )
    )


def compute_import_progress(
    jobs: DataFrame, events: DataFrame, revision_assets: DataFrame
) -> DataFrame:
    """Compute ``PROGRESS_COUNT_COLUMNS`` per revision: jobs by state, and distinct planned and imported assets."""
    job_counts = (
        with_job_states(jobs.select("job_id", "revision_id"), events)
        .groupBy("revision_id")
        .agg(*job_state_counts())
    )
    asset_counts = (
        reconcile_planned_assets(jobs, revision_assets)
        .groupBy("revision_id")
        .agg(
            F.expr("count_if(times_planned > 0) AS n_planned"),
            F.expr("count_if(is_imported) AS n_imported"),
        )
    )
    return job_counts.join(asset_counts, "revision_id", "full")


def finalize_ready_revisions(
    revisions: DataFrame, progress: DataFrame, comment_date: Column | None = None
) -> DataFrame:
    """Add ``PROGRESS_COUNT_COLUMNS`` and ``is_ready``, and mark the ready revisions as finalized.

    An open revision is ready if it has at least one job, all its jobs completed, and its imported and planned asset
    counts match. Its comment is then set using ``comment_date``, which defaults to its UTC creation date. Revisions
    that are already finalized are unchanged.
    """
    is_ready = F.expr(
        f"{IS_OPEN} AND n_jobs > 0 AND n_completed = n_jobs AND n_imported = n_planned"
    )
    dated_comment = F.concat(
        F.lit(COMMENT_PREFIX),
        (utc_date("created_at") if comment_date is None else comment_date).cast(
            "string"
        ),
    )
    return (
        revisions.join(progress, "revision_id", "left")
        .fillna(0, PROGRESS_COUNT_COLUMNS)
        .withColumns(
            {
                "is_ready": is_ready,
                "finalized": is_ready | F.expr("finalized IS TRUE"),
                "comment": F.when(is_ready, dated_comment).otherwise(F.col("comment")),
            }
        )
    )


def filter_by_revisions(df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``revision_id`` is in ``revisions``."""
    return df.join(
        prepare_for_skew_join(revisions.select("revision_id")),
        "revision_id",
        "left_semi",
    )


def get_latest_revision_status(catalog: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each dataset's latest revision and whether it is finalized, ignoring older finalized revisions."""
    return (
        catalog.select("dataset_name")
        .join(get_latest_revisions(revisions), "dataset_name", "left")
        .selectExpr(
            "dataset_name",
            "revision_id",
            "created_at",
            "finalized IS TRUE AS is_finalized",
        )
    )


def latest_revision_status_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report whether each dataset's latest revision is finalized.

    Returns one row per dataset in the catalog. A dataset with no revisions is reported as not finalized.
    """
    return get_latest_revision_status(
        *read_current_tables(spark, data_dir, root, "dataset_catalog", "revisions")
    )
