"""Purge the open revisions abandoned by failed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.revisions import get_abandoned_revisions, filter_by_revisions
from almanac.scaling.joins import with_join_hint
from almanac.session import checkpoint, run_concurrently
from almanac.sources.ledger import IMPORT_JOBS, JOB_EVENTS, REVISION_ASSETS, REVISIONS
from almanac.sources.snapshots import MANIFESTS
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

PURGED_REVISIONS = Table(
    "purged_revisions",
    """revision_id string, dataset_name string, superseded_by string, n_jobs bigint, n_events bigint, n_assets bigint,
    bytes_freed bigint""",
)


def purge_abandoned_revisions(warehouse: Warehouse) -> DataFrame:
    """Rewrite the ledger tables without the open revisions superseded by a later finalized revision.

    Child rows are deleted before their parents, so an interrupted purge leaves no orphans. No snapshot is read or
    written: a purged revision's manifests are deleted, and its files are left for a retention policy to expire.
    """
    revisions, jobs, events, revision_assets = map(
        warehouse.read_before_run, (REVISIONS, IMPORT_JOBS, JOB_EVENTS, REVISION_ASSETS)
    )
    abandoned_revisions = checkpoint(get_abandoned_revisions(revisions))
    abandoned_jobs = filter_by_revisions(jobs, abandoned_revisions).select(
        "job_id", "revision_id"
    )
    report = warehouse.write(
        PURGED_REVISIONS,
        _with_purge_counts(
            abandoned_revisions, abandoned_jobs, events, revision_assets
        ),
    )
    purged_ids = with_join_hint(report.select("revision_id"))

    def delete_purged_rows(table: Table) -> None:
        warehouse.replace(
            table,
            warehouse.read_before_run(table).join(
                purged_ids, "revision_id", "left_anti"
            ),
        )

    if warehouse.has_writes(MANIFESTS):
        delete_purged_rows(MANIFESTS)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            JOB_EVENTS, events.join(abandoned_jobs, "job_id", "left_anti")
        ),
        lambda: delete_purged_rows(REVISION_ASSETS),
    )
    delete_purged_rows(IMPORT_JOBS)
    delete_purged_rows(REVISIONS)
    return report


def _with_purge_counts(
    abandoned_revisions: DataFrame,
    abandoned_jobs: DataFrame,
    events: DataFrame,
    revision_assets: DataFrame,
) -> DataFrame:
    """Add the number of jobs, poll events, assets and bytes purged with each revision. Duplicate rows count once."""
    polls = (
        events.join(abandoned_jobs, "job_id")
        .select("revision_id", "job_id", "seq")
        .distinct()
    )
    asset_totals = (
        filter_by_revisions(revision_assets, abandoned_revisions)
        .distinct()
        .groupBy("revision_id")
        .agg(F.expr("count(*) AS n_assets"), F.expr("sum(size) AS bytes_freed"))
    )
    return (
        abandoned_revisions.join(
            abandoned_jobs.groupBy("revision_id").agg(F.expr("count(*) AS n_jobs")),
            "revision_id",
            "left",
        )
        .join(
            polls.groupBy("revision_id").agg(F.expr("count(*) AS n_events")),
            "revision_id",
            "left",
        )
        .join(asset_totals, "revision_id", "left")
        .fillna(0)
    )


@with_own_run_ids
def purge_abandoned_revisions_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Purge the open revisions abandoned by failed runs, along with their jobs, poll events and revision assets.

    Returns one row per purged revision. A revision is purged only if its dataset has a strictly later finalized
    revision. Finalized revisions and each dataset's latest revision are always retained.
    """
    state_tables = ("revisions", "import_jobs", "job_events", "revision_assets")
    return purge_abandoned_revisions(
        Warehouse.over(spark, data_dir, root, run_id, *state_tables)
    )
