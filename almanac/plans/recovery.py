"""Resume interrupted runs and recover unpublished changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import etag_matches
from almanac.functions.labels import first_matching_label
from almanac.functions.times import add_microsecond
from almanac.operators.assets import derive_object_keys
from almanac.operators.catalog import get_valid_datasets
from almanac.operators.jobs import MAX_PARALLEL_JOBS, with_job_states
from almanac.operators.publishing import (
    IS_ACCEPTED,
    PRODUCT_OUTCOME_RULES,
    get_publication_times,
    get_unpublished_revisions,
)
from almanac.operators.revisions import (
    IS_OPEN,
    finalize_ready_revisions,
    build_open_revisions,
    get_latest_revisions,
    filter_by_revisions,
)
from almanac.plans.fencing import announced_since_release, revised_since
from almanac.plans.imports import assign_jobs, copy_from_store, record_ends
from almanac.plans.release import publish, record_finalized, release, saved_progress
from almanac.schemas import REVISION_ASSET_KEYS, SCHEMAS
from almanac.session import checkpoint
from almanac.sources.inputs import read_table
from almanac.sources.ledger import (
    CHANGE_SETS,
    IMPORT_JOBS,
    JOB_EVENTS,
    REVISION_ASSETS,
    REVISIONS,
    read_current_tables,
)
from almanac.sources.object_store import SUPERSEDED, ObjectStore
from almanac.sources.turns import acquire_fencing_token
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

RESUME_OUTCOMES = Table(
    "resume_outcomes",
    "dataset_name string, revision_id string, n_redone bigint, n_assets bigint, outcome string",
)
RECOVERIES = Table(
    "recoveries",
    f"{SCHEMAS['revisions']}, baseline_revision_id string, n_assets bigint, n_behind bigint",
)

# Outcome rules for a resumed revision. The first matching rule applies; the default is 'published'.
RESUME_EXIT_RULES = {
    SUPERSEDED: "is_superseded AND published_at IS NULL AND is_accepted IS NULL",
    "import_failed": "n_redone > 0 AND n_completed < n_jobs",
    "finalize_failed": "NOT finalized",
    "already_published": "published_at IS NOT NULL",
    **PRODUCT_OUTCOME_RULES,
    "publish_failed": "is_accepted IS NULL",
}


def resume_refresh(
    warehouse: Warehouse,
    products: DataFrame,
    max_parallel_jobs: int | None = MAX_PARALLEL_JOBS,
) -> DataFrame:
    """Resume importing, finalizing and publishing each dataset's latest revision, using only persisted state.

    Only incomplete jobs are retried. If a retry fails, the job's events and imported assets are left unchanged.
    """
    superseded = revised_since(warehouse).withColumn("is_superseded", F.lit(True))
    latest_revisions = checkpoint(
        get_latest_revisions(warehouse.read_before_run(REVISIONS)).join(
            superseded, "dataset_name", "left"
        )
    )
    jobs = warehouse.read(IMPORT_JOBS)
    open_revisions = latest_revisions.filter(f"{IS_OPEN} AND is_superseded IS NULL")
    job_states = with_job_states(
        filter_by_revisions(jobs, open_revisions), warehouse.read_before_run(JOB_EVENTS)
    )
    incomplete_jobs = checkpoint(
        job_states.filter("state <> 'COMPLETED'").select(*jobs.columns)
    )
    retry_results = copy_from_store(warehouse, incomplete_jobs, max_parallel_jobs)
    record_ends(
        warehouse,
        filter_by_revisions(retry_results, open_revisions).filter(
            "state = 'COMPLETED'"
        ),
    )

    updated_revisions = checkpoint(
        finalize_ready_revisions(
            latest_revisions, saved_progress(warehouse, latest_revisions)
        )
    )
    active_revisions = updated_revisions.filter("is_superseded IS NULL")
    prior_change_sets = warehouse.read_before_run(CHANGE_SETS)
    record_finalized(warehouse, active_revisions)
    accepted = publish(
        warehouse,
        get_unpublished_revisions(active_revisions, prior_change_sets),
        products,
    ).filter(IS_ACCEPTED)

    outcomes = (
        updated_revisions.join(
            incomplete_jobs.groupBy("revision_id").agg(F.count("*").alias("n_redone")),
            "revision_id",
            "left",
        )
        .join(get_publication_times(prior_change_sets), "revision_id", "left")
        .join(
            accepted.selectExpr("revision_id", "true AS is_accepted"),
            "revision_id",
            "left",
        )
        .join(products, "product_id", "left")
        .fillna(0, ["n_redone"])
        .withColumns(
            {
                "n_assets": F.col("n_imported"),
                "outcome": first_matching_label(RESUME_EXIT_RULES, "published"),
            }
        )
    )
    return warehouse.write(RESUME_OUTCOMES, outcomes)


def recover_unpublished_changes(
    warehouse: Warehouse,
    catalog: DataFrame,
    sources: DataFrame,
    products: DataFrame,
    announced_only: bool = False,
    max_parallel_jobs: int | None = MAX_PARALLEL_JOBS,
) -> DataFrame:
    """Release a new revision of each dataset whose stored objects differ from its baseline (latest finalized revision).

    A refresh compares downloads with the store, so it treats such a dataset as up to date. This job compares the store
    with the baseline instead. With ``announced_only``, it checks only datasets with uploads since their last release.
    """
    acquire_fencing_token(warehouse)
    store = ObjectStore(warehouse)
    datasets = get_valid_datasets(catalog)
    if announced_only:
        datasets = checkpoint(
            datasets.join(
                announced_since_release(warehouse), "dataset_name", "left_semi"
            )
        )
    objects = checkpoint(_compare_with_baselines(warehouse, store, datasets, sources))
    stale_datasets = (
        objects.groupBy(
            "dataset_name", F.col("revision_id").alias("baseline_revision_id")
        )
        .agg(
            F.expr("count(*) AS n_assets"),
            F.expr("count_if(in_baseline IS NOT TRUE) AS n_behind"),
            F.greatest(
                F.current_timestamp(), add_microsecond(F.max("created_at"))
            ).alias("created_at"),
        )
        .filter("n_behind > 0")
    )
    revisions = warehouse.write(
        RECOVERIES,
        build_open_revisions(stale_datasets.join(datasets, "dataset_name"), "recovery"),
    )

    job_assignments = assign_jobs(
        objects.drop("revision_id")
        .join(revisions, "dataset_name")
        .select(*REVISION_ASSET_KEYS)
    )
    return release(
        warehouse, revisions, job_assignments, store.locate, products, max_parallel_jobs
    ).selectExpr(
        "dataset_name",
        "baseline_revision_id",
        "n_assets",
        "n_behind",
        "n_jobs",
        "revision_outcome AS outcome",
    )


def _compare_with_baselines(
    warehouse: Warehouse, store: ObjectStore, datasets: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return each stored source object with its baseline revision and a checksum match flag, ``in_baseline``."""
    latest_finalized = get_latest_revisions(
        warehouse.read_before_run(REVISIONS).filter("finalized")
    )
    baselines = checkpoint(
        datasets.join(latest_finalized, "dataset_name", "left").select(
            "dataset_name", "bucket", "revision_id", "created_at"
        )
    )
    source_keys = (
        derive_object_keys(sources)
        .filter("problem IS NULL")
        .select("dataset_name", "object_key")
    )
    baseline_assets = filter_by_revisions(
        warehouse.read_before_run(REVISION_ASSETS), baselines
    ).distinct()
    return (
        store.checksums(source_keys.join(baselines, "dataset_name"))
        .join(baseline_assets, REVISION_ASSET_KEYS, "left")
        .select(
            "dataset_name",
            *REVISION_ASSET_KEYS,
            "created_at",
            etag_matches().alias("in_baseline"),
        )
    )


@with_own_run_ids
def resume_refresh_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    max_parallel_jobs: int | None = MAX_PARALLEL_JOBS,
) -> DataFrame:
    """Retry the incomplete imports of each dataset's latest revision, then finalize and publish it.

    Returns one row per dataset with a revision. Completed jobs are not rerun, and no new revision is opened.
    """
    state_tables = (
        "revisions",
        "import_jobs",
        "job_events",
        "revision_assets",
        "stored_objects",
        "change_sets",
    )
    warehouse = Warehouse.over(spark, data_dir, root, run_id, *state_tables)
    return resume_refresh(
        warehouse, read_table(spark, data_dir, "products"), max_parallel_jobs
    )


@with_own_run_ids
def recover_unpublished_changes_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    announced_only: bool = False,
    max_parallel_jobs: int | None = MAX_PARALLEL_JOBS,
) -> DataFrame:
    """Publish changes that were stored but never included in a finalized revision.

    Returns one row per stale dataset, each of which gets a new revision of all its objects. Nothing is downloaded, and
    the store is not modified. With --announced-only, only datasets that a job has uploaded to under this root are read.
    """
    warehouse = Warehouse.over(
        spark, data_dir, root, run_id, "stored_objects", "revisions", "revision_assets"
    )
    inputs = read_current_tables(
        spark, data_dir, root, "dataset_catalog", "asset_sources", "products"
    )
    return recover_unpublished_changes(
        warehouse, *inputs, announced_only, max_parallel_jobs
    )
