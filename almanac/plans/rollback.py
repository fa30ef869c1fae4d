"""Point-in-time rollback of published datasets. Nothing is deleted: the old files are published as a new revision."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import strip_etag_quotes
from almanac.functions.labels import first_matching_label
from almanac.functions.names import is_unsafe_key, object_key
from almanac.functions.times import add_microsecond
from almanac.operators.catalog import get_valid_datasets
from almanac.operators.jobs import MAX_PARALLEL_JOBS
from almanac.operators.revisions import build_open_revisions, get_latest_revisions
from almanac.plans.imports import assign_jobs
from almanac.plans.rebuild import (
    all_offers,
    donated_bytes,
    donors_among,
    logged_checksums,
    offers_of,
)
from almanac.plans.release import release
from almanac.plans.uploads import UNSTORED, Uploads
from almanac.reports.publications import get_published_assets_as_of
from almanac.scaling.joins import (
    join_files,
    prefilter_by_bitmap,
    prefilter_by_values,
    prepare_for_skew_join,
)
from almanac.scaling.ordering import last_per_group
from almanac.schemas import OBJECT_KEYS, REVISION_ASSET_KEYS
from almanac.session import checkpoint
from almanac.sources.ledger import (
    CHANGE_SETS,
    REVISION_ASSETS,
    REVISIONS,
    read_current_tables,
)
from almanac.sources.object_store import ObjectStore, with_etag
from almanac.sources.turns import acquire_fencing_token
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

# The assets to restore. Persisted first, because they are derived from store state that the run later modifies.
ROLLBACK_TARGETS = Table(
    "rollback_targets",
    """dataset_name string, revision_id string, created_at timestamp, bucket string, object_key string, etag string,
    checksum string, has_moved_on boolean, has_changes boolean,
    donor struct<download_id: bigint, dataset_name: string, run_date: date, bucket: string, object_key: string>""",
)
ROLLBACK_PLANS = Table(
    "rollback_plans",
    """dataset_name string, target_revision_id string, n_assets bigint, n_changed bigint, early_end string,
    created_at timestamp""",
)
ROLLBACK_OUTCOMES = Table(
    "rollback_outcomes",
    "dataset_name string, target_revision_id string, outcome string, n_assets bigint, n_written bigint",
)

# Reasons to skip a dataset's rollback.
EARLY_EXIT_RULES = {
    "up_to_date": "has_moved_on IS NULL",
    "bytes_lost": "any_lost",
    "store_failed": "any_unsafe",
}
_ENTRY_COLUMNS = ["dataset_name", *OBJECT_KEYS, "etag"]


def rollback_datasets(
    warehouse: Warehouse,
    catalog: DataFrame,
    downloads: DataFrame,
    products: DataFrame,
    moment: datetime,
    max_parallel_jobs: int | None = MAX_PARALLEL_JOBS,
) -> DataFrame:
    """Restore and republish each valid dataset's files as of ``moment``, all or nothing, and return the outcomes."""
    acquire_fencing_token(warehouse)
    datasets = get_valid_datasets(catalog)
    if (targets := warehouse.written(ROLLBACK_TARGETS)) is None:
        resolved_targets = _with_source_downloads(
            _get_rollback_targets(warehouse, datasets, moment),
            downloads,
            ObjectStore(warehouse),
        )
        targets = warehouse.write(ROLLBACK_TARGETS, resolved_targets)
    plans = warehouse.write(ROLLBACK_PLANS, _build_rollback_plans(warehouse, targets))
    eligible_plans = plans.filter("early_end IS NULL")
    assets_to_restore = checkpoint(
        targets.join(eligible_plans, "dataset_name", "left_semi")
    )
    contents = donated_bytes(warehouse, assets_to_restore, downloads)

    def attach_content(assets: DataFrame) -> DataFrame:
        return join_files(contents, assets, ["checksum"])

    # If two datasets' revisions reference the same object, store the content from the newer revision.
    latest_per_object = last_per_group(
        assets_to_restore, OBJECT_KEYS, "created_at", "revision_id"
    )
    objects = checkpoint(
        latest_per_object.filter("has_changes").select(*OBJECT_KEYS, "checksum")
    )
    changed_assets = assets_to_restore.filter("has_changes").join(
        objects, OBJECT_KEYS, "left_semi"
    )
    uploads = Uploads.stage(
        warehouse, changed_assets, with_etag(attach_content(objects))
    ).promote("rollback_datasets")
    revisions = build_open_revisions(
        uploads.of_sound_datasets(eligible_plans).join(datasets, "dataset_name"),
        "rollback_datasets",
    )
    revisions = checkpoint(revisions)

    new_revision_ids = prepare_for_skew_join(
        revisions.select("dataset_name", "revision_id")
    )
    planned_assets = assets_to_restore.drop("revision_id").join(
        new_revision_ids, "dataset_name"
    )
    job_assignments = assign_jobs(
        planned_assets.select(*REVISION_ASSET_KEYS, "etag", "checksum")
    )
    release_results = release(
        warehouse,
        revisions,
        job_assignments,
        attach_content,
        products,
        max_parallel_jobs,
    )
    outcomes = (
        uploads.stop_failed(plans.withColumn("stop_reason", F.lit(None)))
        .join(
            release_results.select("dataset_name", "revision_id", "revision_outcome"),
            "dataset_name",
            "left",
        )
        .withColumn(
            "outcome",
            F.coalesce("early_end", first_matching_label(UNSTORED), "revision_outcome"),
        )
        .withColumn("n_written", F.expr("if(revision_id IS NULL, 0, n_changed)"))
    )
    return warehouse.write(ROLLBACK_OUTCOMES, outcomes)


def _get_rollback_targets(
    warehouse: Warehouse, datasets: DataFrame, moment: datetime
) -> DataFrame:
    """Return the assets published as of ``moment``, without reading their content.

    ``has_moved_on`` is true if the dataset's latest finalized revision differs from them, and null otherwise.
    """
    revisions, change_sets, revision_assets = map(
        warehouse.read_before_run, (REVISIONS, CHANGE_SETS, REVISION_ASSETS)
    )
    revisions = revisions.join(datasets, "dataset_name", "left_semi")
    published_assets = checkpoint(
        get_published_assets_as_of(revisions, change_sets, revision_assets, moment)
        .join(revisions.select("revision_id", "created_at"), "revision_id")
        .select(
            *_ENTRY_COLUMNS,
            "revision_id",
            "created_at",
            strip_etag_quotes("etag").alias("checksum"),
        )
    )
    current_assets = revision_assets.join(
        get_latest_revisions(revisions.filter("finalized")), "revision_id"
    )
    changed_datasets = (
        current_assets.selectExpr(*_ENTRY_COLUMNS, "true AS is_current")
        .union(published_assets.selectExpr(*_ENTRY_COLUMNS, "false"))
        .groupBy(*_ENTRY_COLUMNS)
        .agg(F.expr("min(is_current) = max(is_current) AS has_moved_on"))
        .filter("has_moved_on")
        .select("dataset_name", "has_moved_on")
        .distinct()
    )
    return checkpoint(
        published_assets.join(
            prepare_for_skew_join(changed_datasets), "dataset_name", "left"
        )
    )


def _with_source_downloads(
    targets: DataFrame, downloads: DataFrame, store: ObjectStore
) -> DataFrame:
    """For changed datasets, add each target's content source (``donor``) and whether the store differs (``has_changes``).

    Nearly all content is found under the targets' own keys or in those assets' own downloads. The rest of the download
    log and the store is scanned only if some checksums remain unmatched.
    """
    targets_to_resolve = targets.filter("has_moved_on")
    stored_checksums = checkpoint(
        store.checksums(targets_to_resolve.select(*OBJECT_KEYS).distinct())
    )
    dataset_downloads = prefilter_by_values(
        downloads, targets_to_resolve, "dataset_name"
    ).withColumn("object_key", object_key())
    download_checksums = logged_checksums(
        prefilter_by_bitmap(
            dataset_downloads, targets_to_resolve, ["dataset_name", "object_key"]
        )
    )
    content_sources = checkpoint(
        donors_among(
            offers_of(download_checksums, stored_checksums, targets_to_resolve)
        )
    )
    unmatched_checksums = checkpoint(
        targets_to_resolve.select("checksum")
        .distinct()
        .join(content_sources, "checksum", "left_anti")
    )
    if not unmatched_checksums.isEmpty():
        fallback_sources = donors_among(
            all_offers(downloads, store, unmatched_checksums)
        )
        content_sources = content_sources.unionByName(
            fallback_sources.join(unmatched_checksums, "checksum", "left_semi")
        )
    return (
        targets.join(prepare_for_skew_join(content_sources), "checksum", "left")
        .join(
            stored_checksums.select(
                *OBJECT_KEYS, F.struct("md5", "size").alias("stored")
            ),
            OBJECT_KEYS,
            "left",
        )
        .withColumn("has_changes", F.expr("stored IS DISTINCT FROM struct(md5, size)"))
    )


def _build_rollback_plans(warehouse: Warehouse, targets: DataFrame) -> DataFrame:
    """Return each dataset's asset counts, skip reason, and a ``created_at`` later than all its existing revisions."""
    created_at = F.greatest(
        F.current_timestamp(), add_microsecond(F.max("created_at"))
    ).alias("created_at")
    return (
        targets.groupBy(
            "dataset_name",
            "has_moved_on",
            F.col("revision_id").alias("target_revision_id"),
        )
        .agg(
            F.expr("count(*) AS n_assets"),
            F.expr("count_if(has_changes) AS n_changed"),
            F.expr("bool_or(donor IS NULL) AS any_lost"),
            F.bool_or(is_unsafe_key()).alias("any_unsafe"),
        )
        .join(
            warehouse.read_before_run(REVISIONS)
            .groupBy("dataset_name")
            .agg(created_at),
            "dataset_name",
        )
        .withColumn("early_end", first_matching_label(EARLY_EXIT_RULES))
    )


@with_own_run_ids
def rollback_datasets_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    moment: datetime = datetime(2024, 3, 1, tzinfo=UTC),
    only: Sequence[str] = (),
    max_parallel_jobs: int | None = MAX_PARALLEL_JOBS,
) -> DataFrame:
    """Roll datasets back to a point in time by restoring the files published then and releasing them as a new revision.

    Returns one row per valid dataset published by that time, optionally filtered by --only. A dataset is left unchanged
    if it is up_to_date, its old content is unrecoverable (bytes_lost) or it can't be stored (store_failed).
    """
    state_tables = ("revisions", "revision_assets", "change_sets", "stored_objects")
    warehouse = Warehouse.over(spark, data_dir, root, run_id, *state_tables)
    catalog, downloads, products = read_current_tables(
        spark, data_dir, root, "dataset_catalog", "downloads", "products"
    )
    if only:
        catalog = catalog.filter(F.col("dataset_name").isin(list(only)))
    return rollback_datasets(
        warehouse, catalog, downloads, products, moment, max_parallel_jobs
    )
