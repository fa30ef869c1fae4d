"""Sync the object store with the latest downloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import quote_etag
from almanac.functions.labels import first_matching_label
from almanac.functions.names import is_unsafe_key
from almanac.operators.assets import validate_object_keys
from almanac.operators.changes import check_runs, detect_changes, due_payloads
from almanac.operators.payloads import prune_downloads, join_download_content
from almanac.plans.fencing import compared_since
from almanac.plans.uploads import Payloads, Uploads
from almanac.scaling.joins import prepare_for_skew_join
from almanac.schemas import ASSET_KEYS, OBJECT_KEYS
from almanac.session import checkpoint
from almanac.sources.ledger import CHANGES, read_current_tables
from almanac.sources.object_store import (
    ANNOUNCED_UPLOADS,
    SUPERSEDED,
    ObjectStore,
    with_etag,
)
from almanac.sources.turns import acquire_fencing_token, with_fencing_token
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

_ASSET_LOCATION_SCHEMA = (
    "dataset_name string, asset_name string, bucket string, object_key string"
)

RECEIPTS = Table(
    "receipts",
    f"{_ASSET_LOCATION_SCHEMA}, action string, etag string, size bigint, error string",
)
ASSET_LISTS = Table(
    "asset_lists", f"{_ASSET_LOCATION_SCHEMA}, uploaded boolean, etag string"
)
STOPPED_DATASETS = Table(
    "stopped_datasets", "dataset_name string, run_date date, stop_reason string"
)

# Reasons to reject an individual asset's write.
REJECTION_RULES = {
    "no_payload": "failed",
    "unsafe_key": "problem = 'unsafe'",
    "shared_key": "problem = 'shared'",
}


def detect_and_save_changes(
    warehouse: Warehouse, load_payloads: Callable[[], DataFrame], probe: bool = False
) -> DataFrame:
    """Compare payload checksums with the store and persist the result, which a restarted run reuses.

    The index is trusted, except for keys whose write was interrupted by a crash. With ``probe``, every safe key is
    checked against the store itself.
    """
    if (changes := warehouse.written(CHANGES)) is None:
        acquire_fencing_token(warehouse)
        store = ObjectStore(warehouse)
        payloads = load_payloads()
        if probe:
            payloads = checkpoint(payloads)
            store.probe(payloads.filter(~is_unsafe_key()))
        elif (
            warehouse.has_writes(ANNOUNCED_UPLOADS)
            and not (unconfirmed_uploads := checkpoint(store.in_doubt())).isEmpty()
        ):
            store.probe(unconfirmed_uploads)
        changes = warehouse.write(
            CHANGES,
            with_fencing_token(warehouse, detect_changes(payloads, store.index())),
        )
    return changes.drop("turn")


def save_latest_changes(
    warehouse: Warehouse, catalog: DataFrame, downloads: DataFrame, probe: bool = False
) -> DataFrame:
    """Run ``detect_and_save_changes`` on the latest run of each valid dataset."""
    return detect_and_save_changes(
        warehouse, lambda: due_payloads(catalog, downloads), probe
    )


def validate_runs(changes: DataFrame) -> DataFrame:
    """Return ``n_assets``, ``n_changed`` and a nullable ``stop_reason`` for each dataset.

    Nested names can map two datasets to the same object key. If both are otherwise valid but have different content for
    that key, they would overwrite each other on every run, so both are stopped with 'key_clash'.
    """
    runs = check_runs(changes, F.count_if("has_changes").alias("n_changed"))
    valid_assets = changes.join(
        runs.filter("stop_reason IS NOT NULL"), "dataset_name", "left_anti"
    )
    conflicting_keys = (
        valid_assets.groupBy(*OBJECT_KEYS)
        .agg(F.expr("min(md5) <> max(md5) AS is_contested"))
        .filter("is_contested")
    )
    conflicting_datasets = (
        valid_assets.join(prepare_for_skew_join(conflicting_keys), OBJECT_KEYS)
        .select("dataset_name", "is_contested")
        .distinct()
    )
    stop_reason = F.coalesce(
        "stop_reason", first_matching_label({"key_clash": "is_contested"})
    )
    return (
        runs.join(conflicting_datasets, "dataset_name", "left")
        .withColumn("stop_reason", stop_reason)
        .drop("is_contested")
    )


def with_rejection_reasons(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Add a ``refusal`` column for assets written independently: a ``REJECTION_RULES`` label, 'superseded' or null."""
    superseded_keys = compared_since(warehouse, *OBJECT_KEYS).withColumn(
        "is_seen", F.lit(True)
    )
    assets = validate_object_keys(changes, within=["bucket"]).join(
        superseded_keys, OBJECT_KEYS, "left"
    )
    return assets.withColumn(
        "refusal",
        first_matching_label(
            {**REJECTION_RULES, SUPERSEDED: "has_changes AND is_seen"}
        ),
    )


def stage_payloads(
    warehouse: Warehouse, assets: DataFrame, downloads: DataFrame
) -> Payloads:
    """Stage the payloads for a subset of ``save_latest_changes`` rows, pruning the download log to those rows."""
    return Payloads.stage(
        warehouse,
        assets,
        prune_downloads(downloads, assets, "download_id", "download_id"),
    )


def stage_uploads(
    warehouse: Warehouse,
    assets: DataFrame,
    payloads: Payloads,
    rejection_reason: Column | None = None,
) -> Uploads:
    """Stage the assets' payloads for upload to the store. Assets that share a key must have identical payloads."""
    objects = payloads.attach(
        assets.groupBy(*OBJECT_KEYS).agg(F.max("download_id").alias("download_id"))
    )
    return Uploads.stage(warehouse, assets, objects, rejection_reason)


def sync_sources(
    warehouse: Warehouse, catalog: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Upload changed assets, all or nothing per dataset, and return the full asset list of each changed dataset."""
    changes = save_latest_changes(warehouse, catalog, downloads)
    runs = checkpoint(validate_runs(changes))
    assets_to_upload = changes.filter("has_changes").join(
        runs.filter("stop_reason IS NULL"), "dataset_name", "left_semi"
    )
    assets_to_upload = checkpoint(assets_to_upload)
    uploads = stage_uploads(
        warehouse,
        assets_to_upload,
        stage_payloads(warehouse, assets_to_upload, downloads),
    )
    runs = uploads.promote("sync_sources").stop_failed(runs)
    warehouse.write(STOPPED_DATASETS, runs.filter("stop_reason IS NOT NULL"))
    asset_lists = changes.join(
        runs.filter("stop_reason IS NULL AND n_changed > 0"),
        "dataset_name",
        "left_semi",
    ).select(
        *ASSET_KEYS,
        *OBJECT_KEYS,
        F.col("has_changes").alias("uploaded"),
        F.when(F.col("has_changes"), quote_etag("md5"))
        .otherwise(F.col("stored_etag"))
        .alias("etag"),
    )
    return warehouse.write(ASSET_LISTS, asset_lists)


def write_changed_objects(
    warehouse: Warehouse, catalog: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Upload each changed asset independently of the rest of its dataset, and return the receipts."""
    assets = checkpoint(
        with_rejection_reasons(
            warehouse, save_latest_changes(warehouse, catalog, downloads)
        )
    )
    store = ObjectStore(warehouse)
    assets_to_upload = assets.filter("has_changes AND refusal IS NULL")
    store.announce(
        assets_to_upload.withColumn("etag", quote_etag("md5")), "write_changed_objects"
    )
    pruned_downloads = prune_downloads(
        downloads, assets_to_upload, "download_id", "download_id"
    )
    write_results = store.put(
        with_etag(
            join_download_content(
                assets_to_upload.select(*OBJECT_KEYS, "download_id"), pruned_downloads
            )
        )
    )
    write_error = "CASE WHEN has_changes AND is_tried IS NULL THEN 'no_payload' ELSE write_error END"
    receipts = (
        assets.join(
            write_results.selectExpr(
                *OBJECT_KEYS, "true AS is_tried", "error AS write_error"
            ),
            OBJECT_KEYS,
            "left",
        )
        .withColumns(
            {
                "error": F.coalesce("refusal", F.expr(write_error)),
                "new_etag": quote_etag("md5"),
            }
        )
        .withColumn(
            "action",
            first_matching_label(
                {"failed": "error IS NOT NULL", "uploaded": "has_changes"}, "skipped"
            ),
        )
        .selectExpr(
            *ASSET_KEYS,
            *OBJECT_KEYS,
            "action",
            "CASE action WHEN 'uploaded' THEN new_etag WHEN 'skipped' THEN stored_etag END AS etag",
            "CASE action WHEN 'uploaded' THEN size WHEN 'skipped' THEN stored_size END AS size",
            "error",
        )
    )
    return warehouse.write(RECEIPTS, receipts)


def probe_store_keys(
    warehouse: Warehouse, catalog: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Probe the safe keys of the latest runs and classify each asset's change type against the corrected index."""
    payloads = checkpoint(due_payloads(catalog, downloads).filter(~is_unsafe_key()))
    probe_results = ObjectStore(warehouse).probe(payloads)
    change_types = detect_changes(payloads, probe_results).select(
        *ASSET_KEYS, *OBJECT_KEYS, "change_type"
    )
    return change_types.join(probe_results, OBJECT_KEYS).select(
        *ASSET_KEYS, *OBJECT_KEYS, "finding", "etag", "size", "change_type"
    )


@with_own_run_ids
def probe_store_keys_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Check each key of the latest run against the store, so deleted or modified files aren't treated as unchanged.

    Returns one row per asset with a safe key. Its object is absent, vanished (only indexed), unindexed (only stored),
    confirmed or outdated. The index is corrected for those keys only, and no objects are modified or listed.
    """
    warehouse = Warehouse.over(spark, data_dir, root, run_id, "stored_objects")
    return probe_store_keys(
        warehouse,
        *read_current_tables(spark, data_dir, root, "dataset_catalog", "downloads"),
    )


@with_own_run_ids
def sync_sources_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Update the store from the latest downloads and list each changed dataset's assets, without opening a revision.

    A dataset is listed in full or not at all. If it has a failed download, an invalid key or a failed write, none of its
    assets are stored, and it is recorded in the stopped_datasets table with the reason.
    """
    warehouse = Warehouse.over(spark, data_dir, root, run_id, "stored_objects")
    return sync_sources(
        warehouse,
        *read_current_tables(spark, data_dir, root, "dataset_catalog", "downloads"),
    )


@with_own_run_ids
def write_changed_objects_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write new and modified payloads to the store exactly as downloaded, with a receipt for every asset.

    Each asset is processed independently and is uploaded, skipped as unchanged, or marked failed with a reason.
    """
    warehouse = Warehouse.over(spark, data_dir, root, run_id, "stored_objects")
    return write_changed_objects(
        warehouse,
        *read_current_tables(spark, data_dir, root, "dataset_catalog", "downloads"),
    )
