"""Transfer files that are too large for the download log directly from their sources to the object store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import DEFAULT_PART_SIZE, quote_etag
from almanac.functions.labels import first_matching_label
from almanac.functions.names import object_key
from almanac.operators.assets import get_latest_sources
from almanac.operators.catalog import get_valid_datasets
from almanac.plans.sync import detect_and_save_changes, with_rejection_reasons
from almanac.schemas import ASSET_KEYS, OBJECT_KEYS
from almanac.session import checkpoint
from almanac.sources.bundles import BundleStore
from almanac.sources.folders import open_folder
from almanac.sources.ledger import read_current_tables
from almanac.sources.object_files import CHECKSUMS_SCHEMA
from almanac.sources.object_store import SUPERSEDED, ObjectStore
from almanac.sources.parts import (
    PartStore,
    assemble_files,
    cleanup_parts,
    fetch_in_parts,
    source_dir_name,
)
from almanac.sources.turns import acquire_fencing_token
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids
from almanac.sources.web import FetchPolicy, RangeOpener, UrlRangeOpener

_ASSET_LOCATION_SCHEMA = (
    "dataset_name string, asset_name string, bucket string, object_key string"
)
FETCHED_FILES = Table(
    "fetched_files",
    f"{_ASSET_LOCATION_SCHEMA}, url string, prefix string, {CHECKSUMS_SCHEMA}, error string",
)
TRANSFER_RECEIPTS = Table(
    "transfer_receipts",
    f"""{_ASSET_LOCATION_SCHEMA}, action string, size bigint, md5 string, n_parts bigint, multipart_etag string, etag string,
    error string""",
)

# Rules for an asset's transfer action. The first matching rule applies; the default is 'uploaded'.
TRANSFER_ACTION_RULES = {
    "fetch_failed": "failed",
    SUPERSEDED: f"error = '{SUPERSEDED}'",
    "store_failed": "error IS NOT NULL",
    "skipped": "NOT has_changes",
}


def transfer_large_files(
    warehouse: Warehouse,
    catalog: DataFrame,
    sources: DataFrame,
    part_size: int = DEFAULT_PART_SIZE,
    opener: RangeOpener = UrlRangeOpener(),
    policy: FetchPolicy = FetchPolicy(),
    request_details: DataFrame | None = None,
) -> DataFrame:
    """Fetch, compare and store each source asset of the valid datasets independently, and return the receipts.

    Only small parts pass through Spark; all other content goes directly from the source to the store's file system. Each
    URL is fetched once, even if several assets share it. See ``fetch_in_parts`` for ``request_details``.
    """
    acquire_fencing_token(warehouse)
    store = ObjectStore(warehouse)
    part_store = PartStore(
        open_folder(f"{store.staging}/parts-of-{part_size}"), part_size, opener, policy
    )
    bundle_store = BundleStore(
        warehouse.spark, f"{store.staging}/bundles-of-{part_size}"
    )
    if (fetched := warehouse.written(FETCHED_FILES)) is None:
        source_assets = get_latest_sources(sources).join(
            get_valid_datasets(catalog), "dataset_name"
        )
        source_assets = checkpoint(
            source_assets.select(
                *ASSET_KEYS,
                "bucket",
                object_key().alias("object_key"),
                "url",
                source_dir_name(),
            )
        )
        fetched = source_assets.drop("url").join(
            fetch_in_parts(source_assets, part_store, bundle_store, request_details),
            "source",
        )
        fetched = warehouse.write(FETCHED_FILES, fetched)

    payloads = fetched.selectExpr(
        "*",
        "md5 IS NULL AS failed",
        "date(NULL) AS run_date",
        "bigint(NULL) AS download_id",
    )
    changes = with_rejection_reasons(
        warehouse, detect_and_save_changes(warehouse, lambda: payloads)
    )
    assets = checkpoint(
        changes.join(
            fetched.select(*ASSET_KEYS, "prefix", "multipart_etag", "error"), ASSET_KEYS
        )
        .withColumn("n_parts", F.ceil(F.col("size") / part_size))
        .withColumn("etag", quote_etag(F.expr("if(n_parts > 1, multipart_etag, md5)")))
    )
    uploads = assets.filter("has_changes AND refusal IS NULL")
    store.announce(uploads, "transfer_large_files")
    assemble = partial(assemble_files, part_store, bundle_store)
    write_results = store.put(
        uploads.select(*OBJECT_KEYS, "etag", "size", "md5", "prefix"), assemble
    )
    cleanup_parts(part_store, bundle_store, fetched)

    receipts = (
        assets.drop("etag")
        .join(
            write_results.selectExpr(*OBJECT_KEYS, "error AS write_error"),
            OBJECT_KEYS,
            "left",
        )
        .join(store.index().select(*OBJECT_KEYS, "etag"), OBJECT_KEYS, "left")
        .withColumn("error", F.coalesce("error", "refusal", "write_error"))
        .withColumn("action", first_matching_label(TRANSFER_ACTION_RULES, "uploaded"))
    )
    return warehouse.write(TRANSFER_RECEIPTS, receipts).drop("error")


@with_own_run_ids
def transfer_large_files_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
    part_size: int = DEFAULT_PART_SIZE,
    pause_seconds: float = FetchPolicy.pause_seconds,
    timeout_seconds: float = FetchPolicy.timeout_seconds,
    host_connections: int = FetchPolicy.host_connections,
) -> DataFrame:
    """Fetch, compare and store the listed sources in parts, so that no file has to fit in memory.

    Returns one row per asset of a valid dataset: uploaded, skipped as unchanged, fetch_failed or store_failed. A failed
    asset keeps its existing object, and the error is recorded in the transfer_receipts table. A restart fetches only the
    missing parts. To release the uploads, run recover_unpublished_changes with --announced-only.
    """
    policy = FetchPolicy(
        FetchPolicy.attempts,
        pause_seconds,
        timeout_seconds,
        host_connections=host_connections,
    )
    warehouse = Warehouse.over(spark, data_dir, root, run_id, "stored_objects")
    inputs = read_current_tables(
        spark, data_dir, root, "dataset_catalog", "asset_sources"
    )
    return transfer_large_files(warehouse, *inputs, part_size, policy=policy)
