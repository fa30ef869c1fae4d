"""Restore corrupted or missing objects from the download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.functions.digests import byte_count, etag_matches, strip_etag_quotes
from almanac.functions.labels import first_matching_label
from almanac.operators.fingerprints import with_checksums
from almanac.scaling.joins import join_files
from almanac.scaling.ordering import first_per_group
from almanac.schemas import OBJECT_KEYS
from almanac.session import checkpoint
from almanac.sources.ledger import read_current_table
from almanac.sources.object_store import ObjectStore
from almanac.sources.turns import acquire_fencing_token
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

DAMAGED_OBJECTS = Table(
    "damaged_objects",
    "bucket string, object_key string, etag string, md5 string, size bigint",
)


def repair_store_objects(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Restore each object whose content doesn't match its etag from the first download with a matching checksum.

    Missing files count as damaged. Etags are not modified. An object is left unchanged if no download matches or its
    write fails.
    """
    acquire_fencing_token(warehouse)
    store = ObjectStore(warehouse)
    damaged = warehouse.write(
        DAMAGED_OBJECTS, store.verified().filter(~etag_matches().eqNullSafe(True))
    )
    damaged = damaged.withColumn("checksum", strip_etag_quotes("etag"))
    source_downloads = checkpoint(
        _find_source_downloads(downloads, damaged.select("checksum").distinct())
    )

    # One download can match any number of objects, so repartition by object key to avoid skewed writes.
    repairs = join_files(
        source_downloads, damaged.select(*OBJECT_KEYS, "etag", "checksum"), ["checksum"]
    ).repartition(*OBJECT_KEYS)
    write_results = store.put(repairs).selectExpr(
        *OBJECT_KEYS, "error IS NULL AS is_restored"
    )
    return (
        damaged.join(
            source_downloads.drop("content").withColumnRenamed("size", "donor_size"),
            "checksum",
            "left",
        )
        .join(write_results, OBJECT_KEYS, "left")
        .withColumn(
            "action",
            first_matching_label(
                {"restored": "is_restored", "write_failed": "NOT is_restored"},
                "no_donor",
            ),
        )
        .selectExpr(
            *OBJECT_KEYS,
            "action",
            "download_id AS donor_download_id",
            "if(is_restored, donor_md5, md5) AS md5",
            "if(is_restored, donor_size, size) AS size",
        )
    )


def _find_source_downloads(downloads: DataFrame, checksums: DataFrame) -> DataFrame:
    """Return the matching download with the lowest id for each checksum, across all assets, runs and attempts."""
    candidates = with_checksums(downloads.filter("content IS NOT NULL")).selectExpr(
        "explode(array(md5, multipart_etag)) AS checksum",
        "download_id",
        "md5 AS donor_md5",
        "content",
    )
    matches = join_files(candidates, checksums, ["checksum"])
    return first_per_group(matches, ["checksum"], "download_id").withColumn(
        "size", byte_count("content")
    )


@with_own_run_ids
def repair_store_objects_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Restore damaged objects from the download log; a refresh trusts their etags and would skip them.

    Returns one row per object that is missing or doesn't match its etag, with the action taken and its current checksum.
    """
    warehouse = Warehouse.over(spark, data_dir, root, run_id, "stored_objects")
    return repair_store_objects(
        warehouse, read_current_table(spark, data_dir, root, "downloads")
    )
