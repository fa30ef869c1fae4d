"""Compact the download log into payloads partitioned by run date and a deduplicated file archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import byte_count, content_id
from almanac.operators.payloads import resolve_payloads, join_download_content
from almanac.schemas import ASSET_KEYS
from almanac.session import checkpoint
from almanac.sources.ledger import read_current_table
from almanac.sources.warehouse import Table, Warehouse, with_own_run_ids

PAYLOADS = Table(
    "payloads",
    """dataset_name string, asset_name string, run_date date, download_id bigint, attempt int, failed boolean,
    size bigint, error string, content binary""",
    partition_by=("run_date",),
)
ARCHIVE = Table(
    "archive_contents", "content_id binary, md5 string, size bigint, content binary"
)
MANIFEST = Table(
    "archive_manifest",
    "download_id bigint, dataset_name string, asset_name string, fetched_at timestamp, content_id binary",
)


def save_payloads(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Write one payload or one failure per asset and run, partitioned by run date."""
    return warehouse.replace(
        PAYLOADS, resolve_payloads(downloads, size=byte_count("content"))
    )


def archive_distinct_contents(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Append new files to the archive and report each file's download count.

    Downloads are deduplicated by checksum, so only the first in each group has its content re-read and shuffled.
    """
    manifest_entries = checkpoint(
        downloads.filter("content IS NOT NULL")
        .select(
            "download_id",
            *ASSET_KEYS,
            "fetched_at",
            content_id("content").alias("content_id"),
        )
        .distinct()
    )
    usage = checkpoint(_aggregate_content_usage(manifest_entries))
    unarchived = usage.join(
        warehouse.read_before_run(ARCHIVE), "content_id", "left_anti"
    )
    new_files = join_download_content(
        unarchived.select("download_id", "content_id"), downloads
    )
    # Write the contents first so the manifest never references a missing file.
    warehouse.write(
        ARCHIVE,
        new_files.withColumns({"md5": F.md5("content"), "size": byte_count("content")}),
    )
    warehouse.write(
        MANIFEST,
        manifest_entries.join(
            warehouse.read_before_run(MANIFEST), "download_id", "left_anti"
        ),
    )
    return usage.join(warehouse.read(ARCHIVE), "content_id").selectExpr(
        "md5",
        "size",
        "n_downloads",
        "n_assets",
        "n_datasets",
        "download_id AS first_download_id",
        "size * (n_downloads - 1) AS bytes_saved",
    )


def _aggregate_content_usage(manifest_entries: DataFrame) -> DataFrame:
    """Return the download, asset and dataset counts and the earliest ``download_id`` for each ``content_id``."""
    return (
        manifest_entries.groupBy("content_id", *ASSET_KEYS)
        .agg(
            F.expr("count(*) AS n_downloads"),
            F.expr("min(struct(fetched_at, download_id)) AS earliest"),
        )
        .groupBy("content_id")
        .agg(
            F.expr("sum(n_downloads) AS n_downloads"),
            F.expr("count(*) AS n_assets"),
            F.expr("count(DISTINCT dataset_name) AS n_datasets"),
            F.expr("min(earliest).download_id AS download_id"),
        )
    )


@with_own_run_ids
def resolve_payloads_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Reduce the log of download attempts to one payload or one failure per asset and run.

    Selects the first success within five attempts, or the last of them if all failed. The content is written to the
    payloads table.
    """
    downloads = read_current_table(spark, data_dir, root, "downloads")
    return save_payloads(Warehouse(spark, root, run_id), downloads).drop("content")


@with_own_run_ids
def archive_distinct_contents_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Compact the download log, where most weekly snapshots are duplicates, into an archive of distinct files.

    Returns one row per distinct file, with the bytes saved. To restore a download, join archive_manifest to
    archive_contents on content_id.
    """
    return archive_distinct_contents(
        Warehouse(spark, root, run_id),
        read_current_table(spark, data_dir, root, "downloads"),
    )
