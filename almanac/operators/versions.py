"""Asset version history (SCD Type 2). A version is a maximal sequence of consecutive downloads with equal content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import content_id
from almanac.scaling.ordering import (
    WindowGroups,
    next_value,
    group_size,
    row_position,
    previous,
)
from almanac.schemas import ASSET_KEYS
from almanac.sources.ledger import read_current_table


def build_asset_versions(downloads: DataFrame, **measures: Column) -> DataFrame:
    """Return one row per version, with the ``download_id`` and ``measures`` of its first download.

    Only consecutive downloads are compared, so the content sequence A, A, B, A yields three versions. Failed attempts
    don't end a version. A version is valid from its first fetch until the first fetch of the next version.
    """
    asset_groups = WindowGroups.of(downloads, *ASSET_KEYS)
    order_by = ["fetched_at", "download_id"]
    hashed_downloads = (
        downloads.filter("content IS NOT NULL")
        .withColumns({"content_id": content_id("content"), **measures})
        .select(*ASSET_KEYS, *order_by, "content_id", *measures)
    )
    snapshots = asset_groups.gather(hashed_downloads).distinct()
    version_starts = asset_groups.in_order(
        snapshots,
        order_by,
        earlier_id=previous("content_id"),
        place=row_position(),
        n_snapshots=group_size(),
    ).filter("earlier_id IS DISTINCT FROM content_id")
    versions = asset_groups.in_order(
        version_starts,
        order_by,
        version_no=row_position(),
        valid_to=next_value("fetched_at"),
        next_place=next_value("place"),
    )
    return versions.selectExpr(
        *ASSET_KEYS,
        "version_no",
        *measures,
        "coalesce(next_place, n_snapshots + 1) - place AS n_downloads",
        "fetched_at AS valid_from",
        "valid_to",
        "download_id",
    )


def asset_version_history_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Collapse each asset's repeated snapshots into versions with validity intervals.

    Returns one row per asset and version, numbered in fetch order. The content sequence A, A, B, A yields three
    versions.
    """
    return build_asset_versions(
        read_current_table(spark, data_dir, root, "downloads"), md5=F.md5("content")
    ).drop("download_id")
