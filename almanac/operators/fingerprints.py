"""Checksum computation over DataFrames of file contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.digests import (
    DEFAULT_PART_SIZE,
    byte_count,
    multipart_digest,
    part_count,
)
from almanac.sources.ledger import read_current_table


def checksums() -> dict[str, Column]:
    """Return expressions for both ETag formats of ``content``. ``multipart_etag`` depends on the ``md5`` column."""
    return {
        "md5": F.md5("content"),
        "multipart_etag": multipart_digest("content", md5=F.col("md5")),
    }


def with_checksums(files: DataFrame) -> DataFrame:
    """Add the ``md5`` and ``multipart_etag`` columns."""
    for name, checksum in checksums().items():
        files = files.withColumn(name, checksum)
    return files


def fingerprint_md5(downloads: DataFrame) -> DataFrame:
    """Compute each download's ``md5`` and ``size``, deduplicating after hashing to avoid shuffling content."""
    fingerprints = downloads.select(
        "download_id",
        F.md5("content").alias("md5"),
        byte_count("content").alias("size"),
    )
    return fingerprints.distinct()


def fingerprint_multipart(
    downloads: DataFrame, part_sizes: Sequence[int] = (DEFAULT_PART_SIZE,)
) -> DataFrame:
    """Compute ``n_parts`` and ``multipart_etag`` for each successful download and part size."""
    etag_structs = (
        F.struct(
            F.lit(part_size).cast("bigint").alias("part_size"),
            part_count("content", part_size).alias("n_parts"),
            multipart_digest("content", part_size).alias("multipart_etag"),
        )
        for part_size in part_sizes
    )
    return (
        downloads.filter("content IS NOT NULL")
        .select("download_id", F.inline(F.array(*etag_structs)))
        .distinct()
    )


def fingerprint_md5_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the MD5 and size of every download.

    Uses the raw bytes, including line endings and byte-order marks. Both values are null for a failed attempt.
    """
    return fingerprint_md5(read_current_table(spark, data_dir, root, "downloads"))


def fingerprint_multipart_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    part_sizes: Sequence[int] = (DEFAULT_PART_SIZE, 1024),
) -> DataFrame:
    """Compute the ETag that each download would have after a multipart upload.

    Returns one row per successful download and part size. The ETag is the MD5 of the concatenated part MD5s, followed
    by a dash and the part count.
    """
    return fingerprint_multipart(
        read_current_table(spark, data_dir, root, "downloads"), part_sizes
    )
