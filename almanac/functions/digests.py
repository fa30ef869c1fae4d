"""Checksums of file contents, and the ETags that an object store derives from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from almanac.functions.arrays import bind_once

DEFAULT_PART_SIZE = 8 * 1024 * 1024


def byte_count(content: Column | str) -> Column:
    return F.octet_length(content).cast("bigint")


def content_id(content: Column | str) -> Column:
    """Return a 32-byte hash for comparing contents. Uses SHA-256 which, unlike MD5, has no known collisions."""
    return F.unhex(F.sha2(content, 256))


def part_count(content: Column | str, part_size: int = DEFAULT_PART_SIZE) -> Column:
    """Return the number of parts in a multipart upload. Empty content has zero parts."""
    return F.ceil(F.octet_length(content) / part_size)


def multipart_digest(
    content: Column | str, part_size: int = DEFAULT_PART_SIZE, md5: Column | None = None
) -> Column:
    """Compute the multipart upload checksum: the MD5 of the parts' binary MD5s, a dash and the part count.

    Pass a precomputed ``md5`` of the content to avoid rehashing single-part files.
    """
    n_parts = part_count(content, part_size)

    def hash_parts(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.octet_length(data), F.lit(part_size))
        return F.array_join(
            F.transform(
                starts, lambda start: F.md5(F.substring(data, start, part_size))
            ),
            "",
        )

    content_md5 = F.md5(content) if md5 is None else md5
    part_digests = (
        F.when(n_parts == 1, content_md5)
        .when(n_parts == 0, "")
        .when(n_parts > 1, bind_once(content, hash_parts))
    )
    return F.concat(F.md5(F.unhex(part_digests)), F.lit("-"), n_parts.cast("string"))


def quote_etag(digest: Column | str) -> Column:
    """Wrap a checksum in double quotes to form an ETag."""
    return F.concat(F.lit('"'), digest, F.lit('"'))


def strip_etag_quotes(etag: Column | str) -> Column:
    """Remove the first and last character of an ETag, without checking that they are quotes."""
    return F.substring(etag, 2, F.length(etag) - 2)


def etag_matches(
    etag: str = "etag", md5: str = "md5", multipart: str = "multipart_etag"
) -> Column:
    """Check whether the ETag matches the MD5 or the multipart checksum. The comparison is case-sensitive."""
    return strip_etag_quotes(etag).isin(F.col(md5), F.col(multipart))


def normalize_etag(etag: Column | str = "etag") -> Column:
    """Lowercase an ETag and remove all double quotes, since writers format ETags differently."""
    return F.replace(F.lower(etag), F.lit('"'))


def infer_part_size(part_sizes: Sequence[int]) -> Column:
    """Return the first part size whose multipart checksum equals the normalized ETag, or null if none does.

    Requires the ``etag``, ``content`` and ``md5`` columns.
    """
    etag, matches = normalize_etag(), []
    for size in part_sizes:
        # The part count in the ETag rules out most sizes before any part is hashed.
        count_matches = F.substring_index(etag, "-", -1) == part_count(
            "content", size
        ).cast("string")
        matches.append(
            F.when(
                count_matches
                & (etag == multipart_digest("content", size, F.col("md5"))),
                size,
            )
        )
    return F.coalesce(*matches, F.lit(None)).cast("bigint")


def stable_id(namespace: str, *parts: Column | str) -> Column:
    """Return a deterministic 32-character hex id for the inputs, so that reruns produce the same id."""
    return F.substring(F.sha2(F.concat_ws("\n", F.lit(namespace), *parts), 256), 1, 32)
