"""Column expressions for object keys, ARNs and hostnames."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

DATASET_FOLDER = "/dataset/"
REVISIONS_FOLDER = "/revisions/"
MAX_SEGMENT_BYTES = 255
# File name prefixes for an escaped segment, and for each continuation chunk of a long segment.
_ESCAPE_PREFIX = "~escaped~"
_CONTINUATION_PREFIX = "~escaped~~"


def object_name(asset_name: Column | str = "asset_name") -> Column:
    """Build the asset's file name: append '.csv', drop the first folder, replace spaces with '_' and lowercase."""
    file_name = F.element_at(F.split(F.concat(asset_name, F.lit(".csv")), "/", 2), -1)
    return F.lower(F.replace(file_name, F.lit(" "), F.lit("_")))


def object_key(
    dataset_name: Column | str = "dataset_name", asset_name: Column | str = "asset_name"
) -> Column:
    """Build the asset's object key. The dataset name is not normalized."""
    return F.concat(dataset_name, F.lit(DATASET_FOLDER), object_name(asset_name))


def is_unsafe_key(key: str = "object_key") -> Column:
    """Check whether any segment of the key is empty, '.', '..', too long for a file name or contains a NUL."""
    latin1_key = F.decode(F.col(key).cast("binary"), "ISO-8859-1")
    has_long_segment = (F.octet_length(key) > MAX_SEGMENT_BYTES) & latin1_key.rlike(
        rf"(?:\A|/)[^/]{{{MAX_SEGMENT_BYTES + 1}}}"
    )
    padded_key = F.concat(F.lit("/"), key, F.lit("/"))
    return reduce(
        or_,
        (padded_key.contains(text) for text in ("//", "/./", "/../", "\0")),
        has_long_segment,
    )


def object_path(
    bucket: Column | str = "bucket", key: Column | str = "object_key"
) -> Column:
    """Build the object's relative path, ``<bucket>/<key>``, escaping segments that are not valid file names.

    This prevents path traversal: no bucket or key can resolve outside the base directory.
    """

    def escape_segment(segment: Column) -> Column:
        is_unsafe = segment.rlike(rf"\A\.{{0,2}}\z|[/\x00]|\A{_ESCAPE_PREFIX}")
        chunked = F.regexp_replace(
            F.url_encode(segment), "(.{200})(?=.)", f"$1/{_CONTINUATION_PREFIX}"
        )
        needs_escape = is_unsafe | (F.octet_length(segment) > MAX_SEGMENT_BYTES)
        return F.when(needs_escape, F.concat(F.lit(_ESCAPE_PREFIX), chunked)).otherwise(
            segment
        )

    return F.array_join(
        F.transform(F.concat(F.array(bucket), F.split(key, "/")), escape_segment), "/"
    )


def path_segments(path: Column | str) -> Column:
    """Invert ``object_path``, returning an array of the bucket followed by the key's segments."""

    def unescape_segment(name: Column) -> Column:
        decoded = F.try_url_decode(F.substr(name, F.lit(len(_ESCAPE_PREFIX) + 1)))
        return F.coalesce(F.when(name.startswith(_ESCAPE_PREFIX), decoded), name)

    return F.transform(
        F.split(F.replace(path, F.lit(f"/{_CONTINUATION_PREFIX}")), "/"),
        unescape_segment,
    )


def data_set_id(arn: Column | str = "data_set_arn") -> Column:
    """Extract everything after the first '/' of a dataset ARN, or null if there is no slash."""
    return F.get(F.split(arn, "/", 2), 1)


def extract_data_set_arn(revision_arn: Column | str = "revision_arn") -> Column:
    """Extract the parent dataset's ARN from a revision ARN."""
    return F.regexp_extract(revision_arn, f"(?s)(.*){REVISIONS_FOLDER}", 1)


def url_host(url: Column | str = "url") -> Column:
    """Return the URL's lowercase host, or 'unknown' if it has none."""
    host = F.lower(F.regexp_extract(url, "://([^/:?#]*)", 1))
    return F.coalesce(F.nullif(host, F.lit("")), F.lit("unknown"))
