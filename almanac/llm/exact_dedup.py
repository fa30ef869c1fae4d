"""Exact deduplication: group by a 128-bit hash, then compare bytes within each group. Uses only Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.corpus import (
    column_refs,
    read_documents,
    text_or_empty,
    unique_column_name,
)
from almanac.scaling.joins import join_files, with_join_hint, prepare_for_skew_join
from almanac.session import checkpoint

Expression = Callable[[Column], Column]


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space. The regex skips runs that are already one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as binary."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    normalize: Expression = collapse_spaces,
    hash_fn: Expression = md5_bytes,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, keeping the lowest ``doc_id`` for each normalized text.

    Hash collisions do not merge distinct texts. Null text is treated as empty, and texts of any length are compared.
    A null id is kept only if its group has no non-null id. Duplicate rows are counted separately, and exactly one row
    per group is kept. Empty input yields empty output, and other columns pass through.
    """
    group_col = unique_column_name(docs, "group")
    output_columns = {
        name: F.col(group_col)[name] for name in ("keep_id", "group_size", "kept")
    }
    return (
        _with_duplicate_group(docs, group_col, normalize, hash_fn)
        .withColumns(output_columns)
        .drop(group_col)
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Expression = collapse_spaces
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with only the input columns."""
    group_col = unique_column_name(docs, "group")
    return (
        _with_duplicate_group(docs, group_col, normalize, md5_bytes)
        .filter(F.col(group_col)["kept"])
        .drop(group_col)
    )


def _with_duplicate_group(
    docs: DataFrame, group_col: str, normalize: Expression, hash_fn: Expression
) -> DataFrame:
    """Add a struct column describing each row's duplicate group.

    Only hashes are shuffled to find candidate groups. Text is shuffled only for rows with a duplicate hash.
    """
    hash_col, content_col, row_id_col, first_col, size_col = (
        unique_column_name(docs, base_name)
        for base_name in ("hash", "bytes", "tag", "first", "size")
    )

    def add_group_info(
        df: DataFrame, keep_id: Column, group_size: Column, kept: Column
    ) -> DataFrame:
        group_info = F.struct(
            keep_id.alias("keep_id"),
            group_size.cast("long").alias("group_size"),
            kept.alias("kept"),
        )
        return df.select(*column_refs(docs), group_info.alias(group_col))

    normalized = normalize(text_or_empty()).cast("binary")
    # With a nullable join key, Spark would add an IS NOT NULL filter and so normalize and hash each text twice.
    hashed = docs.withColumn(hash_col, F.coalesce(hash_fn(normalized), F.lit(b"")))
    duplicate_hashes = checkpoint(
        hashed.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    )
    unique_docs = hashed.join(with_join_hint(duplicate_hashes), hash_col, "left_anti")

    # The row id distinguishes identical rows. Checkpointing keeps it stable across reads and task retries.
    candidates = checkpoint(
        join_files(hashed, duplicate_hashes, [hash_col]).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    candidates = candidates.withColumn(content_col, normalized)
    sort_key = F.struct(
        F.isnull("doc_id").alias("has_no_id"),
        F.col("doc_id"),
        F.col(row_id_col).alias("tag"),
    )
    groups = candidates.groupBy(hash_col, content_col).agg(
        F.min(sort_key).alias(first_col), F.count("*").alias(size_col)
    )
    matched = candidates.join(
        prepare_for_skew_join(groups).hint("merge"), [hash_col, content_col]
    )
    return add_group_info(unique_docs, F.col("doc_id"), F.lit(1), F.lit(True)).union(
        add_group_info(
            matched,
            F.col(first_col)["doc_id"],
            F.col(size_col),
            F.col(row_id_col) == F.col(first_col)["tag"],
        )
    )


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy kept by exact deduplication after whitespace normalization."""
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        "text",
        F.sha2(collapse_spaces(text_or_empty()), 256).alias("text_sha256"),
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
