"""Turn raw documents into packed training sequences: quality filtering, deduplication, then sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All but the last return
the retained rows with the input columns preserved, whatever their names. Every stage processes texts of any length
without truncation, treats null text as empty, allows null and duplicate ids, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.corpus import (
    read_documents,
    read_with_sized_shuffle,
    resolve_tokenizer_path,
)
from almanac.llm.exact_dedup import drop_exact_duplicates
from almanac.llm.packing import packing_manifest
from almanac.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    read_training_labels,
)
from almanac.llm.simhash import drop_near_duplicates
from almanac.llm.suffix_dedup import remove_repeats
from almanac.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Only the text is scored, so duplicate rows are kept or dropped together. If either class has no training examples,
    warns and keeps every row.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the row with the lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint, keeping the row with the lowest id (nulls last) per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate substrings of at least 100 bytes, and recompute ``n_chars`` if present.

    Documents whose entire text is removed are dropped. Null and empty texts pass through unchanged.
    """
    deduplicated = remove_repeats(docs, length=100)
    return (
        deduplicated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. An empty text becomes a single EOS token."""
    return packing_manifest(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), capacity=2048
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in shared storage for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(docs.sparkSession, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = read_with_sized_shuffle(spark, f"{scratch_dir}/{name}")
    return docs
