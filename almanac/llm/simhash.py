"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle search over their Hamming balls.

Two fingerprints are within a Hamming radius if and only if some bit-flipped *variant* is within half that radius of
both, rounded down for one and up for the other. Each distinct fingerprint therefore emits all its variants, equal
variants are shuffled to the same partition, and the colliding pairs are deduplicated and verified.

Variants are bucketed by XOR-folding them to a few bits. The fold is linear, so a fingerprint and a bucket are enough to
recover the fingerprint's variants in that bucket. Those variants are shuffled as a single row and expanded afterwards.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from almanac.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from almanac.llm.corpus import (
    column_refs,
    doc_id_sort_key,
    read_documents,
    text_or_empty,
    unique_column_name,
)
from almanac.scaling.graphs import connected_components
from almanac.scaling.joins import with_join_hint, prepare_for_skew_join
from almanac.session import checkpoint, spread

_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")
_STRETCH_BYTES = 2**20
_MIN_BUCKET_BITS = 12
_VARIANT_BATCH_SIZE = 2**18
_LINKS_AT_ONCE = 2**20


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is treated
    as a single shingle. A text that is null or has no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        unsigned = np.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], np.uint64
        )
        return pa.array(unsigned.view(np.int64))

    return compute_fingerprints(text_or_empty(text).cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _STRETCH_BYTES)
        end = separator.end() if separator else len(text)
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:end].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles, start = n_shingles + len(hashes), end
    if n_shingles == 0:
        return xxh64_intdigest(b" ".join(words), _SEED) if words else 0
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row. ``component_id`` is the minimum ``doc_id`` in the
    row's connected component, where fingerprints are connected if they differ in at most ``max_distance`` bits.

    Null and empty texts have fingerprint zero and are matched like any other; long texts are not truncated. Duplicate
    rows are preserved. ``component_id`` is null only if every id in the component is null. Empty input returns an empty
    DataFrame, and other columns are ignored.
    """
    fingerprints = checkpoint(
        docs.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    members = _with_component_root(fingerprints, max_distance)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return members.join(prepare_for_skew_join(component_ids), "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, per ``near_duplicate_groups`` group, preserving all columns."""
    row_key = F.struct(
        doc_id_sort_key().alias("id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )
    fingerprints = checkpoint(
        docs.select(
            row_key.alias("row"),
            simhash(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    members = _with_component_root(fingerprints, max_distance)
    duplicate_groups = (
        members.groupBy("root")
        .agg(F.min("row").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    key_col, keep_col, row_num_col = (
        unique_column_name(docs, base_name) for base_name in ("row", "stays", "copy")
    )
    keep_flags = (
        members.join(prepare_for_skew_join(duplicate_groups), "root")
        .select("row", F.col("row") == F.col("first"))
        .toDF(key_col, keep_col)
    )
    flagged = docs.withColumn(key_col, row_key).join(
        with_join_hint(checkpoint(keep_flags.distinct())), key_col, "left"
    )
    # The row to keep may itself have exact duplicates, so deduplicate on the row key.
    numbered = flagged.filter(F.col(keep_col)).withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    representatives = numbered.filter(F.col(row_num_col) == 1).drop(row_num_col)
    return (
        flagged.filter(F.isnull(keep_col))
        .union(representatives)
        .select(*column_refs(docs))
    )


def _with_component_root(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the minimum fingerprint in the connected component. Identical fingerprints share a single node."""
    edges = checkpoint(
        build_hamming_edges(
            fingerprints.select("fingerprint").distinct(),
            max_distance,
            fingerprints.count(),
        )
    )
    star_edges = edges.repartition(1 + edges.count() // _LINKS_AT_ONCE).mapInArrow(
        _reduce_to_stars, edges.schema
    )
    roots = connected_components(star_edges).toDF("fingerprint", "root")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, n_fingerprints: int
) -> DataFrame:
    """Return ``(node, other)`` edges between distinct fingerprints within ``max_distance``, connecting all such pairs.

    Fingerprints that share a variant are linked to one hub rather than pairwise, so a pair may only be connected
    transitively. ``n_fingerprints`` determines the number of buckets.
    """
    inner, outer = _bit_flip_masks(max_distance // 2), _bit_flip_masks(
        max_distance - max_distance // 2
    )
    n_bits = max(
        _MIN_BUCKET_BITS,
        math.ceil(math.log2(1 + n_fingerprints * len(outer) / _VARIANT_BATCH_SIZE)),
    )
    inner, outer = _HammingBall(inner, n_bits), _HammingBall(outer, n_bits)

    def find_candidate_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(
            batches,
            "bucket",
            1 + _VARIANT_BATCH_SIZE * len(outer.shifts) // len(outer.flips),
        ):
            yield _link_collisions(
                np.asarray(batch["fingerprint"]),
                np.asarray(batch["bucket"]),
                inner,
                outer,
            )

    parts = (
        F.shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, n_bits)
    )
    base_bucket = reduce(lambda acc, part: acc.bitwiseXOR(part), parts).bitwiseAND(
        2**n_bits - 1
    )
    variants = fingerprints.select(
        "fingerprint",
        base_bucket.alias("home"),
        F.explode(F.lit(outer.shifts)).alias("shift"),
    )
    return (
        spread(variants.selectExpr("home ^ shift AS bucket", "fingerprint"), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_candidate_edges, "node long, other long")
        .distinct()
        .filter(F.bit_count(F.expr("node ^ other")) <= max_distance)
    )


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(64), n)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _xor_fold(values: np.ndarray, n_bits: int) -> np.ndarray:
    parts = (
        values.view(np.uint64) >> np.uint64(shift) for shift in range(0, 64, n_bits)
    )
    return reduce(np.bitwise_xor, parts).view(np.int64) & (2**n_bits - 1)


class _HammingBall:
    """The bit-flip masks that generate a fingerprint's variants, grouped by the XOR offset they apply to its bucket."""

    def __init__(self, flips: np.ndarray, n_bits: int) -> None:
        self.n_bits = n_bits
        self.flips = flips[np.argsort(_xor_fold(flips, n_bits))]
        self.shifts, self._sizes = np.unique(
            _xor_fold(flips, n_bits), return_counts=True
        )

    def variants(
        self, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints' variants in the given buckets, and the source fingerprint of each variant."""
        shifts = _xor_fold(fingerprints, self.n_bits) ^ buckets
        group_indices = np.searchsorted(self.shifts, shifts, "right") - 1
        sizes = np.where(
            self.shifts[group_indices] == shifts, self._sizes[group_indices], 0
        )
        sources = np.repeat(fingerprints, sizes)
        return (
            sources
            ^ self.flips[
                concat_ranges(lengths_to_offsets(self._sizes)[group_indices], sizes)
            ],
            sources,
        )


def _link_collisions(
    fingerprints: np.ndarray,
    buckets: np.ndarray,
    inner: _HammingBall,
    outer: _HammingBall,
) -> pa.RecordBatch:
    """Link fingerprints that share a variant to its hub, the minimum fingerprint whose inner ball contains it."""
    inner_variants, hubs = inner.variants(fingerprints, buckets)
    order = np.lexsort((hubs, inner_variants))
    is_first = run_start_mask(inner_variants[order])
    outer_variants, sources = outer.variants(fingerprints, buckets)
    match_indices = pc.index_in(
        outer_variants, pa.array(inner_variants[order][is_first])
    )
    nodes = sources[np.asarray(match_indices.is_valid())]
    matched_hubs = hubs[order][is_first][np.asarray(match_indices.drop_null())]
    edges = np.unique(
        np.sort(np.stack([nodes, matched_hubs])[:, nodes != matched_hubs], axis=0),
        axis=1,
    )
    return pa.record_batch({"node": edges[0], "other": edges[1]})


def _reduce_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to star graphs, which saves most of the ``connected_components`` iterations."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.stack([edges["node"], edges["other"]]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, next_roots := roots[roots]):
                roots = next_roots
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_leaf = roots != np.arange(len(nodes))
        yield pa.record_batch({"node": nodes[is_leaf], "other": nodes[roots[is_leaf]]})


def near_duplicates_job(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum ``doc_id`` in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
