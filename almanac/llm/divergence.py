"""Term distribution divergence between the sources of a language, and the most distinctive terms of each source.

A *group* is the set of documents with the same language and source. Its *share* of a term is the smoothed relative
frequency in integer parts per billion. Shares are compared by triangular discrimination, ``(p - q)^2 / (p + q)``. All
arithmetic is exact.

Summing over all terms for all source pairs is a sparse matrix product, computed row by row as in Gustavson, "Two Fast
Algorithms for Sparse Matrices" (1978): each group scatters its terms through an inverted index into a dense
accumulator with one cell per peer, so pairs of postings are never materialized as rows. Smoothing gives absent terms a
nonzero share, the group's *baseline*. Each sum is therefore initialized as if all terms were absent from both groups,
then corrected for terms present in either group, and again for terms present in both.

Sources are numbered and split into blocks, and terms are hash-partitioned into shards. A task processes one shard for
two blocks at a time, so it never needs to hold the full vocabulary, an entire source or the source list in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.arrays import (
    binary_array,
    slice_by_size,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
)
from almanac.llm.corpus import read_documents, materialize, sanitize_utf8
from almanac.scaling.joins import with_join_hint
from almanac.scaling.ordering import WindowGroups, row_position
from almanac.session import checkpoint

SHARE_SCALE = 10**9
SMOOTHING = 2

_GROUP_KEYS = ["lang", "source"]
_SLICE_BYTES = 8 * 2**20
_SCATTER_BATCH_SIZE = 2**20
_COUNTS_SCHEMA = "lang string, source string, term string, n long, n_docs long"
_PAIRS_SCHEMA = "lang string, source string, item string, value long"
# Byte normalization table: lowercase ASCII letters, keep non-ASCII bytes, and map everything else to a space.
_TERM_BYTE_TABLE = np.frombuffer(
    re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


def count_terms(docs: DataFrame) -> DataFrame:
    """Return term and document frequencies per group as ``(lang, source, term, n, n_docs)``.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Counts are pre-aggregated before the
    shuffle, and a skewed source is spread across partitions by term.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                np.asarray(pc.binary_length(batch["text"])), _SLICE_BYTES
            ):
                yield _count_terms_in_slice(batch[chunk])

    partial_counts = docs.select(
        *(sanitize_utf8(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    ).mapInArrow(count_partition, _COUNTS_SCHEMA)
    return partial_counts.groupBy(*_GROUP_KEYS, "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )


def _count_terms_in_slice(docs: pa.RecordBatch) -> pa.RecordBatch:
    docs = docs.sort_by([(name, "ascending") for name in _GROUP_KEYS])
    group_ids = np.cumsum(
        run_start_mask(
            *(
                np.asarray(docs[name].dictionary_encode().indices)
                for name in _GROUP_KEYS
            )
        )
    )
    data, offsets = flatten_bytes(docs["text"])
    terms, term_ids, term_offsets = split_words(
        binary_array(_TERM_BYTE_TABLE[data], offsets).view(pa.large_string())
    )

    occurrences = np.sort(
        term_ids.astype(np.int64) << 32
        | np.repeat(np.arange(len(docs)), np.diff(term_offsets))
    )
    term_ids = occurrences >> 32
    row_indices = occurrences & 0xFFFFFFFF
    run_starts = np.flatnonzero(run_start_mask(term_ids, group_ids[row_indices]))
    bounds = np.append(run_starts, len(occurrences))
    columns = {
        **{name: docs[name].take(row_indices[run_starts]) for name in _GROUP_KEYS},
        "term": terms.cast(pa.string()).take(term_ids[run_starts]),
        "n": np.diff(bounds),
        "n_docs": np.diff(lengths_to_offsets(run_start_mask(occurrences))[bounds]),
    }
    return pa.record_batch(columns)


def source_divergence(
    docs: DataFrame,
    min_docs: int = 10,
    top_terms: int = 10,
    block_sources: int = 256,
    shard_postings: int = 2**18,
) -> DataFrame:
    """Compute ``(lang, source, part, item, value, rank)`` from rows of ``(lang, source, text)``.

    A language's vocabulary is the terms that occur in at least ``min_docs`` of its rows. Where ``part`` is 'pair', the
    items are all other sources of the language, and the value is the triangular discrimination summed over the
    vocabulary (0 if it is empty). Where ``part`` is 'term', the items are the source's ``top_terms`` most
    overrepresented terms relative to the whole language. Ranks start at 1 and are ordered by descending value, with
    ties broken by the items' byte order.

    A null text, language or source is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Texts are not
    truncated, and sources with no terms are still compared. Duplicate rows are counted separately. Empty input yields
    empty output, and other columns are ignored. ``block_sources`` and ``shard_postings`` control task size and do not
    affect the result.
    """
    # Each window partition has at most one row per source.
    term_window = Window.partitionBy("lang", "term")
    postings = materialize(
        count_terms(docs)
        .withColumns(
            {
                "n_docs": F.sum("n_docs").over(term_window),
                "n_in_lang": F.sum("n").over(term_window),
            }
        )
        .filter(F.col("n_docs") >= min_docs)
        .withColumn("is_first", F.col("source") == F.min("source").over(term_window))
        .drop("n_docs")
    )
    group_stats = checkpoint(
        _compute_group_stats(docs, postings, block_sources, shard_postings)
    )
    shares = postings.join(with_join_hint(group_stats), _GROUP_KEYS).withColumn(
        "share", _scaled_share("n", "total")
    )

    rank = (
        F.row_number()
        .over(Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item"))
        .alias("rank")
    )
    pairs = _score_source_pairs(shares, group_stats).select(
        *_GROUP_KEYS, F.lit("pair").alias("part"), "item", "value", rank
    )
    terms = _score_terms(shares).select(
        *_GROUP_KEYS, F.lit("term").alias("part"), "item", "value", rank
    )
    return pairs.union(terms.filter(F.col("rank") <= top_terms))


def _scaled_share(count: str, total: str) -> Column:
    """Compute the smoothed share with decimals, since the product overflows 64 bits at ten billion occurrences."""
    smoothed_total = f"greatest({total} + {SMOOTHING} * n_terms, 1)"
    return F.expr(
        f"1 + (cast({count} + {SMOOTHING} AS decimal(20)) * {SHARE_SCALE}) div {smoothed_total}"
    )


def _compute_group_stats(
    docs: DataFrame, postings: DataFrame, block_sources: int, shard_postings: int
) -> DataFrame:
    """Compute each group's totals, baseline and block, plus its language's totals and block and shard counts."""
    doc_groups = docs.select(*(sanitize_utf8(name).alias(name) for name in _GROUP_KEYS))
    groups = checkpoint(
        postings.unionByName(doc_groups, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.expr("coalesce(sum(n), 0) AS total"),
            F.expr("count(n) AS n_postings"),
            F.expr("count_if(is_first) AS n_firsts"),
        )
    )
    numbered = WindowGroups.of(groups, "lang").in_order(
        groups, ["source"], number=row_position()
    )
    numbered = numbered.withColumn("block", F.expr(f"(number - 1) div {block_sources}"))
    lang_stats = (
        numbered.groupBy("lang", "block")
        .agg(*(F.sum(name).alias(name) for name in ("total", "n_postings", "n_firsts")))
        .groupBy("lang")
        .agg(
            F.expr("sum(total) AS lang_total"),
            F.expr("sum(n_firsts) AS n_terms"),
            F.expr("count(*) AS n_blocks"),
            F.expr(f"1 + max(n_postings) div {shard_postings} AS n_shards"),
        )
    )
    group_stats = numbered.drop("n_postings", "n_firsts").join(lang_stats, "lang")
    return group_stats.withColumn("baseline", _scaled_share("0", "total"))


def _score_terms(shares: DataFrame) -> DataFrame:
    return (
        shares.withColumn("usual", _scaled_share("n_in_lang", "lang_total"))
        .filter("share > usual")
        .selectExpr(
            *_GROUP_KEYS,
            "term AS item",
            "((share - usual) * (share - usual)) div (share + usual) AS value",
        )
    )


def _score_source_pairs(shares: DataFrame, group_stats: DataFrame) -> DataFrame:
    postings = shares.selectExpr(
        "lang",
        "block",
        "n_blocks",
        "pmod(xxhash64(term), n_shards) AS shard",
        "number",
        "term",
        "share",
    )
    # Replicate every group to every shard: a group with no postings in a shard still has a baseline for its terms.
    group_rows = group_stats.selectExpr(
        *_GROUP_KEYS,
        "block",
        "n_blocks",
        "explode(sequence(0, n_shards - 1)) AS shard",
        "number",
        "baseline",
        "n_terms",
    )
    symmetric_pairs = (
        "inline(array(struct(source, item), struct(item AS source, source AS item)))"
    )
    return (
        postings.unionByName(group_rows, allowMissingColumns=True)
        .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        .withColumns(
            {
                "row_block": F.least("block", "other"),
                "peer_block": F.greatest("block", "other"),
            }
        )
        .drop("n_blocks", "other")
        .groupBy("lang", "row_block", "peer_block", "shard")
        .applyInArrow(_compare_blocks, _PAIRS_SCHEMA)
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
        .selectExpr("lang", symmetric_pairs, "value")
    )


def triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return ``(p - q)^2 / (p + q)``, rounded down."""
    return np.square(p - q) // (p + q)


class PostingsBlock(NamedTuple):
    """The baselines and postings for a block of groups, with postings sorted by group."""

    baselines: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    shares: np.ndarray

    def rows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Iterate over each group's ``(baseline, terms, shares)``."""
        bounds = np.searchsorted(self.owners, np.arange(1, len(self.baselines)))
        return zip(
            self.baselines, np.split(self.terms, bounds), np.split(self.shares, bounds)
        )


def one_sided_corrections(
    block: PostingsBlock, peer_baselines: np.ndarray
) -> np.ndarray:
    """Compute the correction for the group's terms per (group, peer) pair, assuming the peer has none of them.

    The correction depends only on a term's share, so terms with equal shares are processed together.
    """
    sums = np.zeros((len(block.baselines), len(peer_baselines)), np.int64)
    for accumulator, (baseline, _, shares) in zip(sums, block.rows()):
        distinct_shares, n_terms = np.unique(shares, return_counts=True)
        accumulator += n_terms @ triangular_discrimination(
            distinct_shares[:, None], peer_baselines
        )
        accumulator -= len(shares) * triangular_discrimination(baseline, peer_baselines)
    return sums


def overlap_corrections(
    block: PostingsBlock, peers: PostingsBlock, n_terms: int
) -> np.ndarray:
    """Compute the correction for common terms per (group, peer) pair, on top of the two one-sided corrections."""
    term_order = np.argsort(peers.terms, kind="stable")
    posting_peers = peers.owners[term_order]
    posting_shares = peers.shares[term_order]
    posting_counts = np.bincount(peers.terms, minlength=n_terms)
    posting_offsets = lengths_to_offsets(posting_counts)

    sums = np.zeros((len(block.baselines), len(peers.baselines)), np.int64)
    for accumulator, (baseline, terms, shares) in zip(sums, block.rows()):
        for chunk in slice_by_size(posting_counts[terms], _SCATTER_BATCH_SIZE):
            indices = concat_ranges(
                posting_offsets[terms[chunk]], posting_counts[terms[chunk]]
            )
            group_shares = np.repeat(shares[chunk], posting_counts[terms[chunk]])
            peer_shares = posting_shares[indices]
            peer_baselines = peers.baselines[posting_peers[indices]]
            already_counted = (
                triangular_discrimination(group_shares, peer_baselines)
                + triangular_discrimination(baseline, peer_shares)
                - triangular_discrimination(baseline, peer_baselines)
            )
            np.add.at(
                accumulator,
                posting_peers[indices],
                triangular_discrimination(group_shares, peer_shares) - already_counted,
            )
    return sums


def _compare_blocks(key: tuple, rows: pa.Table) -> pa.Table:
    """Compute one term shard's partial divergence for every pair of groups with one group from each block."""
    lang, row_block, peer_block, shard = key
    rows = rows.sort_by("number")
    group_rows = rows.filter(pc.is_null(rows["term"]))
    postings = rows.filter(pc.is_valid(rows["term"]))
    terms = postings["term"].combine_chunks().dictionary_encode()

    def extract_block(block_id: pa.Scalar) -> tuple[pa.Table, PostingsBlock]:
        block_groups = group_rows.filter(pc.equal(group_rows["block"], block_id))
        in_block = np.asarray(postings["block"]) == block_id.as_py()
        group_indices = np.searchsorted(
            block_groups["number"], np.asarray(postings["number"])[in_block]
        )
        shares = np.asarray(postings["share"])[in_block]
        return block_groups, PostingsBlock(
            np.asarray(block_groups["baseline"]),
            group_indices,
            np.asarray(terms.indices)[in_block],
            shares,
        )

    (sources, block), (peer_sources, peers) = extract_block(row_block), extract_block(
        peer_block
    )
    sums = overlap_corrections(block, peers, len(terms.dictionary))
    sums += (
        one_sided_corrections(block, peers.baselines)
        + one_sided_corrections(peers, block.baselines).T
    )
    if shard.as_py() == 0:
        sums += group_rows["n_terms"][0].as_py() * triangular_discrimination(
            block.baselines[:, None], peers.baselines
        )
    left, right = np.nonzero(
        np.asarray(sources["number"])[:, None] < np.asarray(peer_sources["number"])
    )
    pair_columns = {
        "source": sources["source"].take(left),
        "item": peer_sources["source"].take(right),
    }
    return pa.table(
        {"lang": pa.repeat(lang, len(left)), **pair_columns, "value": sums[left, right]}
    )


def source_divergence_job(
    spark: SparkSession, data_dir: str, min_docs: int = 10, top_terms: int = 10
) -> DataFrame:
    """Rank each source's same-language peers by term distribution divergence, and list its most distinctive terms."""
    return source_divergence(read_documents(spark, data_dir), min_docs, top_terms)
