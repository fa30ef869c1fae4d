"""Approximate nearest neighbour search using adaptive dimension sampling over inverted lists.

Follows Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations" (2023). After a random rotation, any subset of dimensions is an unbiased sample of a distance.
The lists store rotated vectors in column blocks. After each block, a hypothesis test prunes the candidates whose
partial distance indicates that they won't beat the neighbours found so far.

The lists from ``list_tree`` are concatenated and split into equal-sized pages, so small lists share a page and a list
with many duplicates spans several. Each query is sent once to every page it probes, in batches of bounded size, so
neither a list nor the queries have to fit in one task. Vectors of different dimensions are not comparable, so each
dimension is indexed separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.arrays import (
    flatten_lists,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from almanac.llm.corpus import read_corpus_table
from almanac.llm.list_tree import (
    SAMPLES_PER_LIST,
    ListTree,
    fit_centroids,
    batch_vectors_by_key,
    to_matrix,
    nearest_centroids,
    squared_distances,
)
from almanac.scaling.joins import prepare_for_skew_join
from almanac.session import checkpoint

_BLOCK_DIMENSIONS = 16
_STRIP_VECTORS = 128
_DENSE_FRACTION = 0.25
_TRIAL_QUERIES = 256
_INITIAL_BEAM_WIDTH = 8
# Tolerance relative to the query's norm, so that rounding errors in rotations and products never prune a tie.
_ROUNDING_TOLERANCE = 1e-6
_PAGE_SCHEMA = "page long, lists array<long>, vec_ids array<long>, blocks array<binary>, originals binary"
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


def random_rotation(dimension: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(0).standard_normal((dimension, dimension))
    )[0]


def split_column_blocks(rotated: np.ndarray) -> list[np.ndarray]:
    """Split the vectors into column blocks of at most ``_BLOCK_DIMENSIONS`` dimensions."""
    return np.hsplit(
        rotated, range(_BLOCK_DIMENSIONS, rotated.shape[1], _BLOCK_DIMENSIONS)
    )


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector)`` in double precision, dropping null ids and null, zero or non-finite vectors.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return (
        df.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(
            F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid vectors, stored in checkpointed pages."""

    by_length: dict[int, InvertedLists]

    @classmethod
    def build(
        cls, df: DataFrame, sample_numbers: int = 2**21, page_numbers: int = 2**19
    ) -> VectorIndex:
        """Index the valid vectors of ``(vec_id, embedding)`` rows, in pages of about ``page_numbers`` components.

        See ``select_valid_vectors`` for which rows are kept. For each dimension, the top-level centroids are fitted on
        a sample of at most ``sample_numbers`` components, and only that sample is collected to the driver. Other
        columns are ignored, and an empty index returns no matches.
        """
        vectors = checkpoint(select_valid_vectors(df))
        by_length = {}
        for dimension, n_vectors in vectors.groupBy(F.size("vector")).count().collect():
            sizes = max(1, sample_numbers // dimension), max(
                2 * SAMPLES_PER_LIST, page_numbers // dimension
            )
            by_length[dimension] = InvertedLists.build(
                vectors.filter(F.size("vector") == dimension), n_vectors, *sizes
            )
        return cls(by_length)

    def search(
        self, df: DataFrame, k: int = 10, recall: float = 0.99, caution: float = 2.1
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each valid vector's ``k`` approximate nearest neighbours with
        the same dimension and a different id. ``score`` is the exact Euclidean distance, and the lower id wins ties.

        ``recall`` determines how many lists are probed. A higher ``caution`` prunes later and loses fewer true
        neighbours. Duplicate queries are searched only once, for ``k + 1`` neighbours, since each may match itself.
        """
        queries = select_valid_vectors(df)
        distinct_queries = checkpoint(
            queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
        )
        matches = [
            lists.search(
                distinct_queries.filter(F.size("vector") == dimension),
                k + 1,
                recall,
                caution,
            )
            for dimension, lists in self.by_length.items()
        ]
        empty_df = distinct_queries.selectExpr(
            "vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score"
        ).limit(0)
        query_mapping = queries.selectExpr("vec_id AS asker", "vector").join(
            prepare_for_skew_join(distinct_queries), "vector"
        )
        results = query_mapping.selectExpr("asker", "vec_id AS query_id").join(
            prepare_for_skew_join(reduce(DataFrame.union, matches, empty_df)),
            "query_id",
        )
        return _top_k_neighbours(
            results.filter("asker <> vec_id").withColumn("query_id", F.col("asker")), k
        )


@dataclass(frozen=True)
class InvertedLists:
    """The index for all vectors with the same dimension."""

    rotation: np.ndarray
    sample: np.ndarray
    """Deduplicated, since finding exact duplicates says nothing about recall for other queries."""
    tree: ListTree
    page_size: int
    pages: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, n_vectors: int, sample_size: int, list_size: int
    ) -> InvertedLists:
        id_hash = F.xxhash64("vec_id")
        sampled = vectors.filter(
            id_hash % (1 + n_vectors // max(sample_size, _TRIAL_QUERIES)) == 0
        )
        sample = to_matrix(
            sampled.orderBy(id_hash).limit(sample_size).toArrow()["vector"]
        )
        top_centroids = fit_centroids(
            sample, 1 + min(math.isqrt(n_vectors), sample_size // SAMPLES_PER_LIST)
        )
        (tree, assignments), rotation = ListTree.grow(
            vectors, top_centroids, list_size
        ), random_rotation(sample.shape[1])

        def build_page(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("start", "ascending"), ("vec_id", "ascending")])
            matrix = to_matrix(rows["vector"])
            dtype = np.float32 if _fits_single_precision(matrix) else np.float64
            return pa.table(
                {
                    "page": pa.array([key[0]]),
                    "lists": [np.asarray(rows["start"])],
                    "vec_ids": [np.asarray(rows["vec_id"])],
                    "blocks": [
                        [
                            block.astype(dtype).tobytes()
                            for block in split_column_blocks(matrix @ rotation)
                        ]
                    ],
                    "originals": [matrix.astype(dtype).tobytes()],
                }
            )

        page_size = max(
            1,
            min(
                list_size,
                n_vectors // vectors.sparkSession.sparkContext.defaultParallelism,
            ),
        )
        # The hash of a vector's id determines its offset within its list.
        page = F.expr(f"(start + pmod(xxhash64(vec_id, start), size)) div {page_size}")
        paged = assignments.join(tree.lists, "path").select(
            page.alias("page"), "start", "vec_id", "vector"
        )
        distinct_sample = sample[
            np.sort(np.unique(sample, axis=0, return_index=True)[1])
        ]
        pages = checkpoint(paged.groupBy("page").applyInArrow(build_page, _PAGE_SCHEMA))
        return cls(rotation, distinct_sample, tree, page_size, pages)

    def probes_for(self, recall: float, k: int) -> int:
        """Estimate how many lists to probe to reach ``recall``, using brute-force search on trial queries.

        If the tree has only its top level, the sample is sufficient. Neighbours are further apart in the sample than in
        the full dataset, so the estimate is conservative.
        """
        if self.tree.levels:
            return self._measured_probes(recall, k)
        sample, centroids = self.sample, self.tree.top
        if len(sample) < max(_TRIAL_QUERIES, k + 2):
            return len(centroids)
        labels = nearest_centroids(sample, centroids, 1)[0][:, 0]
        ranks = []
        for i, query in enumerate(sample[:_TRIAL_QUERIES, None]):
            distances = squared_distances(query, sample)[0]
            distances[i] = np.inf
            list_ranks = np.argsort(
                nearest_centroids(query, centroids, len(centroids))[0][0]
            )
            ranks.append(list_ranks[labels[np.argpartition(distances, k)[:k]]])
        # Probe enough lists that even the smallest ones together hold ``k`` vectors besides the query.
        min_rank = np.searchsorted(
            np.sort(np.bincount(labels, minlength=len(centroids))).cumsum(), k + 1
        )
        return 1 + int(max(np.quantile(ranks, recall, method="higher"), min_rank))

    def search(
        self, queries: DataFrame, k: int, recall: float, caution: float
    ) -> DataFrame:
        """Return the ``k`` approximate nearest neighbours of each checkpointed query, including self-matches."""
        routes = checkpoint(self.tree.route(queries, self.probes_for(recall, k)))
        # Scan the nearest list first. Its results provide the pruning radius for all the other lists.
        unbounded = queries.withColumn("radius", F.lit(math.inf))
        initial_matches = checkpoint(
            _top_k_neighbours(
                self._scan(unbounded, routes.filter("place = 1"), k, caution), k
            )
        )
        radii = initial_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS radius"
        )
        bounded = queries.join(radii, "vec_id", "left").fillna({"radius": math.inf})
        return _top_k_neighbours(
            initial_matches.drop("rank").unionByName(
                self._scan(bounded, routes.filter("place > 1"), k, caution)
            ),
            k,
        )

    def _measured_probes(self, recall: float, k: int) -> int:
        """Find the trial queries' exact neighbours in one pass over the pages, then widen the beam to reach ``recall``."""
        trial_queries = self.sample[:_TRIAL_QUERIES]

        def find_exact_neighbours(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for page in (page for batch in batches for page in batch.to_struct_array()):
                list_ids = np.asarray(page["lists"].values)
                indices, distances = nearest_centroids(
                    trial_queries,
                    _unpack_matrix(
                        page["originals"], len(list_ids), trial_queries.shape[1]
                    ),
                    k,
                )
                query_ids = np.repeat(np.arange(len(trial_queries)), indices.shape[1])
                # Here ``vec_id`` identifies the neighbour's list rather than the neighbour itself.
                matches = {
                    "query_id": query_ids,
                    "vec_id": list_ids[indices.ravel()],
                    "score": distances.ravel(),
                }
                yield pa.record_batch(matches)

        nearest = _top_k_neighbours(
            self.pages.select("lists", "originals").mapInArrow(
                find_exact_neighbours, _MATCHES_SCHEMA
            ),
            k,
        )
        ground_truth = checkpoint(
            nearest.selectExpr("query_id AS vec_id", "vec_id AS start")
        )
        query_table = pa.table(
            {"vec_id": range(len(trial_queries)), "vector": list(trial_queries)}
        )
        queries = self.pages.sparkSession.createDataFrame(query_table)
        beam_width = _INITIAL_BEAM_WIDTH
        n_lists = self.tree.lists.count()
        while beam_width < n_lists:
            coverage = ground_truth.join(
                self.tree.route(queries, beam_width), ["vec_id", "start"], "left"
            )
            if coverage.agg(F.count("place") / F.count("*")).first()[0] >= recall:
                break
            beam_width *= 2
        return beam_width

    def _scan(
        self, queries: DataFrame, routes: DataFrame, k: int, caution: float
    ) -> DataFrame:
        rotation = self.rotation

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield _scan_page(row, rotation, k, caution)

        page_ids = F.expr(
            f"sequence(start div {self.page_size}, (start + size - 1) div {self.page_size})"
        )
        probes = (
            routes.withColumn("page", F.explode(page_ids))
            .repartition("vec_id")
            .groupBy("vec_id", "page")
        )
        probes = probes.agg(F.collect_list("start").alias("lists")).join(
            queries, "vec_id"
        )
        batches = batch_vectors_by_key(
            probes.select("page", "vec_id", "vector", "radius", "lists"),
            "page",
            len(rotation),
        )
        return batches.join(self.pages.hint("merge"), "page").mapInArrow(
            scan_partition, _MATCHES_SCHEMA
        )


def _fits_single_precision(vectors: np.ndarray) -> bool:
    """Check whether float32 can hold the vectors exactly, and their rotations without overflow or underflow."""
    magnitudes = np.abs(vectors).max(axis=1)
    return (
        1e-30 < magnitudes.min()
        and magnitudes.max() < 1e30
        and np.array_equal(vectors, vectors.astype(np.float32))
    )


def _unpack_matrix(blob: pa.BinaryScalar, n_rows: int, n_columns: int) -> np.ndarray:
    data = blob.as_py()
    return (
        np.frombuffer(data, f"f{len(data) // (n_rows * n_columns)}")
        .reshape(n_rows, n_columns)
        .astype(float)
    )


def _top_k_neighbours(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def prune_candidate_pairs(
    query_blocks: list[np.ndarray],
    candidate_blocks: list[np.ndarray],
    radii: np.ndarray,
    caution: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass the distance test after every column block.

    After ``d`` of ``D`` dimensions, the probability that a pair within the radius has a partial distance above
    ``radius * sqrt(d / D) * (1 + caution / sqrt(d))`` decays exponentially in ``caution`` squared.
    """
    cumulative_dims = np.cumsum([block.shape[1] for block in query_blocks])
    scales = np.minimum(
        1,
        cumulative_dims
        / cumulative_dims[-1]
        * np.square(1 + caution / np.sqrt(cumulative_dims)),
    )
    block_tests = zip(
        query_blocks, candidate_blocks, np.outer(scales, np.square(radii))
    )

    # While many pairs remain, a dense matrix product is cheaper than gathering them individually.
    partial_dists = np.zeros((len(radii), len(candidate_blocks[0])))
    is_active = np.ones(partial_dists.shape, bool)
    for query_block, candidate_block, thresholds in block_tests:
        partial_dists += squared_distances(query_block, candidate_block)
        is_active &= partial_dists <= thresholds[:, None]
        if np.count_nonzero(is_active) < _DENSE_FRACTION * is_active.size:
            break

    pairs = np.flatnonzero(is_active)
    (query_idx, candidate_idx), partial_dists = np.divmod(
        pairs, partial_dists.shape[1]
    ), partial_dists.take(pairs)
    for query_block, candidate_block, thresholds in block_tests:
        differences = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        partial_dists += np.einsum("ij,ij->i", differences, differences)
        passed = np.flatnonzero(partial_dists <= thresholds[query_idx])
        query_idx = query_idx[passed]
        candidate_idx = candidate_idx[passed]
        partial_dists = partial_dists[passed]
    return query_idx, candidate_idx


def _scan_page(
    row: pa.StructScalar, rotation: np.ndarray, k: int, caution: float
) -> pa.RecordBatch:
    """Find the top ``k`` matches in one page for a batch of queries. Each chunk tightens the radii for the next."""
    query_ids, vectors, radii, lists = row["batch"].values.flatten()
    query_ids = np.asarray(query_ids)
    queries = to_matrix(vectors)
    radii = np.array(radii)
    query_blocks = split_column_blocks(queries @ rotation)
    tolerance = _ROUNDING_TOLERANCE * np.linalg.norm(queries, axis=1)
    probed_lists, probe_offsets = flatten_lists(lists)
    probe_query_idx = lengths_to_parent_indices(np.diff(probe_offsets))
    vec_ids = np.asarray(row["vec_ids"].values)
    list_ids = np.asarray(row["lists"].values)
    originals = _unpack_matrix(row["originals"], len(vec_ids), len(rotation))
    blocks = [
        _unpack_matrix(blob, len(vec_ids), query_block.shape[1])
        for blob, query_block in zip(row["blocks"].values, query_blocks)
    ]

    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    chunk_starts = np.flatnonzero(
        run_start_mask(list_ids, np.arange(len(list_ids)) // _STRIP_VECTORS)
    )
    for start, end in pairwise([*chunk_starts, len(list_ids)]):
        active_idx = probe_query_idx[probed_lists == list_ids[start]]
        if len(active_idx) == 0:
            continue
        chunk = [block[start:end] for block in blocks]
        padded_radii = (
            radii[active_idx] * (1 + _ROUNDING_TOLERANCE) + tolerance[active_idx]
        )
        query_idx, candidate_idx = prune_candidate_pairs(
            [block[active_idx] for block in query_blocks], chunk, padded_radii, caution
        )
        query_idx = active_idx[query_idx]
        candidate_idx = start + candidate_idx
        matches = (
            query_idx,
            vec_ids[candidate_idx],
            np.linalg.norm(queries[query_idx] - originals[candidate_idx], axis=1),
        )

        query_idx, match_ids, scores = map(np.concatenate, zip(best, matches))
        order = np.lexsort((match_ids, scores, query_idx))
        counts = np.bincount(query_idx)
        ranks = concat_ranges(np.ones_like(counts), counts)
        top_k, kth = order[ranks <= k], order[ranks == k]
        radii[query_idx[kth]] = np.minimum(radii[query_idx[kth]], scores[kth])
        best = query_idx[top_k], match_ids[top_k], scores[top_k]
    return pa.record_batch(
        {"query_id": query_ids[best[0]], "vec_id": best[1], "score": best[2]}
    )


def nearest_neighbours_job(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Index all embeddings, and find the nearest neighbours of those whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_every == 0), k
    )
