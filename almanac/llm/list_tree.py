"""The inverted lists of a vector index, as a hierarchical k-means tree that grows until no list is oversized.

The top-level centroids are fitted on a sample and sent to every task. An oversized list is split by its own centroids,
which are fitted in a task and stored in a table. List sizes therefore stay bounded as the data grows, and a query scans
about as many vectors in a large index as in a small one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.arrays import flatten_lists, list_array
from almanac.scaling.joins import with_join_hint
from almanac.scaling.ordering import WindowGroups, running_sum
from almanac.session import checkpoint

SAMPLES_PER_LIST = 32
_BATCH_NUMBERS = 2**16
_KMEANS_ITERATIONS = 8
_NEAREST_TYPE = "array<struct<child: int, distance: double>>"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return flatten_lists(vectors)[0].reshape(len(vectors), -1)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute ``|v|^2 - 2 v.o + |o|^2`` for all pairs with a single matrix product."""
    left = np.column_stack(
        [np.square(vectors).sum(axis=1), -2 * vectors, np.ones(len(vectors))]
    )
    return (
        left
        @ np.column_stack(
            [np.ones(len(others)), others, np.square(others).sum(axis=1)]
        ).T
    )


def nearest_centroids(
    vectors: np.ndarray, centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each vector's ``k`` nearest centroids, nearest first."""
    chunks = []
    for start in range(0, len(vectors), 1024):
        distances = squared_distances(vectors[start : start + 1024], centres)
        indices = (
            distances.argmin(axis=1)[:, None]
            if k == 1
            else distances.argsort(axis=1)[:, :k]
        )
        chunks.append(
            (indices.astype(np.int32), np.take_along_axis(distances, indices, axis=1))
        )
    return tuple(map(np.concatenate, zip(*chunks)))


def fit_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit at most ``n_clusters`` centroids with k-means."""
    centroids = np.unique(
        sample[np.random.default_rng(0).permutation(len(sample))[:n_clusters]], axis=0
    )
    for _ in range(_KMEANS_ITERATIONS):
        labels = nearest_centroids(sample, centroids, 1)[0][:, 0]
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, sample)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def batch_vectors_by_key(df: DataFrame, key: str, dimension: int) -> DataFrame:
    """Group rows of one vector each into ``(key, batch)``, salting by ``vec_id`` to bound the batch size."""
    batch_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") * dimension / _BATCH_NUMBERS).alias("n_batches")
    )
    return (
        df.join(with_join_hint(checkpoint(batch_counts)), key)
        .groupBy(key, F.pmod(F.xxhash64("vec_id", key), F.col("n_batches")))
        .agg(F.collect_list(F.struct(*df.drop(key).columns)).alias("batch"))
        .select(key, "batch")
    )


@dataclass(frozen=True)
class ListTree:
    """A k-means tree of inverted lists. A list's ``path`` is the sequence of centroid indices leading to it."""

    top: np.ndarray
    levels: tuple[DataFrame, ...]
    """For each level below the top, the ``(path, centres)`` of the lists that were split."""
    lists: DataFrame
    """``(path, start, size)``: each list's range in the concatenation of all lists, with siblings adjacent."""

    @classmethod
    def grow(
        cls, vectors: DataFrame, top: np.ndarray, list_size: int
    ) -> tuple[ListTree, DataFrame]:
        """Split lists with more than about ``list_size`` distinct vectors. Return the tree and each vector's ``path``."""
        levels = []
        n_lists = 0
        assignments = _assign_top_level(vectors, top, 1)
        while True:
            assignments = checkpoint(assignments.drop("distance"))
            counts = F.count("*").alias("size"), F.approx_count_distinct(
                F.xxhash64("vector"), 0.1
            ).alias("n_distinct")
            sizes = checkpoint(assignments.groupBy("path").agg(*counts))
            prev_n_lists, (n_lists, max_distinct) = (
                n_lists,
                sizes.agg(F.count("*"), F.max("n_distinct")).first(),
            )
            if max_distinct <= list_size or n_lists == prev_n_lists:
                break
            levels.append(
                checkpoint(
                    _split_oversized_lists(
                        assignments,
                        sizes.filter(F.col("n_distinct") > list_size),
                        list_size,
                    )
                )
            )
            assignments = _descend(assignments, levels[-1], top.shape[1], 1)
        sizes = sizes.withColumn("all", F.lit(True))
        cumulative = WindowGroups(("all",), has_hot_group=bool(levels)).in_order(
            sizes, ["path"], end=running_sum("size")
        )
        lists = checkpoint(cumulative.selectExpr("path", "end - size AS start", "size"))
        return cls(top, tuple(levels), with_join_hint(lists)), assignments

    def route(self, queries: DataFrame, beam_width: int) -> DataFrame:
        """Find each query's nearest lists by beam search, as ``(vec_id, place, start, size)`` with a 1-based ``place``."""
        rank = F.row_number().over(
            Window.partitionBy("vec_id").orderBy("distance", "path")
        )
        routes = _assign_top_level(queries, self.top, beam_width).drop("vector")
        for splits in self.levels:
            candidates = _descend(
                checkpoint(routes).join(queries, "vec_id"),
                splits,
                self.top.shape[1],
                beam_width,
            )
            routes = (
                candidates.drop("vector")
                .withColumn("place", rank)
                .filter(F.col("place") <= beam_width)
            )
        return routes.join(self.lists, "path").select(
            "vec_id", "place", "start", "size"
        )


def _to_nearest_lists(indices: np.ndarray, distances: np.ndarray) -> pa.Array:
    pairs = pa.StructArray.from_arrays(
        [indices.ravel(), distances.ravel()], ["child", "distance"]
    )
    return list_array(pairs, np.arange(len(indices) + 1) * indices.shape[1])


def _assign_top_level(
    vectors: DataFrame, centres: np.ndarray, beam_width: int
) -> DataFrame:
    @F.arrow_udf(_NEAREST_TYPE)
    def find_nearest(batch: pa.Array) -> pa.Array:
        return _to_nearest_lists(
            *nearest_centroids(to_matrix(batch), centres, beam_width)
        )

    return vectors.select(
        "vec_id", "vector", F.posexplode_outer(find_nearest("vector"))
    ).selectExpr(
        "vec_id",
        "vector",
        "pos + 1 AS place",
        "concat(col.child, '/') AS path",
        "col.distance",
    )


def _split_oversized_lists(
    assignments: DataFrame, oversized_lists: DataFrame, list_size: int
) -> DataFrame:
    """Fit centroids for each oversized list on a sample of about ``list_size`` of its distinct vectors."""

    def fit_list(sample: pa.Table) -> pa.Table:
        target_clusters = 2 * sample["n_distinct"][0].as_py() // list_size
        n_clusters = max(2, min(target_clusters, len(sample) // SAMPLES_PER_LIST))
        centroids = fit_centroids(
            to_matrix(sample.sort_by("draw")["vector"]), n_clusters
        )
        return pa.table({"path": sample["path"][:1], "centres": [centroids.tobytes()]})

    sampled = assignments.withColumn("draw", F.xxhash64("path", "vector")).join(
        with_join_hint(oversized_lists), "path"
    )
    sampled = sampled.filter(F.pmod("draw", "n_distinct") < list_size).select(
        "path", "n_distinct", "draw", "vector"
    )
    return (
        sampled.distinct()
        .groupBy("path")
        .applyInArrow(fit_list, "path string, centres binary")
    )


def _descend(
    routes: DataFrame, splits: DataFrame, dimension: int, beam_width: int
) -> DataFrame:
    """Replace each route to a split list with routes to its nearest children. Only those rows are regrouped."""

    def assign_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            vec_ids, vectors = row["batch"].values.flatten()
            centroids = np.frombuffer(row["centres"].as_py()).reshape(-1, dimension)
            nearest = _to_nearest_lists(
                *nearest_centroids(to_matrix(vectors), centroids, beam_width)
            )
            paths = pa.repeat(row["path"], len(vec_ids))
            yield pa.record_batch(
                {
                    "vec_id": vec_ids,
                    "vector": vectors,
                    "path": paths,
                    "nearest": nearest,
                }
            )

    split_paths = with_join_hint(splits.select("path"))
    batched = batch_vectors_by_key(
        routes.join(split_paths, "path", "left_semi").select(
            "path", "vec_id", "vector"
        ),
        "path",
        dimension,
    )
    return (
        batched.join(splits.hint("merge"), "path")
        .mapInArrow(
            assign_children,
            f"vec_id long, vector array<double>, path string, nearest {_NEAREST_TYPE}",
        )
        .selectExpr("vec_id", "vector", "path", "inline(nearest)")
        .selectExpr("vec_id", "vector", "concat(path, child, '/') AS path", "distance")
        .unionByName(
            routes.join(split_paths, "path", "left_anti"), allowMissingColumns=True
        )
    )
