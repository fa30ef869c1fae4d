"""Graph algorithms over edge DataFrames, with iteration counts logarithmic in the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.scaling.joins import prepare_for_skew_join
from almanac.session import checkpoint


def find_root_nodes(edges: DataFrame) -> DataFrame:
    """Find each node's root and depth from acyclic ``(node, parent)`` edges, returning ``(node, origin, n_links)``.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor, doubling the
    distance covered.
    """
    ancestors = checkpoint(
        edges.selectExpr("node", "parent AS origin", "1L AS n_links", "false AS at_end")
    )
    while not ancestors.filter("NOT at_end").isEmpty():
        next_ancestors = ancestors.selectExpr(
            "node AS origin",
            "origin AS next_origin",
            "n_links AS more_links",
            "at_end AS next_at_end",
        )
        ancestors = checkpoint(
            ancestors.join(next_ancestors, "origin", "left").selectExpr(
                "node",
                "coalesce(next_origin, origin) AS origin",
                "n_links + coalesce(more_links, 0) AS n_links",
                "coalesce(next_at_end, true) AS at_end",
            )
        )
    return ancestors.drop("at_end")


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(node, other)`` edges, returning ``(node, component)``.

    Each component is identified by its minimum node, which is omitted from the output. This is the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never exceeds that of the input, and neighbourhood minimums are computed without collecting
    adjacency lists.
    """
    edges = checkpoint(
        undirected_edges.filter("node <> other")
        .selectExpr("greatest(node, other) AS high", "least(node, other) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return edges.join(_min_neighbours(edges, "low"), "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return (
        edges.join(_min_neighbours(edges, "high"), "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges, or one outgoing edge and no others."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, sends)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("sends").alias("n_sent"), F.count("*").alias("n_links")
    )
    return degrees.filter("n_sent > 0 AND n_links > 1").isEmpty()
