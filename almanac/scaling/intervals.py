"""Range minimum queries over time intervals, without joining each interval to every point it contains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.scaling.joins import prepare_for_skew_join
from almanac.scaling.ordering import WindowGroups, group_size, row_position, running_sum
from almanac.session import checkpoint

# Up to this many points per key, a linear array scan is cheaper than the shuffles a segment tree requires.
MAX_ARRAY_POINTS = 256


def range_min_join(intervals: DataFrame, points: DataFrame, join_key: str) -> DataFrame:
    """Add ``least`` to each distinct interval: the minimum value of the same-key points within it, or null if none.

    Intervals are half-open, ``[valid_from, valid_to)``, and a null ``valid_to`` means open-ended. Points must be unique
    ``(join_key, instant, value)`` rows. The largest point count per key determines whether an array scan or a segment
    tree is used; both are exact.
    """
    points = checkpoint(points)
    if WindowGroups.of(points, join_key, at_most=MAX_ARRAY_POINTS).has_hot_group:
        return _range_min_by_segment_tree(checkpoint(intervals), points, join_key)
    return _range_min_by_array(intervals, points, join_key)


def _range_min_by_array(
    intervals: DataFrame, points: DataFrame, join_key: str
) -> DataFrame:
    point_arrays = points.groupBy(join_key).agg(
        F.collect_list(F.struct("instant", "value")).alias("points")
    )
    in_range_expr = "filter(points, point -> point.instant >= valid_from AND (valid_to IS NULL OR point.instant < valid_to))"
    return intervals.join(
        prepare_for_skew_join(point_arrays), join_key, "left"
    ).selectExpr(*intervals.columns, f"array_min({in_range_expr}.value) AS least")


def _range_min_by_segment_tree(
    intervals: DataFrame, points: DataFrame, join_key: str
) -> DataFrame:
    """Compute range minimums with a segment tree that aggregates aligned blocks of 1, 2, 4, ... ordered points.

    Any index range is covered by at most two blocks per level, which are looked up with an equi-join.
    """
    covering_blocks = _with_point_ranges(intervals, points, join_key).selectExpr(
        *intervals.columns,
        """explode_outer(flatten(transform(sequence(0, length(bin(high - low)) - 1), level ->
            filter(
                array(
                    named_struct('level', level, 'index', -shiftright(-low, level)),
                    named_struct('level', level, 'index', shiftright(high, level) - 1)
                ),
                block -> shiftleft(block.index, level) >= low AND shiftleft(block.index + 1, level) <= high
            )
        ))) AS block""",
    )
    return (
        covering_blocks.join(
            prepare_for_skew_join(_build_segment_tree(points, join_key)),
            [join_key, "block"],
            "left",
        )
        .groupBy(*intervals.columns)
        .agg(F.min("value").alias("least"))
    )


def _with_point_ranges(
    intervals: DataFrame, points: DataFrame, join_key: str
) -> DataFrame:
    """Add ``low`` and ``high``: the number of same-key points before the interval's start and end, respectively."""
    endpoints = intervals.select(
        join_key,
        F.struct(*intervals.columns).alias("interval"),
        F.expr("explode(array(valid_from, valid_to)) AS instant"),
    )
    timeline = endpoints.unionByName(points, allowMissingColumns=True).selectExpr(
        "*", "instant IS NULL AS is_open_end", "int(interval IS NULL) AS is_point"
    )
    order_cols = ["is_open_end", "instant", "is_point", "interval", "value"]
    return (
        WindowGroups.of(timeline, join_key)
        .in_order(timeline, order_cols, n_before=running_sum("is_point"))
        .filter("is_point = 0")
        .groupBy("interval")
        .agg(F.min("n_before").alias("low"), F.max("n_before").alias("high"))
        .select("interval.*", "low", "high")
    )


def _build_segment_tree(points: DataFrame, join_key: str) -> DataFrame:
    ranked_points = WindowGroups.of(points, join_key).in_order(
        points, ["instant", "value"], place=row_position(), n_points=group_size()
    )
    return (
        ranked_points.selectExpr(
            join_key,
            "value",
            "place",
            "explode(sequence(0, length(bin(n_points)) - 1)) AS level",
        )
        .groupBy(
            join_key,
            F.expr(
                "named_struct('level', level, 'index', shiftright(place - 1, level)) AS block"
            ),
        )
        .agg(F.min("value").alias("value"))
    )
