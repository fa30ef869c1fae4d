"""Tests for the skew-handling utilities, checked against brute-force results."""

from random import Random

import pytest
from pyspark.sql import functions as F

from almanac.scaling.graphs import find_root_nodes, connected_components
from almanac.scaling.intervals import range_min_join
from almanac.scaling.joins import (
    BROADCAST_BYTES_SETTING,
    join_files,
    prefilter_by_bitmap,
    with_join_hint,
    prepare_for_skew_join,
)
from almanac.scaling.ordering import (
    GROUP_ROWS_SETTING,
    WindowGroups,
    first_per_group,
    next_value,
    group_size,
    row_position,
    previous,
    running_min,
    running_sum,
)
from tests.support import LARGE_DATA_CONF, get_query_plan, collect_sorted_rows, settings

parametrize_data_sizes = pytest.mark.parametrize(
    "mode", [{}, LARGE_DATA_CONF], ids=["small", "large"]
)


@parametrize_data_sizes
def test_window_functions_match_brute_force(spark, mode):
    rng = Random(0)
    groups = {
        key: [rng.choice([None, *range(50)]) for _ in range(size)]
        for key, size in enumerate([1, 300, 2, 40])
    }
    expected = [
        (
            key,
            index,
            value,
            index + 1,
            len(values),
            [None, *values][index],
            [*values, None][index + 1],
            sum(range(index + 1)),
            min((x for x in values[: index + 1] if x is not None), default=None),
        )
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        [row[:3] for row in rng.sample(expected, len(expected))],
        "key int, index int, value int",
    )
    with settings(spark, mode):
        result = WindowGroups.of(df, "key").in_order(
            df,
            ["index"],
            place=row_position(),
            size=group_size(),
            before=previous("value"),
            after=next_value("value"),
            total=running_sum("index"),
            least=running_min("value"),
        )
        assert collect_sorted_rows(result) == expected


def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(3000).selectExpr("if(id < 2000, 0, id) AS key", "id")
    with settings(spark, {**LARGE_DATA_CONF, GROUP_ROWS_SETTING: "1999"}):
        assert not WindowGroups.of(df.filter("id > 0"), "key").has_hot_group
        numbered_df = WindowGroups.of(df, "key").in_order(
            df, ["id"], place=row_position()
        )
        rows = collect_sorted_rows(
            numbered_df.select("key", "place", F.spark_partition_id())
        )
    assert len({partition_id for key, _, partition_id in rows if key == 0}) > 2


def test_groups_are_repartitioned_once_unless_skewed(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id % 7 AS part")

    def get_plan():
        return get_query_plan(
            WindowGroups.of(df, "key").gather(df).distinct().groupBy("key").count()
        )

    assert get_plan().count("Exchange") == 1
    with settings(spark, {GROUP_ROWS_SETTING: "33"}):
        assert "REPARTITION" not in get_plan()


@pytest.mark.parametrize("n_rows", [20_000, 40_000])
def test_partition_size_stays_bounded_as_table_grows(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id DIV 4 AS key")
    with settings(spark, {"spark.almanac.gatheredRowsPerTask": "1000"}):
        partition_counts_df = (
            WindowGroups.of(df, "key")
            .gather(df)
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [size for (size,) in collect_sorted_rows(partition_counts_df, "count")]
    assert sum(sizes) == n_rows and max(sizes) < 1500


def test_first_per_group_limits_rows_before_shuffle(spark):
    plan = get_query_plan(
        first_per_group(
            spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], "id"
        )
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_join_hint_broadcasts_only_below_size_threshold(spark):
    def get_plan(width):
        return get_query_plan(
            spark.range(10).join(
                with_join_hint(
                    spark.range(100).withColumn("text", F.repeat(F.lit("x"), width))
                ),
                "id",
            )
        )

    with settings(spark, {BROADCAST_BYTES_SETTING: "50000"}):
        assert "BroadcastHashJoin" in get_plan(10)
        assert "SortMergeJoin" in get_plan(1000)


@parametrize_data_sizes
def test_join_files_attaches_content_to_every_matching_row(spark, mode):
    files_df = spark.range(-500, 500).selectExpr(
        "id", "nullif(string(id % 5), '0') AS name", "binary(string(id)) AS content"
    )
    keys_df = spark.createDataFrame(
        [(-7, "-2"), (3, "3"), (3, "3"), (3, "4"), (5, None), (999, "4")],
        "id int, name string",
    )
    with settings(spark, mode):
        joined_df = join_files(
            files_df,
            keys_df,
            ["id", "name"],
            lambda df: df.withColumn("size", F.length("content")),
        )
        assert collect_sorted_rows(joined_df, "id", "content", "size") == [
            (-7, b"-7", 2),
            (3, b"3", 1),
            (3, b"3", 1),
        ]


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("almanac.scaling.joins.BITMAP_WORDS", 256)
    candidate_keys = {
        key
        for (key,) in collect_sorted_rows(
            prefilter_by_bitmap(spark.range(50_000), spark.range(0, 50_000, 50), ["id"])
        )
    }
    assert candidate_keys >= set(range(0, 50_000, 50))
    assert len(candidate_keys) < 5_000


def test_join_with_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "md5(string(id)) AS filler"
    )
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, {**LARGE_DATA_CONF, **small_thresholds}):
        joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
        joined_df.collect()
        assert "skew=true" in get_query_plan(joined_df)


def test_find_root_nodes_returns_root_and_depth(spark):
    edges = [(node, node - 1) for node in range(1, 200) if node not in (150, 152)]
    root_by_node = {
        node: max(start for start in (0, 150, 152) if start <= node)
        for node, _ in edges
    }
    result = find_root_nodes(spark.createDataFrame(edges, "node int, parent int"))
    assert collect_sorted_rows(result) == [
        (node, root_node, node - root_node) for node, root_node in root_by_node.items()
    ]


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = Random(0).sample(range(1000), 600)
    chain = nodes[:400]
    star = nodes[400:590]
    cycle = nodes[590:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "node int, other int"))
        )
        == expected
    )


@parametrize_data_sizes
def test_range_min_join_matches_brute_force(spark, mode):
    rng = Random(0)
    points = [
        (key, rng.randrange(100), value)
        for key, size in enumerate([130, 1, 0])
        for value in rng.sample(range(999), size)
    ]
    starts = [(rng.randrange(3), rng.randrange(-5, 105)) for _ in range(600)]
    intervals = [
        (interval_id, key, start, rng.choice([None, *range(start, 110)]))
        for interval_id, (key, start) in enumerate(starts)
    ]

    def compute_range_min(key, start, end):
        values_in_range = (
            value
            for point_key, timestamp, value in points
            if point_key == key
            and start <= timestamp
            and (end is None or timestamp < end)
        )
        return min(values_in_range, default=None)

    with settings(spark, mode):
        result = range_min_join(
            spark.createDataFrame(
                intervals, "name int, key int, valid_from int, valid_to int"
            ),
            spark.createDataFrame(points, "key int, instant int, value int"),
            "key",
        )
        assert collect_sorted_rows(result) == [
            (*interval, compute_range_min(*interval[1:])) for interval in intervals
        ]
