import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from almanac.llm import list_tree
from almanac.llm.neighbours import (
    VectorIndex,
    split_column_blocks,
    nearest_neighbours_job,
    prune_candidate_pairs,
)
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows, get_sample_tables_dir

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, query_id, k=10):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    nearest_ids = [
        vec_id
        for vec_id in np.argsort(distances, kind="stable").tolist()
        if vec_id != query_id
    ][:k]
    return [
        (query_id, rank, vec_id, pytest.approx(distances[vec_id], rel=1e-12))
        for rank, vec_id in enumerate(nearest_ids, 1)
    ]


def test_recall_and_exact_scores_on_sample_embeddings(spark):
    table = pq.read_table(
        get_sample_tables_dir("sf0.1") / "embeddings.parquet"
    ).sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    actual = collect_sorted_rows(
        nearest_neighbours_job(
            spark, str(get_sample_tables_dir("sf0.1")), query_every=20
        )
    )
    expected = [
        row
        for query_id in range(0, len(vectors), 20)
        for row in brute_force(vectors, query_id)
    ]

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.95 * len(expected)


def test_clustered_vectors_need_few_probes_and_duplicates_are_split_across_pages(
    spark, monkeypatch
):
    monkeypatch.setattr(list_tree, "_BATCH_NUMBERS", 40 * 4)
    rng = np.random.default_rng(0)
    vectors = 10 * rng.normal(size=(30, 40))[rng.integers(30, size=1500)] + rng.normal(
        size=(1500, 40)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = VectorIndex.build(
        vectors_df, sample_numbers=40 * 800, page_numbers=40 * 100
    )
    [inverted_lists] = index.by_length.values()

    pages = [page for (page,) in inverted_lists.pages.select("vec_ids").collect()]
    assert sorted(sum(pages, [])) == list(range(1500)) and max(map(len, pages)) < 150
    assert (
        len(pages) < inverted_lists.tree.lists.count()
    ), "small lists don't share pages"
    assert inverted_lists.probes_for(0.99, 10) < inverted_lists.tree.lists.count() / 2
    actual = collect_sorted_rows(index.search(vectors_df.filter("vec_id % 50 = 0")))
    expected = [
        row for query_id in range(0, 1500, 50) for row in brute_force(vectors, query_id)
    ]
    assert [row for row in actual if row[0] % 3 == 0] == [
        row for row in expected if row[0] % 3 == 0
    ]
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.95 * len(expected)


def test_splits_oversized_lists_to_limit_vectors_scanned(spark):
    rng = np.random.default_rng(1)
    vectors = 10 * rng.normal(size=(200, 8))[rng.integers(200, size=6000)] + rng.normal(
        size=(6000, 8)
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    index = VectorIndex.build(vectors_df, sample_numbers=8 * 100, page_numbers=8 * 200)

    [inverted_lists] = index.by_length.values()
    sizes = [size for (size,) in collect_sorted_rows(inverted_lists.tree.lists, "size")]
    assert len(inverted_lists.tree.top) <= 4 and len(inverted_lists.tree.levels) >= 2
    assert (
        sum(sizes) == 6000
        and max(sizes) < 260
        and inverted_lists.probes_for(0.99, 10) < len(sizes) / 3
    )
    actual = collect_sorted_rows(index.search(vectors_df.filter("vec_id % 50 = 0")))
    expected = [
        row for query_id in range(0, 6000, 50) for row in brute_force(vectors, query_id)
    ]
    assert len(actual) == len(expected) and sum(
        row == expected_row for row, expected_row in zip(actual, expected)
    ) >= 0.95 * len(expected)


def test_queries_only_match_vectors_of_same_dimension(spark):
    vectors_4d, vectors_3d = (
        np.random.default_rng(2).integers(1, 9, size=shape).astype(float)
        for shape in ((200, 4), (150, 3))
    )
    vectors_df = spark.createDataFrame(
        list(enumerate([*vectors_4d.tolist(), *vectors_3d.tolist()])), SCHEMA
    )
    assert collect_sorted_rows(
        VectorIndex.build(vectors_df).search(vectors_df.filter("vec_id % 100 = 0"))
    ) == [
        (id_offset + query_id, rank, id_offset + vec_id, score)
        for id_offset, vectors in ((0, vectors_4d), (200, vectors_3d))
        for query_id, rank, vec_id, score in [
            *brute_force(vectors, 0),
            *brute_force(vectors, 100),
        ]
    ]


def test_prunes_candidate_on_first_block_partial_distance():
    uniform = np.full(256, 0.9 / 16)
    concentrated = np.eye(256)[0] * 0.9
    blocks = split_column_blocks(np.zeros((1, 256))), split_column_blocks(
        np.stack([uniform, concentrated])
    )
    assert prune_candidate_pairs(*blocks, radii=np.ones(1), caution=2.1)[
        1
    ].tolist() == [0]
    assert prune_candidate_pairs(*blocks, radii=np.ones(1), caution=100)[
        1
    ].tolist() == [0, 1]


@pytest.mark.parametrize("radius", [7, 11, 13, 15, math.inf])
def test_pruning_keeps_exactly_the_pairs_within_all_partial_distance_bounds(radius):
    queries, candidates = np.split(
        np.random.default_rng(0).normal(size=(100, 100)), [30]
    )
    prefix_dims = np.array([16, 32, 48, 64, 80, 96, 100])
    partial_distances = np.sqrt(
        np.square(queries[:, None] - candidates).cumsum(axis=2)[..., prefix_dims - 1]
    )
    within_bounds = partial_distances <= radius * np.minimum(
        1, np.sqrt(prefix_dims / 100) * (1 + 1.5 / np.sqrt(prefix_dims))
    )
    actual = prune_candidate_pairs(
        split_column_blocks(queries),
        split_column_blocks(candidates),
        np.full(30, radius),
        1.5,
    )
    assert np.array_equal(actual, np.nonzero(within_bounds.all(axis=2)))


def test_rounding_error_does_not_prune_ties_for_large_magnitude_vectors(spark):
    vectors = (
        2.0**23 + np.random.default_rng(0).integers(2, size=(6, 40))[np.arange(900) % 6]
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    actual = collect_sorted_rows(
        VectorIndex.build(vectors_df).search(vectors_df.filter("vec_id % 100 = 0"))
    )
    assert actual == [
        row for query_id in range(0, 900, 100) for row in brute_force(vectors, query_id)
    ]


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1.0, 3.0]),
        (-2, [1.0, -3.0]),
        (3, [1.0, 0.0]),
        (3, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1.0, 1.0])], SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df, "list", "vector", "score")
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IS NULL OR vec_id = 0 OR vec_id >= 100")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 0.0),
        (0, 2, -2, 3.0),
        (0, 3, 7, 3.0),
    ]


def test_empty_or_single_vector_index_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    assert VectorIndex.build(empty_df).search(single_row_df).collect() == []
    assert VectorIndex.build(single_row_df).search(single_row_df).collect() == []
