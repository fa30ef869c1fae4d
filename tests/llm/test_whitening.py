import math
from fractions import Fraction

import numpy as np
import pytest

from almanac.llm.whitening import (
    ExactMean,
    WhiteningModel,
    squared_sums,
    whiten_embeddings_job,
    whitening_report,
)
from tests.llm.support import (
    assert_passed_through,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, n_components=16):
    """Whiten vectors of equal dimension, computing the covariance from centred arbitrary-precision integers."""
    points = [
        (id_, tuple(math.floor(64 * entry) + 10**6 for entry in vector))
        for id_, vector in rows
    ]
    distinct_points = np.array(list({point for _, point in points}), object)
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    covariance = (
        (n * distinct_points - sums).T @ (n * distinct_points - sums) / n**3
    ).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    for id_, point in points:
        centred = n * np.array(point, object) - sums
        for component, variance, axis in zip(
            range(1, n_components + 1), variances[::-1], axes.T[::-1]
        ):
            whitened = (
                (centred / n) @ axis * np.sign(max(axis, key=abs)) / math.sqrt(variance)
            )
            metrics = pytest.approx(whitened, abs=1e-8), pytest.approx(
                variance / covariance.trace()
            )
            yield id_, component, n, centred @ centred, *metrics, pytest.approx(
                0, abs=1e-9
            )


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[:4]))


def test_sample_embeddings_match_brute_force(spark):
    result = whiten_embeddings_job(spark, get_sample_dir())
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert collect_sorted_rows(result) == sort_by_id(
        brute_force(read_sample_rows("embeddings", "vec_id", "embedding"))
    )


@pytest.mark.parametrize("reach", [3, 2**31, 2**60])
def test_polarisation_identity_gives_exact_covariance_at_any_magnitude(reach):
    points = np.random.default_rng(0).integers(-reach, reach, size=(37, 5)) + 2**59
    exact_points = points.astype(object)
    mean = ExactMean.of(37, exact_points.sum(axis=0))
    centred = 37 * exact_points - exact_points.sum(axis=0)
    expected = [
        [float(Fraction(product, 37**3)) for product in row]
        for row in centred.T @ centred
    ]
    assert (
        mean.covariance(squared_sums(points - mean.whole).astype(object)).tolist()
        == expected
    )
    assert mean.deviations(points).tolist() == (centred * centred).sum(axis=1).tolist()


def test_handles_invalid_vectors_duplicates_and_mixed_dimensions(spark):
    rng = np.random.default_rng(1)
    # Far from the origin, where uncentred floating-point squares would lose the variance to cancellation.
    high_dim = list(
        enumerate((-1e12 + rng.normal(size=(60, 20)) * np.arange(1, 21)).tolist())
    )
    low_dim = list(enumerate(rng.normal(size=(9, 2)).tolist(), 100))
    low_dim += [
        low_dim[0],
        (None, low_dim[1][1]),
        (200, [0.001, 0.002]),
        *((id_, [0.003, 0.0]) for id_ in range(201, 240)),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e300, 1.0],
    ]
    df = spark.createDataFrame(
        [*low_dim[:5], *high_dim, *enumerate(invalid_vectors, 300), *low_dim[5:]],
        SCHEMA,
    )
    df = with_conflicting_columns(df, "point", "length", "whitened", "_projection")
    assert collect_sorted_rows(whitening_report(df)) == sort_by_id(
        [*brute_force(high_dim), *brute_force(low_dim)]
    )

    whitened = WhiteningModel.fit(df).transform(df)
    assert_passed_through(whitened.toArrow())
    assert whitened.columns == [
        *df.columns,
        "deviation",
    ] and "Exchange" not in get_query_plan(whitened)


def test_fit_is_bitwise_identical_across_partition_counts(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 6)) * 1e15
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    single_partition_model, multi_partition_model = (
        WhiteningModel.fit(df.repartition(n)) for n in (1, 7)
    )
    assert np.array_equal(
        single_partition_model.components[6].scaled_axes,
        multi_partition_model.components[6].scaled_axes,
    )
    assert single_partition_model.identity_errors[6] < 1e-12
    assert set(collect_sorted_rows(whitening_report(df), "n", "deviation")) == {
        (300, None)
    }


def test_components_with_equal_or_zero_variance(spark):
    square = [
        (1, [0.0, 0.0, 5.0]),
        (2, [0.0, 1.0, 5.0]),
        (3, [1.0, 0.0, 5.0]),
        (4, [1.0, 1.0, 5.0]),
    ]
    result = collect_sorted_rows(
        whitening_report(spark.createDataFrame([*square, (5, [7.0])], SCHEMA))
    )
    assert [(*row[:4], row[4] and abs(row[4]), *row[5:]) for row in result[-4:]] == [
        (4, 1, 4, 2 * 128**2, 1.0, 0.5, 0.0),
        (4, 2, 4, 2 * 128**2, 1.0, 0.5, 0.0),
        (4, 3, 4, 2 * 128**2, None, 0.0, 0.0),
        (5, 1, 1, 0, None, 0.0, 0.0),
    ]


def test_empty_input(spark):
    assert whitening_report(spark.createDataFrame([], SCHEMA)).collect() == []
