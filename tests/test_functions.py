import calendar
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from almanac.functions.arrays import exact_median, quantile
from almanac.functions.digests import DEFAULT_PART_SIZE, etag_matches, multipart_digest
from almanac.functions.names import (
    is_unsafe_key,
    object_name,
    object_path,
    path_segments,
    url_host,
)
from almanac.functions.series_text import is_observation
from almanac.operators.fingerprints import with_checksums
from tests.support import md5, multipart


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate the expression for each value, supplied as column ``x``."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("part_size", "digests"),
    [
        (
            4,
            {
                b"abcd": "1243e2c5302cae4b559ce80dd1cefa6e-1",
                b"abcde": "aa933d75a4a9ae385721c4e8444e1eec-2",
                "abcé".encode(): "e633f67fedb30b9edea9659015a316d5-2",
            },
        ),
        (
            DEFAULT_PART_SIZE,
            {
                None: None,
                b"": "d41d8cd98f00b204e9800998ecf8427e-0",
                b"abc": "af5da9f45af7a300e3aded972f8ff687-1",
                b"a" * DEFAULT_PART_SIZE: "412a5e563a3c3a4b53a016566fb35934-1",
                b"a" * (DEFAULT_PART_SIZE + 1): "b62778a5dbf858d29ac84f718e3a8374-2",
            },
        ),
    ],
)
def test_multipart_digests(spark, part_size, digests):
    assert evaluate_expression(
        spark, multipart_digest("x", part_size), digests, "binary"
    ) == list(digests.values())


def test_etag_matches_requires_exact_format(spark):
    content = b"a\nb\n"
    expected = {
        f'"{md5(content)}"': True,
        f"<{md5(content)}>": True,
        f'"{multipart(content)}"': True,
        md5(content): False,
        f'"{md5(content).upper()}"': False,
        f'"{multipart(content, 2)}"': False,
        "": False,
    }
    etags_df = spark.createDataFrame(
        [(etag, content) for etag in expected], "etag string, content binary"
    )
    assert (
        dict(with_checksums(etags_df).select("etag", etag_matches()).collect())
        == expected
    )


def test_exact_median_preserves_decimal_precision(spark):
    max_decimal = Decimal("99999999999999.9999")
    arrays = [
        [],
        [max_decimal],
        [max_decimal, Decimal(0)],
        [Decimal(3), -max_decimal, Decimal(1)],
    ]
    assert evaluate_expression(
        spark, exact_median("x"), arrays, "array<decimal(18,4)>"
    ) == [None, max_decimal, max_decimal / 2, 1]


def test_quantiles_interpolate(spark):
    arrays = [[], [7.0], [0.0, 4.0], [0.0, 1.0, 2.0, 3.0, 100.0]]
    assert evaluate_expression(
        spark, quantile(F.col("x"), 0.25), arrays, "array<double>"
    ) == [None, 7, 1, 1]


def test_object_names(spark):
    expected = {
        "Housing Starts": "housing_starts.csv",
        "a/b/C d": "b/c_d.csv",
        "/x": "x.csv",
        "x.csv": "x.csv.csv",
        "x/": ".csv",
        " a\tb ": "_a\tb_.csv",
        "İ ΟΔΟΣ 1": "i\u0307_οδος_1.csv",
    }
    assert evaluate_expression(spark, object_name("x"), expected) == list(
        expected.values()
    )


def test_unsafe_keys(spark):
    unsafe = [
        "",
        "/a",
        "a/",
        "a//b",
        "a/./b",
        "../a",
        "a/..",
        "a\0b",
        "a/" + "é" * 128,
        "x" * 256 + "/a",
    ]
    safe = [
        "a",
        "a/.../b",
        "a/..b",
        "a/.\n",
        "a/ /b",
        "a/" + "é" * 127 + "x",
        "/".join(["x" * 255] * 3),
    ]
    assert evaluate_expression(spark, is_unsafe_key("x"), unsafe + safe) == [
        True
    ] * len(unsafe) + [False] * len(safe)


def test_object_path_is_safe_and_round_trips(spark):
    names = [
        "a",
        "",
        ".",
        "..",
        "a/../b",
        "/",
        "a\0",
        "é" * 300,
        "~escaped~",
        "~escaped~~x",
        "50% +#[a]/_b",
    ]
    objects = spark.createDataFrame(
        list(product(names, names)), "bucket string, object_key string"
    )
    paths = objects.withColumn("path", object_path())
    for row in paths.withColumns(
        {"unsafe": is_unsafe_key("path"), "segments": path_segments("path")}
    ).collect():
        assert not row.unsafe
        assert row.segments == [row.bucket, *row.object_key.split("/")]
    assert evaluate_expression(
        spark, object_path(F.lit("b"), "x"), ["50% +#[a]/_b"]
    ) == ["b/50% +#[a]/_b"]


def test_url_host(spark):
    expected = {
        "HTTP://A.example:80/x": "a.example",
        "x://h?u=y://z": "h",
        "://": "unknown",
        "ask": "unknown",
        None: "unknown",
    }
    assert evaluate_expression(spark, url_host("x"), expected) == list(
        expected.values()
    )


def test_is_observation_requires_valid_date(spark):
    def is_valid_date(year, month, day):
        return (
            year > 0
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        )

    dates = {
        *product([0, 1, 1900, 2000, 2023, 2024], range(14), range(33)),
        *product(range(10_000), [2], [29]),
    }
    expected = {
        f"{year:04}-{month:02}-{day:02},1": is_valid_date(year, month, day)
        for year, month, day in dates
    }
    assert evaluate_expression(spark, is_observation(F.col("x")), expected) == list(
        expected.values()
    )
