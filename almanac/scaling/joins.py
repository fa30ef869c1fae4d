"""Join helpers that choose a join strategy from the measured size of the input.

Spark's size estimates are unreliable in two cases that are common here. A table of file contents compresses so well
that it can be underestimated and broadcast. And a small table derived from a large one is overestimated, so the files
it is joined to are shuffled before runtime statistics are available.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES_SETTING = "spark.almanac.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Maximum number of 64-bit words in a key bitmap. With ten million keys, it filters out 93% of non-matching keys.
BITMAP_WORDS = 2**21
_MAX_PUSHDOWN_VALUES = 100
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def join_files(
    files: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner-join rows holding file contents to a narrow lookup table, shuffling as little data as possible.

    ``lookup`` is read more than once, so it should be materialized. If it is small enough it is broadcast, and no files
    are shuffled. Otherwise a bitmap of its keys filters out most non-matching files before a sort-merge join, in which
    adaptive query execution splits skewed keys. ``transform`` adds columns to the remaining files before any shuffle,
    so a caller that selects only those columns avoids shuffling file contents with either strategy.
    """
    if _fits_broadcast(lookup):
        return transform(files.join(F.broadcast(lookup), list(keys)))
    return transform(prefilter_by_bitmap(files, lookup, keys)).join(
        lookup.hint("merge"), list(keys)
    )


def prefilter_by_bitmap(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys occur in ``lookup``, plus some false positives, without shuffling ``df``.

    The broadcast bitmap has at most ``BITMAP_WORDS`` rows of two numbers, regardless of the size of ``lookup``.
    """
    dtypes = dict(df.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'cast(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    word_index = F.expr(f"shiftright({key_hash}, 6) & {BITMAP_WORDS - 1}")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def prefilter_by_values(df: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to the ``column`` values in the materialized ``lookup``, or return it as is if there are too many.

    The filter is pushed down to the scan, so a job on one dataset skips the files and row groups of all others, which a
    join would still decode.
    """
    values = [
        value
        for (value,) in lookup.select(column).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        df
        if len(values) > _MAX_PUSHDOWN_VALUES
        else df.filter(F.col(column).isin(values))
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough, and a sort-merge hint otherwise."""
    return F.broadcast(df) if _fits_broadcast(df) else df.hint("merge")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate with one row per key to be joined back to a table that may be skewed.

    Spark splits a skewed key only if both sides of the join come directly from a shuffle. An aggregate is already
    partitioned by its key and would not be shuffled again, so a rebalance hint forces a shuffle.
    """
    return aggregated.hint("rebalance")


def _fits_broadcast(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_exprs = [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(cast(`{name}` AS string)), 0)")
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= max_bytes
    )
