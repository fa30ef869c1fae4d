"""Language model vocabulary: a table with the exact count and id of every token, with no limit on vocabulary size.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text. The most frequent
(*listed*) tokens are shipped to tasks as an in-memory lookup table. All other ids are resolved with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.llm.arrays import (
    binary_array,
    slice_by_size,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    split_words,
    iter_text_slices,
)
from almanac.llm.class_tree import UNKNOWN_ID, ClassTree
from almanac.llm.corpus import materialize
from almanac.scaling.ordering import WindowGroups, row_position

# Words never contain whitespace, so the end token can't collide with one.
END = "\n"
# Slightly larger than Spark's batches, so a batch doesn't leave a tiny remainder slice that needs its own lookup.
_SLICE_BYTES = 10 * 2**20
_MAX_LISTED_BYTES = 64
_LEVELS_PER_DOUBLING = 8
# The tree has equal numbers of singleton classes (one frequent token each) and shape classes (grouped by prefix hash).
_NUM_SHAPES = 128
# Rare tokens are skewed into a few histogram cells, so each cell is split into hash buckets for id assignment.
_NUM_BUCKETS = 16
_BUCKET_KEYS = ["shape", "level", "lot"]
_PARTIAL_ENCODING_SCHEMA = (
    "ids binary, n_tokens long, n_known long, log_counts double, unlisted array<string>"
)


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize non-null texts and return the distinct tokens, each token's index into them, and per-text offsets.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            [
                data.decode(errors="replace")
                for data in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    words, indices, offsets = split_words(pc.ascii_lower(texts))
    distinct_tokens = pa.concat_arrays([words, pa.array([END], words.type)]).cast(
        pa.string()
    )
    return (
        distinct_tokens,
        np.insert(indices, offsets[1:], len(words)),
        offsets + np.arange(len(offsets)),
    )


def _hash_token_shapes(tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(tokens)
    padded = np.append(data, np.zeros(2, np.uint8))
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    prefixes = (padded[starts] * (sizes > 0)).astype(np.uint64) << np.uint64(
        8
    ) | padded[starts + 1] * (sizes > 1)
    return (mix64(prefixes) % np.uint64(_NUM_SHAPES)).astype(np.int32)


def count_vocabulary(texts: DataFrame) -> DataFrame:
    """Return ``(token, shape, n)`` for a non-null ``text`` column, pre-aggregating counts before the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                tokens, indices, _ = tokenize(text_slice)
                yield pa.record_batch(
                    {
                        "token": tokens,
                        "shape": _hash_token_shapes(tokens),
                        "n": np.bincount(indices),
                    }
                )

    partial_counts = texts.mapInArrow(
        count_partition, "token string, shape int, n long"
    )
    return partial_counts.groupBy("token", "shape").agg(F.sum("n").alias("n"))


def unpack_ids(encoded: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the binary ``ids`` column from ``Vocabulary.encode`` into a flat id array and per-text offsets."""
    data, offsets = flatten_bytes(encoded)
    return data.view(id_type), offsets // id_type.itemsize


@dataclass(frozen=True)
class Vocabulary:
    """The full vocabulary of a corpus. Token ids are the leaves of ``tree``."""

    table: DataFrame
    """Materialized ``(token, id, n)`` table."""
    listed: pa.Table
    tree: ClassTree
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, texts: DataFrame, max_listed: int) -> Vocabulary:
        """Count the tokens in a non-null ``text`` column and assign their ids.

        The driver collects only up to ``max_listed`` short tokens and a histogram over shapes and log-frequency
        levels.
        """
        level = F.floor(F.log2("n") * _LEVELS_PER_DOUBLING)
        bucket = F.pmod(F.xxhash64("token"), _NUM_BUCKETS)
        counts = materialize(
            count_vocabulary(texts).withColumns({"level": level, "lot": bucket})
        )
        histogram = (
            counts.groupBy(*_BUCKET_KEYS).agg(F.count("*"), F.sum("n")).toArrow()
        )
        histogram = histogram.sort_by([(name, "ascending") for name in _BUCKET_KEYS])
        shapes, levels, _, sizes, totals = (
            np.asarray(column, np.int64) for column in histogram.columns
        )

        bucket_offsets = histogram.select(_BUCKET_KEYS).append_column(
            "earlier", [lengths_to_offsets(sizes)[:-1]]
        )
        numbered = WindowGroups.of(counts, *_BUCKET_KEYS).in_order(
            counts, ["token"], number=row_position()
        )
        numbered = numbered.join(
            F.broadcast(texts.sparkSession.createDataFrame(bucket_offsets)),
            _BUCKET_KEYS,
        )
        table = materialize(
            numbered.selectExpr("token", "earlier + number AS id", "n", "level")
        )

        min_level = int((np.bincount(levels, sizes)[::-1].cumsum() > max_listed).sum())
        listed = table.filter(
            (F.col("level") >= min_level)
            & (F.octet_length("token") <= _MAX_LISTED_BYTES)
        )
        cells = np.flatnonzero(run_start_mask(shapes, levels))
        tree = ClassTree.of(
            shapes[cells],
            *np.add.reduceat([sizes, totals + sizes], cells, axis=1),
            _NUM_SHAPES,
        )
        return cls(
            table.drop("level"),
            listed.drop("level").toArrow(),
            tree,
            int(totals.sum()),
            int(sizes.sum()),
        )

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_distinct)

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace a non-null ``text`` column with token ``ids``, ``n_tokens``, ``n_known`` and ``log_counts``.

        ``log_counts`` is the sum of ``log10(count + 1)`` over the text's tokens.
        """
        listed = self.listed
        id_type = self.id_type
        passthrough = texts.drop("text").schema

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_size(
                    np.asarray(pc.binary_length(batch["text"])), _SLICE_BYTES
                ):
                    other_columns = {
                        name: batch[name][row_slice] for name in passthrough.names
                    }
                    yield pa.record_batch(
                        other_columns
                        | _encode_listed(batch["text"][row_slice], listed, id_type)
                    )

        df = texts.mapInArrow(
            encode_partition,
            StructType([*passthrough, *StructType.fromDDL(_PARTIAL_ENCODING_SCHEMA)]),
        )
        return (
            self._with_unlisted(df)
            if len(listed) < self.n_distinct
            else df.drop("unlisted")
        )

    def _with_unlisted(self, partial_df: DataFrame) -> DataFrame:
        """Resolve unlisted tokens by joining to the full vocabulary table, without rereading or shuffling any text."""
        id_type = self.id_type

        @F.arrow_udf("binary")
        def fill_unlisted_ids(encoded: pa.Array, matches: pa.Array) -> pa.Array:
            ids, offsets = unpack_ids(encoded, id_type)
            ids, unknown_positions = ids.copy(), np.flatnonzero(ids == UNKNOWN_ID)
            match_indices, matched_ids = map(np.asarray, matches.flatten().flatten())
            starts = np.repeat(
                unknown_positions.searchsorted(offsets[:-1]),
                pc.list_value_length(matches).fill_null(0),
            )
            ids[unknown_positions[starts + match_indices]] = matched_ids
            return _pack_ids(ids, offsets)

        # Materialize so that row ids are stable regardless of which task reads them.
        partial_df = materialize(
            partial_df.withColumn("row", F.monotonically_increasing_id())
        )
        matches = (
            partial_df.select("row", F.posexplode("unlisted").alias("number", "token"))
            .join(self.table.hint("merge"), "token")
            # A row's tokens are spread across partitions, so map-side aggregation wouldn't shrink this shuffle.
            .select("row", "number", "id", "n")
            .repartition("row")
            .groupBy("row")
            .agg(
                F.expr("collect_list(struct(number, id)) AS found"),
                F.expr("count(*) AS n_found"),
                F.expr("sum(log10(n + 1)) AS found_logs"),
            )
        )
        updated_columns = {
            "ids": fill_unlisted_ids("ids", "found"),
            "n_known": F.expr("n_known + coalesce(n_found, 0)"),
            "log_counts": F.expr("log_counts + coalesce(found_logs, 0)"),
        }
        joined = partial_df.drop("unlisted").join(matches.hint("merge"), "row", "left")
        return joined.withColumns(updated_columns).drop(*matches.columns)


def _encode_listed(
    texts: pa.Array, listed: pa.Table, id_type: np.dtype
) -> dict[str, np.ndarray | pa.Array]:
    """Encode texts using only the listed tokens, and return each text's unlisted tokens in order of occurrence."""
    distinct_tokens, indices, offsets = tokenize(texts)
    listed_indices = pc.index_in(distinct_tokens, listed["token"])
    ids = np.asarray(
        listed["id"].take(listed_indices).fill_null(UNKNOWN_ID), id_type
    ).take(indices)
    log_counts = np.log10(
        np.asarray(listed["n"].take(listed_indices).fill_null(0)) + 1
    ).take(indices)
    unknown_positions = np.flatnonzero(ids == UNKNOWN_ID)
    unknown_offsets = unknown_positions.searchsorted(offsets)
    return {
        "ids": _pack_ids(ids, offsets),
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - unknown_offsets),
        "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
        "unlisted": list_array(
            distinct_tokens.take(indices[unknown_positions]), unknown_offsets
        ),
    }


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids.view(np.uint8), ids.itemsize * offsets).cast(pa.binary())
