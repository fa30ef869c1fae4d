"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

Spark computes a histogram of piece lengths, ``packing_plan`` turns it into patterns with repeat counts, and each piece
is assigned a slot in those patterns based on its rank among the pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_text_slices,
)
from almanac.llm.byte_bpe import JsonTokenizer
from almanac.llm.corpus import (
    column_refs,
    read_documents,
    resolve_tokenizer_path,
    sanitize_utf8,
)
from almanac.llm.packing_plan import Pattern, plan_sequences
from almanac.scaling.ordering import WindowGroups, row_position
from almanac.session import checkpoint

_SLICE_BYTES = 6 * 2**20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def cut_into_pieces(
    docs: DataFrame, tokenizer: Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and return ``(doc_id, piece, start, length, ids)``.

    A document longer than ``capacity`` is split into full-length pieces; only the first may be shorter. ``ids`` holds
    little-endian uint32 token ids. Null or empty text produces only ``end_id``. Rows are encoded independently, so
    ``doc_id`` may be null or duplicated. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    encoder = JsonTokenizer(tokenizer)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids.astype("<u4", copy=False), offsets[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids,
                    np.diff(offsets) + 1,
                    capacity,
                )
                row_offset += len(texts)

    return docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8().alias("text")
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = (n_tokens + capacity - 1) // capacity
    doc_indices = lengths_to_parent_indices(n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = (
        n_tokens[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": binary_array(
                ids.view(np.uint8), ids.itemsize * lengths_to_offsets(ends - starts)
            ).cast(pa.binary()),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``(doc_id, piece, length)`` rows. Sequences are contiguous from 0.

    Every row is assigned exactly once, including null ids and duplicate rows. Raises ``ValueError`` if a length is null
    or not between 1 and ``capacity``. Empty input returns an empty DataFrame, and other columns pass through.
    """
    row_struct = F.struct(*column_refs(pieces)).alias("row")
    row_id = F.monotonically_increasing_id().alias("copy")
    rows = checkpoint(pieces.select("length", "doc_id", "piece", row_id, row_struct))
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in rows.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}.")
        histogram[length] = count

    # Full-length pieces and duplicates make some lengths hot keys in any corpus, so always use skew-aware ranking.
    ranked = WindowGroups(("length",), has_hot_group=True).in_order(
        rows, ["doc_id", "piece", "copy"], rank=row_position()
    )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram))
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div copies")
    offset = F.expr("first_offset + (rank - first_rank) % copies * length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(F.broadcast(slots), join_condition)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def _build_slot_table(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Return the rank range assigned to each length in each pattern. The row count is bounded by the capacity."""
    slots, next_rank, first_sequence = [], {}, 0
    for pattern, count in plan:
        offset = 0
        for length, copies in pattern:
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + count * copies
            slots.append(
                (length, first_rank, next_rank[length], copies, first_sequence, offset)
            )
            offset += length * copies
        first_sequence += count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one ``(sequence_id, doc_ids, lengths, ids)`` row per training example. The capacity bounds group size."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def packing_manifest(
    docs: DataFrame, tokenizer: Path, capacity: int = 2048
) -> DataFrame:
    """Return the sequence and offset of every document piece, with an ``ids_crc32`` checksum in place of ``ids``."""
    pieces = cut_into_pieces(docs, tokenizer, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packing_manifest_job(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 2048,
) -> DataFrame:
    """Pack all documents into training sequences and return the sequence and offset of each piece."""
    return packing_manifest(
        read_documents(spark, data_dir), resolve_tokenizer_path(tokenizer), capacity
    )


def training_sequences_job(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 2048,
) -> DataFrame:
    """Pack all documents into training sequences and return the token ids of each sequence."""
    pieces = cut_into_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path(tokenizer), capacity
    )
    return assemble_sequences(pack_pieces(pieces, capacity))
