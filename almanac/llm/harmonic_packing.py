"""Harmonic bin packing of tokenized documents into training sequences, without shuffling most of the data.

Based on Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (1985). A piece with a length in
``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and any ``k`` such pieces form a sequence. Each task
can therefore pack its own partition independently. Only its leftovers, less than one sequence per class, are pooled
with those of other tasks and packed the same way.

Pieces at the low end of a size class waste up to half of a sequence's capacity, so documents are split into lengths
near the upper bound of their class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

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
    materialize,
    resolve_tokenizer_path,
    sanitize_utf8,
)

_SLICE_BYTES = 6 * 2**20
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_PLACEMENT_SCHEMA = "pool long, sequence_id long, offset long"
# Fan-in: the number of tasks whose leftovers are pooled, per size class, in the next pass.
_POOLED_TASKS = 256
# A sequence id is bit-packed from the pass number, the partition id and a per-task counter.
_TASK_BITS, _NUMBER_BITS = 26, 33


def cut_harmonic_pieces(
    docs: DataFrame,
    tokenizer: Path,
    capacity: int = 2048,
    end_id: int = 1,
    max_padding: int = 64,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into ``(doc_id, start, length, ids, doc_tokens)`` rows.

    Each split greedily takes the longest length for which a sequence of such pieces needs at most ``max_padding``
    padding tokens. If ``max_padding`` equals ``capacity``, only documents longer than the capacity are split. ``ids``
    holds little-endian uint32 token ids.

    Null or empty text yields only ``end_id``. Rows are tokenized independently, so ``doc_id`` may be null or
    duplicated. Empty input yields empty output, and other columns are ignored.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "The capacity must be positive, and the padding can't be negative."
        )
    encoder = JsonTokenizer(tokenizer)
    cut_table = build_cut_table(capacity, max_padding)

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
                    cut_table,
                )
                row_offset += len(texts)

    return docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8().alias("text")
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def build_cut_table(capacity: int, max_padding: int) -> np.ndarray:
    """Build a lookup table where row ``n`` holds the zero-padded piece lengths for ``n < capacity`` tokens."""
    remaining = np.arange(capacity)
    max_piece_lengths = np.maximum.accumulate(
        remaining * (capacity % np.maximum(remaining, 1) <= max_padding)
    )
    columns = [max_piece_lengths]
    while (remaining := remaining - columns[-1]).any():
        columns.append(max_piece_lengths[remaining])
    return np.column_stack(columns)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, cut_table: np.ndarray
) -> pa.RecordBatch:
    n_full, remainders = np.divmod(n_tokens, len(cut_table))
    tail_lengths = cut_table[remainders]
    n_short = np.count_nonzero(tail_lengths, axis=1)
    doc_indices = lengths_to_parent_indices(n_full + n_short)
    lengths = np.full(len(doc_indices), len(cut_table))
    lengths[
        concat_ranges(lengths_to_offsets(n_full + n_short)[:-1] + n_full, n_short)
    ] = tail_lengths[tail_lengths > 0]
    bounds = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": bounds[:-1] - lengths_to_offsets(n_tokens)[doc_indices],
            "length": lengths,
            "ids": binary_array(ids.view(np.uint8), ids.itemsize * bounds).cast(
                pa.binary()
            ),
            "doc_tokens": n_tokens[doc_indices],
        }
    )


def pack_harmonically(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``. Pieces in a sequence are contiguous from offset 0.

    Every sequence of size class ``k`` holds exactly ``k`` pieces, except the last one of each class. These partial
    sequences are merged where they fit. Which pieces share a sequence depends on the input partitioning.

    Every row, including duplicates, is assigned exactly once. Raises ``ValueError`` if a length is null or not between
    1 and ``capacity``. Empty input yields empty output, and other columns pass through.
    """
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    input_df = pieces.select(
        valid_length.alias("length"), F.struct(*column_refs(pieces)).alias("row")
    )
    schema = StructType([*input_df.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    packed_dfs = []
    pending = input_df.withColumn("pool", F.spark_partition_id().cast("long"))
    for pass_number in count():
        pass_output = materialize(
            pending.mapInArrow(partial(_fill_sequences, capacity, pass_number), schema)
        )
        packed_dfs.append(pass_output.filter(F.isnotnull("sequence_id")))
        pending = pass_output.filter(F.isnull("sequence_id")).drop(
            "sequence_id", "offset"
        )
        max_pool, n_invalid = pending.agg(
            F.max("pool"), F.count_if(F.isnull("length"))
        ).first()
        if n_invalid:
            raise ValueError(
                f"{n_invalid} pieces have no length between 1 and {capacity}."
            )
        if not max_pool:
            break
        pending = pending.withColumn("pool", F.expr(f"pool div {_POOLED_TASKS}"))
        pending = pending.repartition("pool", F.expr(f"{capacity} div length"))

    # One partition is enough: less than one sequence per class remains, across at most 2 * sqrt(capacity) classes.
    packed_dfs.append(
        pending.repartition(1).mapInArrow(
            partial(_merge_partial_sequences, capacity, pass_number + 1), schema
        )
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return reduce(DataFrame.union, packed_dfs).select(row.alias("row")).select("row.*")


def _first_sequence_id(pass_number: int) -> int:
    return (pass_number << _TASK_BITS | TaskContext.get().partitionId()) << _NUMBER_BITS


def _with_placements(
    pieces: pa.Table, sequence_ids: np.ndarray, offsets: np.ndarray
) -> list[pa.RecordBatch]:
    return (
        pieces.append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
        .to_batches()
    )


def _fill_sequences(
    capacity: int, pass_number: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a sequence whenever size class ``k`` has ``k`` pieces. Leftovers get a null sequence id and offset."""
    next_id = _first_sequence_id(pass_number)
    pending = []
    for batch in batches:
        pieces = pa.Table.from_batches([*pending, batch])
        lengths = np.asarray(pieces["length"].fill_null(capacity + 1))
        order = np.argsort(capacity // lengths, kind="stable")
        size_classes, class_starts, n_pieces = np.unique(
            capacity // lengths[order], return_index=True, return_counts=True
        )
        n_sequences = np.where(
            size_classes > 0, n_pieces // np.maximum(size_classes, 1), 0
        )
        packed_indices = order[concat_ranges(class_starts, n_sequences * size_classes)]
        pieces_per_sequence = np.repeat(size_classes, n_sequences)
        sequence_indices = lengths_to_parent_indices(pieces_per_sequence)
        token_offsets = lengths_to_offsets(lengths[packed_indices])
        offsets = (
            token_offsets[:-1]
            - token_offsets[lengths_to_offsets(pieces_per_sequence)[sequence_indices]]
        )
        yield from _with_placements(
            pieces.take(packed_indices), next_id + sequence_indices, offsets
        )
        next_id += len(pieces_per_sequence)
        pending = pieces.take(
            np.delete(np.arange(len(pieces)), packed_indices)
        ).to_batches()
    for batch in pending:
        nulls = pa.nulls(len(batch), pa.int64())
        yield batch.append_column("sequence_id", nulls).append_column("offset", nulls)


def _merge_partial_sequences(
    capacity: int, pass_number: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the partial sequences of all size classes using first-fit decreasing bin packing."""
    if not (batches := list(batches)):
        return
    pieces = pa.Table.from_batches(batches)
    lengths = np.asarray(pieces["length"])
    indices_by_class = [
        np.flatnonzero(capacity // lengths == size_class)
        for size_class in np.unique(capacity // lengths)
    ]
    used_tokens = np.zeros(len(indices_by_class), np.int64)
    for indices in sorted(
        indices_by_class, key=lambda indices: -lengths[indices].sum()
    ):
        offsets = lengths_to_offsets(lengths[indices])
        sequence_index = np.argmax(used_tokens + offsets[-1] <= capacity)
        sequence_ids = np.full(
            len(indices), _first_sequence_id(pass_number) + sequence_index
        )
        yield from _with_placements(
            pieces.take(indices),
            sequence_ids,
            used_tokens[sequence_index] + offsets[:-1],
        )
        used_tokens[sequence_index] += offsets[-1]


def padded_length(n_tokens: Column, capacity: int = 2048) -> Column:
    """Return the padded sequence length: ``n_tokens`` if it is a power of two, otherwise ``capacity``."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_padded_sequences(
    packed: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one training example per row as ``(sequence_id, doc_ids, lengths, n_padding, ids)``.

    Row size is bounded by ``capacity``.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(4, "little").hex()), F.col("n_padding").cast("int")
        )
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            pieces.alias("pieces"),
            (padded_length(F.sum("length"), capacity) - F.sum("length")).alias(
                "n_padding"
            ),
        )
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            "n_padding",
            F.concat(ids, padding).alias("ids"),
        )
    )


def harmonic_manifest_job(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 2048,
    max_padding: int = 64,
) -> DataFrame:
    """Split and pack all documents by harmonic size class, and return each piece's sequence id and offset."""
    pieces = cut_harmonic_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(tokenizer),
        capacity,
        max_padding=max_padding,
    )
    piece_metadata = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_harmonically(piece_metadata, capacity)


def harmonic_sequences_job(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 2048,
    max_padding: int = 64,
) -> DataFrame:
    """Split and pack all documents by harmonic size class, and return the token ids of each padded sequence."""
    pieces = cut_harmonic_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(tokenizer),
        capacity,
        max_padding=max_padding,
    )
    return assemble_padded_sequences(pack_harmonically(pieces, capacity), capacity)
