"""Vectorized SentencePiece BPE encoding and decoding that matches the output of the SentencePiece library.

The distinct words of a batch are stored in one flat symbol array. Each round finds every word's lowest-ranked pair
(leftmost on ties), merges it in all words at once and compacts the array. Words with no mergeable pair left are
removed from the array. No shuffle is required.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.arrays import (
    encode_unique_words,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from almanac.llm.corpus import (
    read_documents,
    resolve_tokenizer_path,
    unique_column_name,
    sanitize_utf8,
)
from almanac.llm.piece_model import SPACE_MARK, PieceModel, pair_keys

_SLICE_BYTES = 2 * 2**20
_NO_MERGE = np.iinfo(np.int32).max
_SPACE = ord(" ")
# Each round applies one merge per word, so round-based merging is quadratic in word length.
_LONG_WORD_THRESHOLD = 256
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_begin: bool = False, add_end: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text.

    Rows are encoded independently, so document ids may be null or duplicated. Null or empty text produces only the
    BOS and EOS ids, if requested. Empty input returns an empty DataFrame, and other columns pass through.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(_iter_encoded_slices(texts, model, add_begin, add_end))
        )

    return docs.withColumn("ids", encode(_normalize_text(model)))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of ``ids``. A null list is treated as empty; null or out-of-range ids are skipped."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, model)

    return df.withColumn(
        "decoded",
        decode(F.filter("ids", lambda id_: id_.between(0, model.n_pieces - 1))),
    )


def round_trip_pieces(
    docs: DataFrame, model: PieceModel, add_begin: bool = False, add_end: bool = False
) -> DataFrame:
    """Apply the equivalent of ``encode_pieces`` followed by ``decode_pieces`` in a single Python UDF."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(
                    [ids, _decode(ids, model)], ["ids", "decoded"]
                )
                for ids in _iter_encoded_slices(texts, model, add_begin, add_end)
            ]
        )

    struct_col = unique_column_name(docs, "both")
    output_cols = {name: F.col(struct_col)[name] for name in ("ids", "decoded")}
    return (
        docs.withColumn(struct_col, round_trip(_normalize_text(model)))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def _normalize_text(model: PieceModel) -> Column:
    text = F.replace(sanitize_utf8(), F.lit(SPACE_MARK), F.lit(" "))
    prefix = F.when(
        F.octet_length("text") > 0, " " if model.adds_prefix else ""
    ).otherwise("")
    return F.concat(prefix, text)


def _iter_encoded_slices(
    texts: pa.Array, model: PieceModel, add_begin: bool, add_end: bool
) -> Iterator[pa.ListArray]:
    char_to_symbol = np.arange(
        model.n_pieces, model.n_pieces + sys.maxunicode + 1, dtype=np.int32
    )
    char_to_symbol[list(model.character_ids)] = list(model.character_ids.values())
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        data, offsets = flatten_bytes(text_slice)
        is_word_start = data == _SPACE
        is_word_start[1:] &= data[:-1] != _SPACE
        ids, offsets = encode_unique_words(
            data,
            offsets,
            is_word_start,
            lambda words: _encode_words(words, model, char_to_symbol),
        )
        if add_begin:
            ids = np.insert(ids, offsets[:-1], model.begin_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], model.end_id)
            offsets = offsets + np.arange(len(offsets))
        yield list_array(ids, offsets)


def _encode_words(
    words: pa.Array, model: PieceModel, char_to_symbol: np.ndarray
) -> pa.ListArray:
    data, byte_offsets = flatten_bytes(words)
    is_char_start = (data & 0xC0) != 0x80
    symbols = char_to_symbol[
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    ]
    lengths = _split_long_words(
        symbols, lengths_to_offsets(is_char_start)[byte_offsets], model
    )

    is_long = lengths > _LONG_WORD_THRESHOLD
    in_short_word = np.repeat(~is_long, lengths)
    symbols[in_short_word] = _merge_in_rounds(
        symbols[in_short_word], lengths[~is_long], model
    )
    for start, length in zip(
        lengths_to_offsets(lengths)[:-1][is_long], lengths[is_long]
    ):
        symbols[start : start + length] = _merge_with_heap(
            symbols[start : start + length].tolist(), model
        )

    # Emit each piece at its first byte. Out-of-vocabulary characters use byte fallback and emit one id per byte.
    symbol_per_byte = symbols[np.cumsum(is_char_start) - 1]
    is_fallback = symbol_per_byte >= model.n_pieces
    is_emitted = is_fallback | (is_char_start & (symbol_per_byte >= 0))
    ids = np.where(is_fallback, model.byte_ids[data], symbol_per_byte)[is_emitted]
    return list_array(ids, lengths_to_offsets(is_emitted)[byte_offsets])


def _split_long_words(
    symbols: np.ndarray, offsets: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Return word lengths after splitting long words between characters that are never adjacent in a piece."""
    lengths = np.diff(offsets)
    long_word_positions = np.flatnonzero(
        np.repeat(lengths > _LONG_WORD_THRESHOLD, lengths)
    )
    if len(long_word_positions) == 0:
        return lengths
    is_joinable = np.isin(
        pair_keys(symbols[long_word_positions - 1], symbols[long_word_positions]),
        model.joinable_keys,
    )
    return np.diff(np.union1d(offsets, long_word_positions[~is_joinable]))


def _lookup_merges(
    left: np.ndarray, right: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merge rank and merged piece id of each pair. Pairs that can't merge have rank ``_NO_MERGE``."""
    keys = pair_keys(left, right)
    idx = np.searchsorted(model.merge_keys, keys)
    return (
        np.where(model.merge_keys[idx] == keys, model.merge_ranks[idx], _NO_MERGE),
        model.merge_ids[idx],
    )


def _merge_in_rounds(
    symbols: np.ndarray, lengths: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Apply BPE merges to each word. Final symbols are stored at their first character; other positions hold -1."""
    result = np.full(len(symbols), -1, np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    ranks, merge_ids = _lookup_merges(symbols, np.roll(symbols, -1), model)
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = _NO_MERGE
        # With the position in the low bits, a word's minimum key is its leftmost lowest-ranked pair.
        min_keys = np.minimum.reduceat(
            pair_keys(ranks, np.arange(len(ranks))), offsets[:-1]
        )
        has_merge = (min_keys >> 32) != _NO_MERGE
        keep_mask = np.repeat(has_merge, lengths)
        finished = np.flatnonzero(~keep_mask)
        result[positions[finished]] = symbols[finished]

        merge_pos = min_keys[has_merge] & 0xFFFFFFFF
        symbols[merge_pos] = merged = merge_ids[merge_pos]
        # Pairs that cross a word boundary are looked up too, then masked out at the start of the next round.
        ranks[merge_pos - 1], merge_ids[merge_pos - 1] = _lookup_merges(
            symbols[merge_pos - 1], merged, model
        )
        ranks[merge_pos], merge_ids[merge_pos] = _lookup_merges(
            merged, symbols.take(merge_pos + 2, mode="wrap"), model
        )
        keep_mask[merge_pos + 1] = False
        active = np.flatnonzero(keep_mask)
        symbols = symbols[active]
        ranks = ranks[active]
        merge_ids = merge_ids[active]
        positions = positions[active]
        lengths = lengths[has_merge] - 1
    return result


def _merge_with_heap(symbols: list[int], model: PieceModel) -> list[int]:
    """Heap-based equivalent of ``_merge_in_rounds`` for one long word that can't be split, such as a run of spaces."""
    n_symbols = len(symbols)
    prev_pos = list(range(-1, n_symbols))
    next_pos = list(range(1, n_symbols + 1))
    heap: list[tuple[int, int, int, int, int]] = []

    def push_candidate(left: int) -> None:
        if left >= 0 and next_pos[left] < n_symbols:
            pair = symbols[left], symbols[next_pos[left]]
            key = pair[0] << 32 | pair[1]
            idx = model.merge_keys.searchsorted(key)
            if model.merge_keys[idx] == key:
                heapq.heappush(
                    heap,
                    (
                        int(model.merge_ranks[idx]),
                        left,
                        *pair,
                        int(model.merge_ids[idx]),
                    ),
                )

    for pos in range(n_symbols):
        push_candidate(pos)
    while heap:
        _, left, left_symbol, right_symbol, merged = heapq.heappop(heap)
        right = next_pos[left]
        if symbols[left] == left_symbol and symbols[right] == right_symbol:
            symbols[left], symbols[right] = merged, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_candidate(prev_pos[left])
            push_candidate(left)
    return symbols


def _decode(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    data, byte_offsets = flatten_bytes(
        pa.array(model.surfaces, pa.large_binary()).take(ids)
    )
    is_control = model.is_control[ids]
    texts = []
    for row_start, row_end in pairwise(offsets):
        # Control pieces decode to nothing, but the bytes on either side must not combine into one character.
        boundaries = byte_offsets[
            [
                row_start,
                *(row_start + np.flatnonzero(is_control[row_start:row_end])),
                row_end,
            ]
        ]
        text = "".join(
            _decode_utf8(data[start:end].tobytes())
            for start, end in pairwise(boundaries)
        )
        if (
            model.adds_prefix
            and text
            and model.is_normal[ids[row_start + is_control[row_start:row_end].argmin()]]
        ):
            text = text.removeprefix(" ")
        texts.append(text)
    return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_SURROGATE_REPLACEMENTS)


def piece_round_trip_job(
    spark: SparkSession, data_dir: str, tokenizer: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Encode each document with an EOS id, decode it, and return the token count and checksums of the ids and text."""
    round_tripped = round_trip_pieces(
        read_documents(spark, data_dir),
        PieceModel.load(resolve_tokenizer_path(tokenizer)),
        add_end=True,
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
