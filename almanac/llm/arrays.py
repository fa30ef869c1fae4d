"""NumPy and Arrow helpers for ragged arrays stored as flat values plus offsets. Used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from flat bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Null lists are treated as empty."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(lengths)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield the texts in chunks limited by ``max_bytes``, so that memory use doesn't depend on Spark's batch size."""
    return (
        texts[chunk]
        for chunk in slice_by_size(np.asarray(pc.binary_length(texts)), max_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``min_rows`` rows, never splitting a key across tables."""
    buffered: list[pa.RecordBatch] = []
    n_buffered, last_key = 0, None
    for batch in filter(len, batches):
        keys = np.asarray(batch[key])
        is_group_start = run_start_mask(keys)
        is_group_start[0] = keys[0] != last_key
        boundaries = np.flatnonzero(is_group_start)
        start = 0
        last_key = keys[-1]
        while (
            index := np.searchsorted(boundaries, start + min_rows - n_buffered)
        ) < len(boundaries):
            yield pa.Table.from_batches([*buffered, batch[start : boundaries[index]]])
            buffered = []
            n_buffered = 0
            start = int(boundaries[index])
        buffered.append(batch[start:])
        n_buffered += len(batch) - start
    if buffered:
        yield pa.Table.from_batches(buffered)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the distinct words, each word's dictionary index, and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = np.asarray(pc.binary_length(words)) > 0
    encoded = words.filter(is_word).dictionary_encode()
    return (
        encoded.dictionary,
        np.asarray(encoded.indices),
        lengths_to_offsets(is_word)[np.asarray(word_lists.offsets)],
    )


def encode_unique_words(
    data: np.ndarray,
    offsets: np.ndarray,
    split_mask: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts before each byte marked in ``split_mask`` and tokenize them. Return token ids and per-text offsets.

    No token may span a split point. ``encode`` receives only the distinct words, which in natural text are a small
    fraction of the total.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = binary_array(data, boundaries).dictionary_encode()
    ids, word_offsets = flatten_lists(encode(words.dictionary).take(words.indices))
    return ids, word_offsets[np.searchsorted(boundaries, offsets)]
