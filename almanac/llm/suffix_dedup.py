"""Exact substring deduplication: find every passage that occurs earlier in a corpus, using bucketed suffix arrays.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the short substring with the
smallest hash. Equal windows have equal anchors, so the corpus's suffix array can be partitioned into one bucket per
anchor. Consecutive windows usually share an anchor and are shuffled to its bucket together as one *segment*.

1. Partition documents into blocks of a few MiB, co-locating likely duplicates. This is the only shuffle of full texts.
2. Exchange anchor hashes between blocks. A bucket with a single segment has no repeats and is never built.
   With many blocks, the exchange takes multiple hops to bound each task's fan-in.
3. Sort each block's share of the remaining buckets locally, and shuffle only the segments that are still unresolved.
4. Sort the buckets. Oversized buckets are salted, and each split's first occurrences are then compared per window.
5. Shuffle the runs of repeated windows back to their source blocks.

Hashes are used only for partitioning. Equality is always determined by sorting the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructField, StructType

from almanac.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)
from almanac.llm.corpus import (
    doc_id_sort_key,
    read_documents,
    text_or_empty,
    unique_column_name,
)
from almanac.llm.deep_shallow import WORD_BYTES, suffix_ranks, read_uint64_words
from almanac.session import checkpoint, default_task_count

# A row with non-null ``data`` is a segment for the bucket ``key``. A row with null ``data`` is a run of repeated bytes.
# ``start`` and ``end`` are byte offsets into the block's concatenated texts.
_SEGMENT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "is_salted": pa.bool_(),
        "id": pa.int64(),
        "checksum": pa.int64(),
        "block": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "data": pa.binary(),
    }
)
_CORPUS_ORDER = ("id", "checksum", "block", "start")
_ANCHORS_SCHEMA = "to long, sender long, anchors array<long>, counts array<long>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_BYTES_PER_ROW = 64
_PREFIX_GROUP_CHARS = 24
_PREFIX_GROUP_SLOTS = 2**21
# Maximum fan-out and fan-in of a routing node. At this limit, a block sends about a hundred anchors to each receiver.
_FAN_OUT = 1024
_PARTS_PER_BLOCK = 8
_STRIP_BYTES = 2**16
_SEGMENTS_AT_ONCE = 4096


def find_repeats(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    block_bytes: int = 4 * 2**20,
    bucket_segments: int = 4096,
) -> DataFrame:
    """Add ``repeats``: the maximal ``[start, end)`` UTF-8 byte spans covered by a ``length``-byte substring that also
    starts earlier, in the same text or in one with a smaller ``doc_id``. Matches never cross document boundaries.

    ``whole_characters`` shrinks the spans to character boundaries. ``block_bytes`` and ``bucket_segments`` bound
    per-task memory and do not affect the result.

    Null or empty texts have no repeats, and long texts are searched in full. Null ids sort last, ties on id are broken
    by the CRC-32 of the text, and among duplicate rows one is treated as the original. Empty input gives empty output,
    and other columns pass through.
    """
    spans_col = unique_column_name(docs, "spans")
    search = _RepeatSearch(length, whole_characters, bucket_segments)
    return (
        _with_spans(docs, spans_col, search, block_bytes)
        .withColumn("repeats", F.col(spans_col))
        .drop(spans_col)
    )


def remove_repeats(
    docs: DataFrame, length: int = 100, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove ``find_repeats`` spans from ``text`` without splitting characters, and drop rows emptied as a result."""
    spans_col = unique_column_name(docs, "spans")
    has_no_repeats = F.size(spans_col) == 0
    deduped_text = remove_byte_spans(F.col("text"), F.col(spans_col)).cast("string")
    return (
        _with_spans(
            docs, spans_col, _RepeatSearch(length, whole_characters=True), block_bytes
        )
        .withColumn(
            "text", F.when(has_no_repeats, F.col("text")).otherwise(deduped_text)
        )
        .where(has_no_repeats | (F.col("text") != ""))
        .drop(spans_col)
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with the given ascending ``[start, end)`` spans removed."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.octet_length(text).cast("long"))

    def slice_bytes(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Wrap the bytes in a one-element array so the text is cast once rather than once per slice.
    return F.array_join(
        F.transform(F.array(text.cast("binary")), slice_bytes)[0], ""
    ).cast("binary")


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add a ``block`` column that is stable across recomputation, and return the DataFrame and the number of blocks.

    Texts with the same prefix form a *prefix group* and share a block, so most duplicates and near-duplicates are
    resolved without shuffling their segments. Large groups are salted. Block assignment does not affect the result.
    """
    row_bytes = F.octet_length(text_or_empty()) + _BYTES_PER_ROW
    prefix_hash = F.xxhash64(F.substring(text_or_empty(), 1, _PREFIX_GROUP_CHARS))
    group_sizes = checkpoint(
        docs.groupBy(prefix_hash.alias("family"), "id", "checksum")
        .agg(F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("one"))
        .groupBy("family")
        .agg(
            F.sum("total").alias("total"),
            F.max("one").alias("one"),
            F.expr("max(total - one) AS repeated"),
        )
    )
    n_bytes, max_dup_bytes = group_sizes.selectExpr(
        "coalesce(sum(total), 0)", "coalesce(max(repeated), 0)"
    ).first()
    n_blocks = max(n_bytes // block_bytes, 2 * default_task_count(docs.sparkSession))
    if max_dup_bytes > block_bytes:
        # One row's duplicates exceed a block. They differ only by position, which needs a checkpoint to stay stable.
        block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_blocks)
        return checkpoint(docs.withColumn("block", block)), n_blocks

    # Broadcast at most one row per hash slot. A small group that collides with a large one is harmlessly salted too.
    splits = (
        group_sizes.withColumn(
            "n_splits",
            F.expr(f"(total - one) * {_PARTS_PER_BLOCK} div {n_bytes // n_blocks + 1}"),
        )
        .where("n_splits > 0")
        .groupBy(F.pmod("family", _PREFIX_GROUP_SLOTS).alias("slot"))
        .agg(F.max("n_splits").alias("n_splits"))
    )
    salt = F.pmod(F.xxhash64("id", "checksum"), 1 + F.coalesce("n_splits", F.lit(0)))
    salted = docs.join(
        F.broadcast(splits),
        F.pmod(prefix_hash, _PREFIX_GROUP_SLOTS) == F.col("slot"),
        "left",
    )
    return (
        salted.select(
            *docs.columns,
            F.pmod(F.xxhash64(prefix_hash, salt), n_blocks).alias("block"),
        ),
        n_blocks,
    )


def _with_spans(
    docs: DataFrame, spans_col: str, search: _RepeatSearch, block_bytes: int
) -> DataFrame:
    # Python UDFs don't support arbitrary column names, so alias the caller's columns by position.
    aliases = [
        "text" if name.lower() == "text" else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    aliased_docs = docs.select("*", doc_id_sort_key(), F.crc32(text_or_empty())).toDF(
        *aliases, "id", "checksum"
    )
    blocked_docs, n_blocks = _assign_blocks(aliased_docs, block_bytes)
    first_hop, *remaining_hops = _RoutingHop.route(n_blocks)

    def emit_anchors(rows: pa.Table) -> pa.Table:
        return search.announce(_TextBlock.of(rows), first_hop)

    def emit_segments(rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        return search.cut(_TextBlock.of(rows), shared_anchors)

    def attach_spans(rows: pa.Table, runs: pa.Table) -> pa.Table:
        block = _TextBlock.of(rows)
        return block.rows.select(aliases).append_column(
            spans_col, search.spans(block, runs)
        )

    # All three uses of the blocks read the same columns, so Spark reuses a single shuffle.
    blocks = blocked_docs.groupBy("block")
    segment_schema = from_arrow_schema(_SEGMENT_SCHEMA)
    shared_anchors = _find_shared_anchors(
        blocks.applyInArrow(emit_anchors, _ANCHORS_SCHEMA), remaining_hops, search
    )
    segments = blocks.cogroup(shared_anchors.groupBy("to")).applyInArrow(
        emit_segments, segment_schema
    )
    for _ in ("by anchor", "by window"):
        segments = (
            segments.repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(search.settle, segment_schema)
        )
    runs = segments.select("block", "start", "end").groupBy("block")
    schema = StructType(
        [
            *aliased_docs.select(*aliases).schema,
            StructField(spans_col, from_arrow_type(_SPANS_TYPE)),
        ]
    )
    return (
        blocks.cogroup(runs)
        .applyInArrow(attach_spans, schema)
        .toDF(*docs.columns, spans_col)
    )


def _find_shared_anchors(
    messages: DataFrame, hops: list[_RoutingHop], search: _RepeatSearch
) -> DataFrame:
    """Route anchor messages through the remaining ``hops`` and return the responses along the reverse path."""
    nodes = messages.groupBy("to")
    if not hops:
        return nodes.applyInArrow(
            lambda rows: search.tally(rows, beyond=rows.slice(0, 0)), _ANCHORS_SCHEMA
        )
    relayed = nodes.applyInArrow(lambda rows: hops[0].relay(rows), _ANCHORS_SCHEMA)
    responses = _find_shared_anchors(relayed, hops[1:], search).groupBy("to")
    return nodes.cogroup(responses).applyInArrow(
        lambda rows, beyond: search.tally(rows, beyond), _ANCHORS_SCHEMA
    )


@dataclass(frozen=True)
class _RoutingHop:
    """One hop on an anchor's route from a block to the *node* that aggregates its counts.

    Nodes are numbered like blocks, and each hop replaces one digit of the node id with the anchor's digit. Counts are
    combined at every hop, so even an anchor present in every block reaches each node at most ``base`` times.
    """

    base: int
    place_value: int

    @classmethod
    def route(cls, n_blocks: int) -> list[_RoutingHop]:
        """Return the shortest sequence of hops that stays within the fan-out limit."""
        n_hops = next(n for n in count(1) if _FAN_OUT**n >= n_blocks)
        base = next(n for n in count(1) if n**n_hops >= n_blocks)
        return [cls(base, base**exponent) for exponent in range(n_hops)]

    def send(self, sender: int, anchors: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build one message row for each node that receives any of these anchors."""
        digit_deltas = (
            anchors // self.place_value % self.base
            - sender // self.place_value % self.base
        )
        return _build_anchor_messages(
            sender + digit_deltas * self.place_value, sender, anchors, counts
        )

    def relay(self, messages: pa.Table) -> pa.Table:
        """Sum a node's incoming counts per anchor and forward them to the next node."""
        anchors, group_ids = np.unique(
            flatten_lists(messages["anchors"])[0], return_inverse=True
        )
        counts = np.bincount(group_ids, flatten_lists(messages["counts"])[0]).astype(
            np.int64
        )
        return self.send(messages["to"][0].as_py(), anchors, counts)


@dataclass(frozen=True)
class _TextBlock:
    """A block's texts, concatenated in a deterministic order so that every task sees the same offsets."""

    rows: pa.Table
    number: int
    ids: np.ndarray
    checksums: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _TextBlock:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("id", "checksum", "text")]
        )
        columns = np.asarray(rows["id"]), np.asarray(rows["checksum"])
        return cls(
            rows,
            rows["block"][0].as_py(),
            *columns,
            *flatten_bytes(rows["text"].fill_null("")),
        )


@dataclass(frozen=True)
class _RepeatSearch:
    """The executor-side stages of the repeat search, defined in execution order."""

    length: int
    whole_characters: bool = False
    bucket_segments: int = 4096

    def __post_init__(self) -> None:
        if self.length < WORD_BYTES:
            raise ValueError(f"A repeat must be at least {WORD_BYTES} bytes long.")

    def announce(self, block: _TextBlock, hop: _RoutingHop) -> pa.Table:
        """Emit each anchor in a block for aggregation, along with its number of distinct segments."""
        _, _, anchors, hashes = self._segments(block)
        order = np.argsort(hashes)
        anchors, counts = np.unique(
            anchors[order][run_start_mask(hashes[order], anchors[order])],
            return_counts=True,
        )
        return hop.send(block.number, anchors, counts)

    def tally(self, messages: pa.Table, beyond: pa.Table) -> pa.Table:
        """Respond to each sender with the anchors it shares with other senders and their buckets' split counts.

        ``beyond`` holds the downstream responses to the messages this node relayed.
        """
        (anchors, offsets), (counts, _) = flatten_lists(
            messages["anchors"]
        ), flatten_lists(messages["counts"])
        unique_anchors, group_ids, n_senders = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        n_splits = np.ceil(
            np.bincount(group_ids, counts) / self.bucket_segments
        ).astype(np.int64)
        n_splits = np.maximum(
            n_splits * (n_senders > 1), _bucket_split_counts(unique_anchors, beyond)
        )
        is_shared = n_splits[group_ids] > 0
        senders = np.repeat(np.asarray(messages["sender"]), np.diff(offsets))
        return _build_anchor_messages(
            senders[is_shared], 0, anchors[is_shared], n_splits[group_ids[is_shared]]
        )

    def cut(self, block: _TextBlock, shared_anchors: pa.Table) -> pa.Table:
        """Return the repeats within a block, plus the unresolved segments to shuffle for further comparison."""
        starts, ends, anchors, _ = self._segments(block)
        order = np.argsort(anchors, kind="stable")
        starts = starts[order]
        ends = ends[order]
        anchors = anchors[order]
        sizes = _run_lengths(anchors)
        n_local = np.repeat(sizes, sizes)
        batches = concat_ranges(np.zeros_like(sizes), sizes) // self.bucket_segments
        n_splits = _bucket_split_counts(anchors, shared_anchors)
        # A large local bucket is sorted in batches, so its remaining segments must be shuffled even if it isn't shared.
        n_splits = np.where(
            (n_splits == 0) & (n_local > self.bucket_segments),
            n_local // self.bucket_segments,
            n_splits,
        )

        candidates = np.flatnonzero((n_splits > 0) | (n_local > 1))
        results = [_SEGMENT_SCHEMA.empty_table()]
        batch_starts = np.flatnonzero(
            run_start_mask(anchors[candidates], batches[candidates])
        )
        for indices in np.split(
            candidates, batch_starts[run_start_mask(batch_starts // _SEGMENTS_AT_ONCE)]
        )[1:]:
            text_indices = np.searchsorted(block.offsets, starts[indices], "right") - 1
            salts = (_combine_hashes(starts[indices], block.number) >> 1) % np.maximum(
                n_splits[indices], 1
            )
            segments = _build_segment_table(
                key=_combine_hashes(anchors[indices], salts),
                is_salted=n_splits[indices] > 1,
                id=block.ids[text_indices],
                checksum=block.checksums[text_indices],
                block=np.full(len(indices), block.number),
                start=starts[indices],
                end=ends[indices],
                data=_substrings(
                    block.data, starts[indices], ends[indices] - starts[indices]
                ),
            )
            is_repeat = self._find_repeated_windows(
                segments, _run_lengths(anchors[indices], batches[indices])
            )
            needs_shuffle = (n_splits[indices] > 0) & self._any_window(
                segments, ~is_repeat
            )
            results += [segments.filter(needs_shuffle), self._runs(segments, is_repeat)]
        return _merge_overlapping_runs(pa.concat_tables(results))

    def settle(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort buckets from a stream, buffering an incomplete bucket's segments that contain a first occurrence."""
        buffered = _SEGMENT_SCHEMA.empty_table()
        for batch in batches:
            is_run = batch["data"].is_null()
            yield batch.filter(is_run)
            incoming = pa.Table.from_batches([batch.filter(pc.invert(is_run))]).cast(
                _SEGMENT_SCHEMA
            )
            for offset in range(0, len(incoming), _SEGMENTS_AT_ONCE):
                segments = pa.concat_tables(
                    [buffered, incoming.slice(offset, _SEGMENTS_AT_ONCE)]
                )
                results, buffered = self._settle_all_but(
                    segments, open_key=segments["key"][-1].as_py()
                )
                yield from results.to_batches()
        if len(buffered):
            yield from self._settle_all_but(buffered, open_key=None)[0].to_batches()

    def spans(self, block: _TextBlock, runs: pa.Table) -> pa.Array:
        """Return each text's repeated byte spans, merging overlapping or adjacent runs."""
        order = np.argsort(np.asarray(runs["start"]))
        starts = np.asarray(runs["start"])[order]
        ends = np.maximum.accumulate(np.asarray(runs["end"])[order])
        text_indices = np.searchsorted(block.offsets, starts, "right") - 1
        is_new_span = run_start_mask(text_indices) | (starts > np.roll(ends, 1))
        text_indices = text_indices[is_new_span]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        if self.whole_characters:
            is_continuation_byte = np.append((block.data & 0xC0) == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation_byte[starts]
                ends = ends - is_continuation_byte[ends]
        text_starts = block.offsets[text_indices]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return list_array(
            spans, np.searchsorted(text_indices, np.arange(len(block.offsets)))
        )

    def _segments(self, block: _TextBlock) -> tuple[np.ndarray, ...]:
        """Return each segment's start, end and anchor, and a fingerprint of its content."""
        anchor_bytes = max(WORD_BYTES, self.length // 3 // WORD_BYTES * WORD_BYTES)
        strips = [(np.zeros(0, np.int64),) * 4]
        for offset in range(0, len(block.data) - self.length + 1, _STRIP_BYTES):
            words = read_uint64_words(
                block.data[offset : offset + _STRIP_BYTES + self.length - 1]
            )
            n_substrings = len(words) - anchor_bytes + 1
            hashes = _hash_words(
                words[step : step + n_substrings]
                for step in range(0, anchor_bytes, WORD_BYTES)
            )
            # Pack the position into the low bits so that ties resolve to the window's leftmost substring.
            packed = (hashes >> 32 << 32) | np.arange(n_substrings)
            anchor_positions = (
                _sliding_minimum(packed, self.length - anchor_bytes + 1) & 0xFFFFFFFF
            )

            is_segment_start = run_start_mask(anchor_positions)
            first, last = np.searchsorted(
                block.offsets, [offset, offset + len(anchor_positions)]
            )
            is_segment_start[block.offsets[first:last] - offset] = True
            starts = np.flatnonzero(is_segment_start)
            text_ends = (
                block.offsets[np.searchsorted(block.offsets, offset + starts, "right")]
                - offset
            )
            ends = np.minimum(
                np.append(starts[1:], len(anchor_positions)) + self.length - 1,
                text_ends,
            )
            starts, ends = (
                starts[ends - starts >= self.length],
                ends[ends - starts >= self.length],
            )
            anchors = hashes[anchor_positions[starts]]
            fingerprints = _combine_hashes(
                _combine_hashes(anchors, hashes[starts]), hashes[ends - anchor_bytes]
            )
            strips.append((offset + starts, offset + ends, anchors, fingerprints))
        return tuple(map(np.concatenate, zip(*strips)))

    def _settle_all_but(
        self, segments: pa.Table, open_key: int | None
    ) -> tuple[pa.Table, pa.Table]:
        segments = segments.sort_by(
            [(name, "ascending") for name in ("key", *_CORPUS_ORDER)]
        )
        keys = np.asarray(segments["key"])
        n_windows = self._n_windows(segments)
        is_repeat = self._find_repeated_windows(segments, _run_lengths(keys))
        is_buffered = (keys == open_key) & self._any_window(segments, ~is_repeat)
        needs_shuffle = ~is_repeat & np.repeat(
            np.asarray(segments["is_salted"]) & ~is_buffered, n_windows
        )
        runs = self._runs(segments, is_repeat & np.repeat(~is_buffered, n_windows))
        return pa.concat_tables(
            [runs, self._single_windows(segments, needs_shuffle)]
        ), segments.filter(is_buffered)

    def _find_repeated_windows(
        self, segments: pa.Table, bucket_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that equal an earlier one. Each bucket's segments must be in corpus order.

        Whole segments are sorted first to identify exact duplicates. All suffixes of the remaining segments are then
        sorted to a depth of one window.
        """
        data, offsets = flatten_bytes(segments["data"])
        sizes = np.diff(offsets)
        n_windows = self._n_windows(segments)
        # Encode each segment as a fixed-width row: its bytes, zero padding, then its size.
        width = int(sizes.max()) + 4
        rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
            offsets[:-1]
        ]
        rows *= np.arange(width) < sizes[:, None]
        rows[:, -4:] = sizes.astype(">u4").view(np.uint8).reshape(-1, 4)
        words = read_uint64_words(rows.ravel())
        row_starts = np.arange(len(rows)) * width

        is_duplicate = _is_repeat_occurrence(
            suffix_ranks(words, row_starts, bucket_sizes, width)
        )
        bucket_ids = lengths_to_parent_indices(bucket_sizes)
        has_multiple_distinct = np.bincount(bucket_ids[~is_duplicate])[bucket_ids] > 1
        needs_sort = ~is_duplicate & has_multiple_distinct
        suffixes = concat_ranges(row_starts[needs_sort], n_windows[needs_sort])
        n_suffixes = np.bincount(bucket_ids[needs_sort], n_windows[needs_sort]).astype(
            np.int64
        )
        is_repeat = np.repeat(is_duplicate, n_windows)
        ranks = suffix_ranks(words, suffixes, n_suffixes, self.length)
        is_repeat[np.repeat(needs_sort, n_windows)] = _is_repeat_occurrence(ranks)
        return is_repeat

    def _n_windows(self, segments: pa.Table) -> np.ndarray:
        return (
            np.asarray(segments["end"])
            - np.asarray(segments["start"])
            - self.length
            + 1
        )

    def _any_window(self, segments: pa.Table, mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(
            mask, lengths_to_offsets(self._n_windows(segments))[:-1]
        )

    def _runs(self, segments: pa.Table, is_repeat: np.ndarray) -> pa.Table:
        """Return one row for each run of consecutive repeated windows within a segment."""
        offsets = lengths_to_offsets(self._n_windows(segments))
        is_start = run_start_mask(is_repeat)
        is_start[offsets[:-1]] = True
        firsts = np.flatnonzero(is_start & is_repeat)
        lasts = np.flatnonzero(np.roll(is_start, -1) & is_repeat)
        parents = np.searchsorted(offsets, firsts, "right") - 1
        shifts = np.asarray(segments["start"])[parents] - offsets[parents]
        return _build_run_table(
            np.asarray(segments["block"])[parents],
            firsts + shifts,
            lasts + shifts + self.length,
        )

    def _single_windows(self, segments: pa.Table, mask: np.ndarray) -> pa.Table:
        """Explode the selected windows into single-window segments, keyed by a hash of their full content."""
        if not mask.any():
            return _SEGMENT_SCHEMA.empty_table()
        data, offsets = flatten_bytes(segments["data"])
        n_windows = self._n_windows(segments)
        words = read_uint64_words(data)
        parents = lengths_to_parent_indices(n_windows)[mask]
        pos = concat_ranges(offsets[:-1], n_windows)[mask]
        starts = np.asarray(segments["start"])[parents] + pos - offsets[parents]
        word_offsets = np.minimum(
            np.arange(0, self.length, WORD_BYTES), self.length - WORD_BYTES
        )
        return _build_segment_table(
            key=_hash_words(words[pos + word_offset] for word_offset in word_offsets),
            is_salted=np.zeros(len(parents), bool),
            **{
                name: segments[name].take(parents)
                for name in ("id", "checksum", "block")
            },
            start=starts,
            end=starts + self.length,
            data=binary_array(
                sliding_window_view(data, self.length)[pos],
                np.arange(len(pos) + 1) * self.length,
            ),
        )


def _build_segment_table(**columns: np.ndarray | pa.Array) -> pa.Table:
    n_rows = len(columns["key"])
    return pa.table(
        {name: columns.get(name, pa.nulls(n_rows)) for name in _SEGMENT_SCHEMA.names}
    ).cast(_SEGMENT_SCHEMA)


def _build_run_table(
    blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    return _build_segment_table(
        key=_combine_hashes(starts, blocks) & 0xFFFFFF,
        block=blocks,
        start=starts,
        end=ends,
    )


def _merge_overlapping_runs(rows: pa.Table) -> pa.Table:
    """Merge overlapping runs within one block. Adjacent runs stay separate, as they may belong to different texts."""
    is_run = rows["data"].is_null()
    runs = rows.filter(is_run).sort_by("start")
    starts = np.asarray(runs["start"])
    ends = np.maximum.accumulate(np.asarray(runs["end"]))
    is_new_run = starts >= np.append(0, ends[:-1])
    merged = _build_run_table(
        np.asarray(runs["block"])[is_new_run],
        starts[is_new_run],
        ends[np.roll(is_new_run, -1)],
    )
    return pa.concat_tables([rows.filter(pc.invert(is_run)), merged]).combine_chunks()


def _build_anchor_messages(
    receivers: np.ndarray, sender: int, anchors: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Group anchors and their counts into one message row per receiver."""
    order = np.argsort(receivers)
    offsets = lengths_to_offsets(_run_lengths(receivers[order]))
    return pa.table(
        {
            "to": receivers[order][offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender),
            "anchors": list_array(anchors[order], offsets),
            "counts": list_array(counts[order], offsets),
        }
    )


def _bucket_split_counts(anchors: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the number of splits for each anchor's bucket, or 0 if ``responses`` doesn't list the anchor as shared."""
    indices = pc.index_in(
        anchors, pc.list_flatten(responses["anchors"]).combine_chunks()
    )
    return np.asarray(pc.list_flatten(responses["counts"]).take(indices).fill_null(0))


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return binary_array(data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes))


def _run_lengths(*columns: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0])))


def _is_repeat_occurrence(ranks: np.ndarray) -> np.ndarray:
    positions = np.arange(len(ranks))
    first_positions = np.full(len(ranks), len(ranks))
    np.minimum.at(first_positions, ranks, positions)
    return first_positions[ranks] < positions


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_words(columns: Iterator[np.ndarray]) -> np.ndarray:
    hashes = mix64(next(columns))
    for words in columns:
        hashes = mix64(hashes + words)
    return hashes.view(np.int64)


def _combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return mix64(
        (mix64(left.view(np.uint64)).view(np.int64) + right).view(np.uint64)
    ).view(np.int64)


def repeated_passages_job(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Report how much of each document repeats earlier text, along with a checksum of the remaining bytes."""
    docs = find_repeats(
        read_documents(spark, data_dir).select("doc_id", "text"), length
    )
    n_removed = F.aggregate(
        "repeats",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(remove_byte_spans(text_or_empty(), F.col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )
