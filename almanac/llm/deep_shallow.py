"""Deep-shallow suffix sorting, based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm" (2004). Sorts the suffixes that a task holds in memory, vectorized across all their groups.

Each character is a 64-bit word, so one comparison covers eight bytes.
"""

from __future__ import annotations

import numpy as np

from almanac.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

WORD_BYTES = 8


def read_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64 to preserve lexicographic order. Zero-pad the end."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def suffix_ranks(
    words: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    shallow_depth: int = 24,
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, comparing its first ``depth`` bytes (must be at least eight).

    ``starts`` lists the suffixes grouped by bucket, and bucket order is preserved. Equal suffixes share their minimum
    rank. Multikey quicksort compares the first ``shallow_depth`` bytes, and blind tries sort the remaining tied groups.
    """
    word_offsets = np.minimum(np.arange(0, depth, WORD_BYTES), depth - WORD_BYTES)
    shallow_offsets, deep_offsets = np.split(
        word_offsets, [max(1, shallow_depth // WORD_BYTES)]
    )
    rng = np.random.default_rng(0)
    order, tied_starts, tied_sizes = _multikey_quicksort(
        words, starts, bucket_sizes, shallow_offsets, rng
    )

    ranks = np.empty(len(starts), np.int64)
    ranks[order] = np.arange(len(starts))
    tied = order[concat_ranges(tied_starts, tied_sizes)]
    ranks[tied] = np.repeat(tied_starts, tied_sizes)
    if len(tied) and len(deep_offsets):
        keys = np.stack(
            [words[starts[tied] + offset] for offset in deep_offsets], axis=1
        )
        ranks[tied] += _BlindTries(keys, tied_sizes, rng).places()
    return ranks


def _multikey_quicksort(
    words: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    word_offsets: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes by their words at ``word_offsets``. Return the order and each tied group's start index and size."""
    order = np.arange(len(starts))
    group_starts = lengths_to_offsets(sizes)[:-1]
    levels = np.zeros(len(sizes), np.int64)
    tied_starts, tied_sizes = [], []
    while True:
        is_tied = (sizes > 1) & (levels == len(word_offsets))
        is_active = (sizes > 1) & (levels < len(word_offsets))
        tied_starts.append(group_starts[is_tied])
        tied_sizes.append(sizes[is_tied])
        group_starts = group_starts[is_active]
        sizes = sizes[is_active]
        levels = levels[is_active]
        if len(sizes) == 0:
            return order, np.concatenate(tied_starts), np.concatenate(tied_sizes)

        offsets = lengths_to_offsets(sizes)
        members = order[concat_ranges(group_starts, sizes)]
        keys = words[starts[members] + np.repeat(word_offsets[levels], sizes)]
        pivots = np.repeat(
            keys[offsets[:-1] + (rng.random(len(sizes)) * sizes).astype(np.int64)],
            sizes,
        )
        partitions = []
        for mask, level_increment in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            partition_sizes = np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
            order[concat_ranges(group_starts, partition_sizes)] = members[
                np.flatnonzero(mask)
            ]
            partitions.append((group_starts, partition_sizes, levels + level_increment))
            group_starts = group_starts + partition_sizes
        group_starts, sizes, levels = map(np.concatenate, zip(*partitions))


class _BlindTries:
    """One compressed binary (Patricia) trie per group of keys. Each node stores only the index of its branching bit.

    A lookup follows the branching bits without checking skipped bits, then compares the key with the leaf it reaches.
    Links 2n and 2n + 1 point to the children of node n, and the trailing links point to the roots. Each link stores a
    node index, or ``~key`` for a leaf.
    """

    def __init__(
        self, keys: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
    ) -> None:
        self._keys = keys
        self._roots = 2 * len(keys) + np.arange(len(sizes))
        self._links = np.zeros(2 * len(keys) + len(sizes), np.int64)
        self._bits = np.zeros(len(keys), np.int64)
        self._leaves = np.arange(len(keys))
        first_keys = lengths_to_offsets(sizes)[:-1]
        self._links[self._roots] = ~first_keys
        pending = rng.permutation(np.delete(self._leaves, first_keys))
        links = self._roots[lengths_to_parent_indices(sizes)[pending]]
        while len(pending):
            pending, links = self._insert(pending, links)

    def _bit(self, keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (self._keys[keys, bits >> 6].view(np.int64) >> (63 - (bits & 63))) & 1

    def _descend(
        self, keys: np.ndarray, links: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Traverse from each key's link to a leaf, or to the first node that branches at or after its bit limit."""
        links, active = links.copy(), np.arange(len(keys))
        while len(active):
            nodes = self._links[links[active]]
            can_descend = (nodes >= 0) & (self._bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bit(keys[active], self._bits[nodes])
        return links

    def _insert(
        self, keys: np.ndarray, links: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert keys below their links. If several would split the same link, insert one and return the rest to retry."""
        leaves = ~self._links[
            self._descend(keys, links, np.full(len(keys), 64 * self._keys.shape[1]))
        ]
        diffs = self._keys[keys] ^ self._keys[leaves]
        word_indices = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(keys)), word_indices]
        is_new = first_diff != 0
        self._leaves[keys[~is_new]] = leaves[~is_new]

        keys = keys[is_new]
        bits = 64 * word_indices[is_new] + _count_leading_zeros(first_diff[is_new])
        links = self._descend(keys, links[is_new], bits)
        split_links, selected = np.unique(links, return_index=True)
        nodes = keys[selected]
        branches = self._bit(nodes, bits[selected])
        self._bits[nodes] = bits[selected]
        self._links[2 * nodes + branches] = ~nodes
        self._links[2 * nodes + 1 - branches] = self._links[split_links]
        self._links[split_links] = nodes
        return np.delete(keys, selected), np.delete(links, selected)

    def places(self) -> np.ndarray:
        """Return each key's rank within its group, i.e. the number of keys to the left of its leaf."""
        levels = [self._roots]
        while len(nodes := (targets := self._links[levels[-1]])[targets >= 0]):
            levels.append(np.concatenate([2 * nodes, 2 * nodes + 1]))

        key_counts = np.bincount(self._leaves, minlength=len(self._keys))
        subtree_sizes = np.zeros_like(self._links)
        start_ranks = np.zeros_like(self._links)
        for links in reversed(levels):
            targets = self._links[links]
            subtree_sizes[links] = np.where(
                targets < 0,
                key_counts[~targets],
                subtree_sizes[2 * targets] + subtree_sizes[2 * targets + 1],
            )
        ranks = np.zeros(len(self._keys), np.int64)
        for links in levels:
            targets = self._links[links]
            link_ranks = start_ranks[links]
            is_leaf = targets < 0
            ranks[~targets[is_leaf]] = link_ranks[is_leaf]
            left = 2 * targets[~is_leaf]
            start_ranks[left], start_ranks[left + 1] = (
                link_ranks[~is_leaf],
                link_ranks[~is_leaf] + subtree_sizes[left],
            )
        return ranks[self._leaves]


def _count_leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> np.uint64(shift))
    return 64 - np.bitwise_count(values).astype(np.int64)
