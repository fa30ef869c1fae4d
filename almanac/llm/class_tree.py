"""A hierarchical softmax tree with one leaf per vocabulary token, whose stored size doesn't grow with the vocabulary.

The upper tree selects a *class*: either one of the most frequent tokens, or all remaining tokens of one shape. The
lower tree selects a token within that class. Both are Huffman trees, so frequent tokens have short paths.

The tree is built from a histogram. Each bin holds tokens with the same shape, similar counts and consecutive ids. Bins
are split into *blocks* whose sizes are powers of the arity. Within a block, branches have a uniform prior and are given
by the digits of the token id, so only the nodes above the blocks need to be stored.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from almanac.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)

ARITY_BITS = 4
ARITY = 2**ARITY_BITS
# The id of all out-of-vocabulary tokens. In-vocabulary ids start at 1.
UNKNOWN_ID = 0
_HEIGHTS = np.arange(64 // ARITY_BITS)


class TreePaths(NamedTuple):
    """Flattened root-to-leaf paths for a batch of tokens: all lower-tree steps, then all upper-tree steps."""

    tokens: np.ndarray
    """The batch index of the token that each step leads to."""
    nodes: np.ndarray
    """A 32-bit hash of the node at each step."""
    priors: np.ndarray
    """That node's row index in ``ClassTree.log_priors``."""
    children: np.ndarray
    n_lower: int


@dataclass(frozen=True)
class ClassTree:
    """An array-backed class tree. Blocks and stored nodes share one index space, with blocks first and the root last."""

    first_ids: np.ndarray
    heights: np.ndarray
    classes: np.ndarray
    """For each block, the index of the block or node at the root of its class."""
    parents: np.ndarray
    places: np.ndarray
    """The index of each block or node among its parent's children."""
    first_upper: int
    log_priors: np.ndarray
    """Row 0 is uniform. Each other row holds the log of each child's fraction of a stored node's weight."""

    @classmethod
    def of(
        cls, shapes: np.ndarray, sizes: np.ndarray, weights: np.ndarray, n_frequent: int
    ) -> ClassTree:
        """Build a tree from histogram bins in id order. Up to ``n_frequent`` single-token blocks get their own class."""
        shapes = np.append(-1, shapes)
        sizes = np.append(1, sizes)
        weights = np.append(1, weights)
        digits = sizes[:, None] >> ARITY_BITS * _HEIGHTS & ARITY - 1
        block_bins, heights = np.divmod(
            np.repeat(np.arange(digits.size), digits.ravel()), len(_HEIGHTS)
        )
        block_weights = (weights / sizes)[block_bins] * (1 << ARITY_BITS * heights)
        singleton_blocks = np.flatnonzero(heights == 0)
        class_keys = shapes[block_bins]
        frequent_blocks = singleton_blocks[
            np.argsort(-block_weights[singleton_blocks], kind="stable")[:n_frequent]
        ]
        class_keys[frequent_blocks] = -2 - np.arange(len(frequent_blocks))

        nodes: list[list[tuple[float, int]]] = []

        def build_huffman_tree(heap: list[tuple[float, int]]) -> tuple[float, int]:
            heapq.heapify(heap)
            while len(heap) > 1:
                nodes.append(
                    [
                        heapq.heappop(heap)
                        for _ in range(2 + (len(heap) - 2) % (ARITY - 1))
                    ]
                )
                heapq.heappush(
                    heap,
                    (
                        sum(weight for weight, _ in nodes[-1]),
                        len(block_bins) + len(nodes) - 1,
                    ),
                )
            return heap[0]

        blocks_by_class = defaultdict(list)
        for block, (class_key, weight) in enumerate(
            zip(class_keys.tolist(), block_weights.tolist())
        ):
            blocks_by_class[class_key].append((weight, block))
        class_roots = {
            class_key: build_huffman_tree(blocks)
            for class_key, blocks in blocks_by_class.items()
        }
        first_upper = len(block_bins) + len(nodes)
        build_huffman_tree(list(class_roots.values()))

        parents, child_indices = np.full((2, len(block_bins) + len(nodes)), -1)
        log_priors = np.full((1 + len(nodes), ARITY), -np.inf, np.float32)
        log_priors[0] = 0
        for node_index, children in enumerate(nodes):
            child_weights, child_ids = map(np.array, zip(*children))
            parents[child_ids], child_indices[child_ids] = len(
                block_bins
            ) + node_index, np.arange(len(child_ids))
            log_priors[1 + node_index, : len(child_ids)] = np.log(
                child_weights / child_weights.sum()
            )
        classes = np.array(
            [class_roots[class_key][1] for class_key in class_keys.tolist()]
        )
        first_ids = lengths_to_offsets(1 << ARITY_BITS * heights)[:-1]
        return cls(
            first_ids, heights, classes, parents, child_indices, first_upper, log_priors
        )

    def blocks_of(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, "right") - 1

    def choices(self, blocks: np.ndarray, offsets: np.ndarray) -> TreePaths:
        """Return the paths to the tokens at the given offsets within the given blocks."""
        starts, lengths, steps = self._paths
        subpath_ids = np.concatenate([blocks, blocks + len(self.heights)])
        lengths = lengths.take(subpath_ids)
        tokens = np.repeat(np.tile(np.arange(len(blocks)), 2), lengths)
        hashes, priors, child_indices, shifts = steps.take(
            concat_ranges(starts.take(subpath_ids), lengths), axis=0
        ).T
        digits = offsets.take(tokens) >> shifts
        nodes = hashes + (digits >> ARITY_BITS).astype(np.uint32) * np.uint32(
            0x9E3779B1
        )
        return TreePaths(
            tokens,
            nodes,
            priors,
            child_indices + (digits & ARITY - 1),
            int(lengths[: len(blocks)].sum()),
        )

    @cached_property
    def _paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets, lengths and step table of all blocks' lower subpaths, followed by their upper subpaths.

        Each step holds a node hash, a prior row, a child index and a bit shift. Within a block, the shift extracts the
        child index from the token's offset. For a stored node, it shifts out all digits so the stored index is used.
        """
        n_blocks = len(self.heights)
        blocks = lengths_to_parent_indices(self.heights)
        heights = concat_ranges(np.zeros(n_blocks, np.int64), self.heights)
        # Stored node ids are non-negative, so levels within a block use negative ids to avoid collisions.
        steps = [
            (blocks, ~(blocks * len(_HEIGHTS) + heights), 0, 0, ARITY_BITS * heights)
        ]
        blocks = frontier = np.flatnonzero(self.parents[:n_blocks] >= 0)
        while len(frontier):
            nodes = self.parents[frontier]
            subpath_ids = blocks + n_blocks * (nodes >= self.first_upper)
            steps.append(
                (subpath_ids, nodes, nodes + 1 - n_blocks, self.places[frontier], 63)
            )
            blocks = blocks[self.parents[nodes] >= 0]
            frontier = nodes[self.parents[nodes] >= 0]
        subpath_ids, nodes, *rest = np.concatenate(
            [np.broadcast_arrays(*step) for step in steps], axis=1
        )
        table = np.array(
            [
                column.astype(np.uint32)
                for column in (mix64(nodes.view(np.uint64)), *rest)
            ]
        ).T
        lengths = np.bincount(subpath_ids, minlength=2 * n_blocks)
        return (
            lengths_to_offsets(lengths),
            lengths,
            np.ascontiguousarray(table[np.argsort(subpath_ids, kind="stable")]),
        )
