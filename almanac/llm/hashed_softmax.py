"""The softmaxes of a ``ClassTree`` over hashed features of a token's history, and their gradients. Used inside tasks.

Each choice on the way to a token is a softmax over its node's log priors plus one row of weights per template. The hash
of the node and of what the template sees of the history picks that row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from almanac.llm.arrays import concat_ranges, mix64
from almanac.llm.class_tree import ARITY, TreePaths, ClassTree

BATCH_TOKENS = 4096
# A row's step is that of its so many'th use when it is first used.
PRIOR_COUNT = 16
_MAX_LOGIT = 40
_CACHE_LINE_BYTES = 64
# A batch's choices are read and written so many at a time, so that they stay in the processor's cache.
_READ_AT_ONCE, _WRITTEN_AT_ONCE = 2048, 4096
_ROW_STARTS = np.arange(_READ_AT_ONCE) * ARITY
# For short rows, a product with these is much faster than ``sum``.
_ONES = np.ones(ARITY, np.float32)

# Per template, the first choice that it sees, and the row of weights for each from there on.
Tables = list[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class FeatureConfig:
    """What the softmaxes see. A template lists how far back it looks."""

    of_tokens: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    """Hashes of the tokens themselves, for every choice: a bigram, a trigram, and a bigram that skips a token."""
    of_classes: tuple[tuple[int, ...], ...] = ((1,), (2,), (3,))
    """Hashes of the tokens' classes, for the choice of a class. They still tell something where the tokens are rare."""
    token_bits: int = 16
    class_bits: int = 13
    """Each template has a table of this many bits' worth of rows."""

    @property
    def bits(self) -> list[int]:
        return [self.token_bits] * len(self.of_tokens) + [self.class_bits] * len(
            self.of_classes
        )


class TokenContexts(NamedTuple):
    """Where tokens lie in the tree's blocks, and per template a hash of what went before each."""

    blocks: np.ndarray
    offsets: np.ndarray
    histories: np.ndarray

    def batches(self) -> Iterator[TokenContexts]:
        for first in range(0, len(self.blocks), BATCH_TOKENS):
            yield TokenContexts(
                *(column[..., first : first + BATCH_TOKENS] for column in self)
            )

    def shuffled(self) -> TokenContexts:
        order = np.random.default_rng(0).permutation(len(self.blocks))
        return TokenContexts(*(column.take(order, axis=-1) for column in self))


@dataclass(frozen=True)
class HashedSoftmax:
    """The weights, and how often each row of them has been used."""

    tree: ClassTree
    features: FeatureConfig
    learning_rate: float
    weights: np.ndarray
    n_uses: np.ndarray

    @classmethod
    def untrained(
        cls, tree: ClassTree, features: FeatureConfig, learning_rate: float
    ) -> HashedSoftmax:
        """Starts as the unigram model that the tree holds."""
        n_rows = sum(2**bits for bits in features.bits)
        return cls(
            tree,
            features,
            learning_rate,
            np.zeros((n_rows, ARITY), np.float32),
            np.zeros(n_rows, np.int64),
        )

    def copy(self) -> HashedSoftmax:
        weights = _empty_aligned_like(self.weights)
        weights[:] = self.weights
        return replace(self, weights=weights, n_uses=self.n_uses.astype(np.int64))

    def compact(self) -> HashedSoftmax:
        """In half the bytes, for sending to tasks that go on to train a ``copy``."""
        n_uses = self.n_uses.astype(np.min_scalar_type(self.n_uses.max()))
        return replace(self, weights=self.weights.astype(np.float16), n_uses=n_uses)

    def tokens(self, ids: np.ndarray, offsets: np.ndarray) -> TokenContexts:
        """Describe the ids of texts that lie end to end."""
        templates = (self.features.of_tokens, self.features.of_classes)
        coded = pa.array(ids).dictionary_encode()
        distinct = np.asarray(coded.dictionary, np.int64)
        indices = np.asarray(coded.indices, np.int64)
        blocks = self.tree.blocks_of(distinct)
        reach = max(max(each) for kind in templates for each in kind)
        # What each text's first tokens would see of the text before.
        beyond = [
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), back))
            for back in range(reach + 1)
        ]
        histories = np.zeros((len(self.features.bits), len(ids)), np.uint32)
        rows = iter(histories)
        for names, kind in zip((distinct, self.tree.classes[blocks]), templates):
            hashes = (
                mix64(names.astype(np.uint64) + np.uint64(1))
                .astype(np.uint32)
                .take(indices)
            )
            for template, history in zip(kind, rows):
                for back in template:
                    seen = np.roll(hashes, back)
                    seen[beyond[back]] = 0
                    history += np.multiply(seen, np.uint32(2 * back + 1), out=seen)
        return TokenContexts(
            blocks.take(indices),
            (distinct - self.tree.first_ids[blocks]).take(indices),
            histories,
        )

    def log10_chances(self, tokens: TokenContexts) -> np.ndarray:
        """The log10 probability of each token, given its history.

        The weights stand still here, so they are exponentiated once, and a softmax's masses are products of rows. Each
        weight is held within the range in which such a product can't overflow.
        """
        limit = 2 * _MAX_LOGIT / len(self.features.bits)
        factors = _empty_aligned_like(self.weights)
        np.exp(self.weights.clip(-limit, limit, out=factors), out=factors)
        priors, parts = np.exp(self.tree.log_priors), []
        for batch in tokens.batches():
            choices, tables = self._rows(batch)
            chances = np.empty(len(choices.tokens), np.float32)
            for some, masses in _iter_combined_rows(
                choices, tables, priors, factors, np.multiply
            ):
                chances[some] = masses.take(
                    _ROW_STARTS[: len(masses)] + choices.children[some]
                ) / (masses @ _ONES)
            logs = np.log(np.maximum(chances, np.finfo(np.float32).tiny))
            parts.append(
                np.bincount(choices.tokens, logs, len(batch.blocks)) / math.log(10)
            )
        return np.concatenate(parts)

    def descend(self, tokens: TokenContexts) -> None:
        """One pass of minibatch gradient descent, in place.

        A row's step shrinks with the root of its uses, and with the number of gradients that it takes at once.
        """
        for batch in tokens.shuffled().batches():
            choices, tables = self._rows(batch)
            columns, totals = self._gradients(choices, tables)
            for first, rows in tables:
                before = self.n_uses.take(rows)
                np.add.at(self.n_uses, rows, 1)
                at_once = (self.n_uses.take(rows) - before).astype(np.float32)
                steps = -1 / (
                    np.sqrt(before.astype(np.float32) + PRIOR_COUNT)
                    / self.learning_rate
                    + at_once / 2
                )
                self._add(rows, columns[:, first:], steps / totals[first:])

    def _add(self, rows: np.ndarray, columns: np.ndarray, factors: np.ndarray) -> None:
        """Add the complex columns, times a factor per row, to those rows of weights. A row may occur more than once."""
        for first in range(0, len(rows), _WRITTEN_AT_ONCE):
            some = slice(first, first + _WRITTEN_AT_ONCE)
            places = rows[some]
            twice = (factors[some] * np.complex64(1 + 1j)).view(np.float32)
            for weights, column in zip(
                self.weights.view(np.complex64).T, columns[:, some].view(np.float32)
            ):
                np.add.at(weights, places, (column * twice).view(np.complex64))

    def _rows(self, tokens: TokenContexts) -> tuple[TreePaths, Tables]:
        choices = self.tree.choices(tokens.blocks, tokens.offsets)
        tables = []
        first_row = 0
        for number, (history, bits) in enumerate(
            zip(tokens.histories, self.features.bits)
        ):
            first = 0 if number < len(self.features.of_tokens) else choices.n_lower
            hashes = (
                history.take(choices.tokens[first:]) + choices.nodes[first:]
            ) * np.uint32(0x9E3779B1)
            tables.append((first, ((hashes >> 32 - bits) + first_row).astype(np.int64)))
            first_row += 2**bits
        return choices, tables

    def _gradients(
        self, choices: TreePaths, tables: Tables
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each softmax's gradient times its total mass, by column, and those totals.

        Seen as complex numbers the columns are half as many, which halves the work of scattering them.
        """
        n_choices = len(choices.tokens)
        columns = np.empty((ARITY // 2, n_choices), np.complex64)
        totals = np.empty(n_choices, np.float32)
        for some, logits in _iter_combined_rows(
            choices, tables, self.tree.log_priors, self.weights, np.add
        ):
            # A node's unused children are left with a mass that no sum can notice.
            masses = np.exp(
                logits.clip(-2 * _MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
            )
            totals[some] = masses @ _ONES
            np.subtract.at(
                masses.ravel(),
                _ROW_STARTS[: len(masses)] + choices.children[some],
                totals[some],
            )
            columns[:, some] = masses.view(np.complex64).T
        return columns, totals


def _iter_combined_rows(
    choices: TreePaths,
    tables: Tables,
    priors: np.ndarray,
    weights: np.ndarray,
    combine: np.ufunc,
) -> Iterator[tuple[slice, np.ndarray]]:
    """For some choices at a time, each one's row of priors combined with all its rows of weights."""
    n_choices = len(choices.tokens)
    for start, end in pairwise(
        sorted({*range(0, n_choices, _READ_AT_ONCE), choices.n_lower, n_choices})
    ):
        results = priors.take(choices.priors[start:end], axis=0)
        for first, rows in tables:
            if first <= start:
                combine(
                    results,
                    weights.take(rows[start - first : end - first], axis=0),
                    out=results,
                )
        yield slice(start, end), results


def _empty_aligned_like(weights: np.ndarray) -> np.ndarray:
    """Room for the weights, with each row in one cache line. Rows are read at random, and mostly from main memory."""
    room = np.empty(weights.size * 4 + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        weights.shape, np.float32, room, -room.ctypes.data % _CACHE_LINE_BYTES
    )


def pace(
    features: FeatureConfig,
    learning_rate: float,
    n_before: np.ndarray,
    n_more: np.ndarray,
) -> np.ndarray:
    """What share of the way to its best weights a row is expected to go per use, over so many more uses.

    Near its least, a softmax's loss curves by about one over the arity, and all templates move its logits at once.
    """
    first = n_before + float(PRIOR_COUNT)
    n_more = np.maximum(n_more, 1)
    mean_step = 2 * learning_rate / (np.sqrt(first + n_more) + np.sqrt(first))
    return -np.expm1(-len(features.bits) / ARITY * mean_step * n_more) / n_more
