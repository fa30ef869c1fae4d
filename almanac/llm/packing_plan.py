"""Compute a sequence packing plan from a histogram of piece lengths.

Implements non-negative least squares histogram packing, following Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Runtime and plan size depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# The ordered ``(length, copies)`` pairs that make up one sequence.
Pattern = tuple[tuple[int, int], ...]

_MAX_PASSES = 40
_STEPS_PER_PASS = 150


def plan_sequences(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return patterns and repeat counts that cover exactly ``histogram[length]`` pieces of each length.

    The capacity is the histogram's last index.
    """
    patterns = _enumerate_exact_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    remaining, plan = histogram.tolist(), []
    for pattern_idx in sorted(
        np.flatnonzero(repeats >= 0.5), key=lambda index: -repeats[index]
    ):
        pattern = tuple(
            Counter(filter(None, patterns[:, pattern_idx].tolist())).items()
        )
        # Cap the count, since both rounding and the fit itself can require more pieces than remain.
        if count := min(
            round(repeats[pattern_idx]),
            *(remaining[length] // copies for length, copies in pattern),
        ):
            plan.append((pattern, count))
            for length, copies in pattern:
                remaining[length] -= count * copies
    return plan + _best_fit_decreasing(remaining)


def _enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return every way to fill a sequence exactly with up to three observed lengths, as zero-padded columns."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    patterns = []
    for longest in np.flatnonzero(is_present):
        remainder = capacity - longest
        middle = np.arange((remainder + 1) // 2, min(longest, remainder) + 1)
        middle = middle[is_present[middle] & is_present[remainder - middle]]
        patterns.append(
            np.stack(
                [np.full_like(middle, longest), middle, remainder - middle]
            ).astype(np.int32)
        )
    return np.concatenate(patterns, axis=1)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the squared error against the histogram.

    Rounding only works well on a sparse solution. Each pass therefore adds only the steepest-descent pattern for each
    length to the working set, solves for that set, and drops the patterns whose count ends at zero.
    """
    repeats = np.zeros(patterns.shape[1])
    residual = np.append(0.0, histogram[1:])
    for _ in range(_MAX_PASSES):
        neg_gradient = np.where(repeats > 0, 0, residual[patterns].sum(axis=0))
        candidates = np.flatnonzero(neg_gradient > 0.5)
        if len(candidates) == 0:
            break
        ranked = candidates[np.argsort(-neg_gradient[candidates], kind="stable")]
        best_rank = np.full(len(histogram), len(ranked))
        for lengths in patterns[:, ranked]:
            np.minimum.at(best_rank, lengths, np.arange(len(ranked)))
        working_set = np.union1d(
            np.flatnonzero(repeats), ranked[best_rank[best_rank < len(ranked)]]
        )
        repeats[working_set] = _projected_gradient_descent(
            patterns[:, working_set].astype(np.intp), histogram, repeats[working_set]
        )
        residual = _compute_residual(
            patterns[:, working_set], histogram, repeats[working_set]
        )
    return repeats


def _compute_residual(
    patterns: np.ndarray, histogram: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    residual = histogram - sum(
        np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
    )
    residual[0] = 0
    return residual


def _projected_gradient_descent(
    patterns: np.ndarray, histogram: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """Run Nesterov-accelerated descent. Step sizes are the inverse Gram matrix row sums, which are always stable."""
    gram_row_sums = -_compute_residual(
        patterns, np.zeros(len(histogram)), np.ones(len(repeats))
    )[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(_STEPS_PER_PASS):
        updated = np.maximum(
            lookahead
            + _compute_residual(patterns, histogram, lookahead)[patterns].sum(axis=0)
            / gram_row_sums,
            0,
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def _best_fit_decreasing(histogram: list[int]) -> list[tuple[Pattern, int]]:
    """Pack pieces, longest first, into the fullest sequence they fit. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Pattern, int]] = []
    for length in range(capacity, 0, -1):
        n_pieces = histogram[length]
        while n_pieces:
            bin_idx = bisect_left(bins, (length,))
            free_space, pattern, count = (
                bins.pop(bin_idx) if bin_idx < len(bins) else (capacity, (), n_pieces)
            )
            copies = min(free_space // length, n_pieces)
            n_filled = min(count, n_pieces // copies)
            insort(
                bins,
                (free_space - copies * length, (*pattern, (length, copies)), n_filled),
            )
            if pattern and count > n_filled:
                insort(bins, (free_space, pattern, count - n_filled))
            n_pieces -= n_filled * copies
    return [(pattern, count) for _, pattern, count in bins]
