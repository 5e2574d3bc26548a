"""Plan sequence packing from a length histogram, whose size is independent of the corpus size.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate the patterns of a
few lengths that fill a sequence exactly, fit their repeat counts to the histogram by non-negative least squares,
round the counts, and pack the remaining pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PRICING_ROUNDS = 12
_GRADIENT_STEPS = 120


class SequenceLayout(NamedTuple):
    """A layout shared by ``sequences`` sequences. ``lengths`` maps each piece length to its count per sequence."""

    sequences: int
    lengths: Counter


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill a sequence exactly.

    Each column is one pattern, and 0 marks an unused slot.
    """
    capacity = len(histogram) - 1
    is_usable = np.concatenate([[True], histogram[1:] > 0])
    short, middle = np.meshgrid(
        *(np.flatnonzero(is_usable[: capacity // divisor + 1]) for divisor in (3, 2))
    )
    long = capacity - short - middle
    is_valid = (short <= middle) & (middle <= long) & is_usable[long]
    return np.stack([long[is_valid], middle[is_valid], short[is_valid]])


def _places(patterns: np.ndarray, repeats: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the number of slots per length that the patterns provide at the given repeat counts."""
    return np.bincount(patterns.ravel(), np.tile(repeats, len(patterns)), num_bins)


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaling each pattern's step size by a bound on its curvature."""
    step_size = 1 / (
        weights * _places(patterns, np.ones(len(repeats)), len(histogram))
    )[patterns].sum(axis=0)
    lookahead = repeats
    for iteration in range(_GRADIENT_STEPS):
        weighted_residual = weights * (
            histogram - _places(patterns, lookahead, len(histogram))
        )
        previous = repeats
        repeats = np.maximum(
            lookahead + step_size * weighted_residual[patterns].sum(axis=0), 0
        )
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the length-weighted squared error.

    Only a working set of patterns is fitted in each round. Every length that is still short of slots adds the
    pattern with the steepest descent. This keeps the solution sparse, which limits rounding error.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    repeats = np.zeros(patterns.shape[1])
    tie_break_rng = np.random.default_rng(0)
    for _ in range(_PRICING_ROUNDS):
        residual = histogram - _places(patterns, repeats, len(histogram))
        gain = (weights * residual)[patterns].sum(axis=0)
        # A pattern's repeat count is limited by the smallest residual among its lengths.
        gain *= np.where(weights > 0, np.maximum(residual, 0.01), np.inf)[patterns].min(
            axis=0
        )
        gain *= tie_break_rng.uniform(0.5, 1, len(gain))
        max_gain = np.zeros(len(histogram))
        np.maximum.at(max_gain, patterns.ravel(), np.tile(gain, len(patterns)))
        working_set = np.flatnonzero(
            (repeats > 0) | (gain > 0) & (gain == max_gain[patterns]).any(axis=0)
        )
        repeats[working_set] = _projected_gradient_descent(
            patterns[:, working_set], repeats[working_set], histogram, weights
        )
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[SequenceLayout]:
    """Run best-fit decreasing bin packing, assigning groups of equal-length pieces to groups of identical bins."""
    capacity = len(histogram) - 1
    bins_by_space: list[tuple[int, int, tuple]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_idx = bisect_left(bins_by_space, (length,))
            free_space, num_bins, contents = (
                bins_by_space.pop(best_idx)
                if best_idx < len(bins_by_space)
                else (capacity, remaining, ())
            )
            per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            insort(
                bins_by_space,
                (
                    free_space - per_bin * length,
                    num_filled,
                    (*contents, (length, per_bin)),
                ),
            )
            if contents and num_filled < num_bins:
                insort(bins_by_space, (free_space, num_bins - num_filled, contents))
            remaining -= num_filled * per_bin
    return [
        SequenceLayout(num_sequences, Counter(dict(contents)))
        for _, num_sequences, contents in bins_by_space
    ]


def _layouts_from_patterns(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Iterator[SequenceLayout]:
    """Apply each pattern up to its rounded repeat count, limited by the available pieces, then pack the remainder."""
    remaining = histogram.copy()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        length_counts = Counter(filter(None, patterns[:, index].tolist()))
        num_sequences = int(
            min(
                repeats[index],
                *(remaining[length] // count for length, count in length_counts.items())
            )
        )
        for length, count in length_counts.items():
            remaining[length] -= num_sequences * count
        if num_sequences:
            yield SequenceLayout(num_sequences, length_counts)
    yield from best_fit_decreasing(remaining)


def plan_sequences(histogram: np.ndarray) -> list[SequenceLayout]:
    """Return layouts with exactly one slot per piece.

    ``histogram[n]`` is the number of pieces of length ``n``, up to the capacity. The fitted counts are rounded both
    down and to the nearest integer, and the plan with fewer sequences is returned.
    """
    patterns = enumerate_exact_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    plans = (
        list(_layouts_from_patterns(patterns, round_fn(repeats), histogram))
        for round_fn in (np.floor, np.rint)
    )
    return min(plans, key=lambda plan: sum(layout.sequences for layout in plan))
