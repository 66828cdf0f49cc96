"""Plan sequence packing patterns from a histogram of item lengths.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The cost depends on the sequence capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

# Stop fitting when no pattern would reduce the weighted residual by this many items, as rounding error is larger.
MIN_GAIN = 0.05
# Gains below this fraction of the largest count may be floating-point error.
TOLERANCE = 1e-9
STEPS_PER_LENGTH = 20
MAX_PENDING_UPDATES = 32
# The pattern count is quadratic in the number of lengths. Above this limit, the rarest fall back to best-fit packing.
MOST_FITTED_LENGTHS = 1024


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all patterns of up to three observed lengths that exactly fill a sequence, longest first and zero-padded."""
    capacity = len(histogram) - 1
    is_usable = np.append(True, histogram[1:] > 0)
    first, second = np.meshgrid(
        np.flatnonzero(is_usable), np.flatnonzero(is_usable), indexing="ij"
    )
    third = capacity - first - second
    is_descending = (first >= second) & (second >= third) & (third >= 0)
    patterns = np.column_stack(
        [first[is_descending], second[is_descending], third[is_descending]]
    )
    return patterns[is_usable[patterns[:, 2]]][::-1]


class _IncrementalLeastSquares:
    """Maintains the unconstrained least-squares solution ``repeats`` as ``patterns`` are added and removed.

    Adding or removing a pattern is a rank-one update to the inverse Gram matrix. Updates are buffered and applied in
    batches, which is many times faster than applying them individually.
    """

    def __init__(self, weights: np.ndarray) -> None:
        size = len(weights)
        self.weights = weights
        self.patterns = np.zeros((size, 3), int)
        self.repeats = np.zeros(size)
        self._inverse = np.zeros((size, size))
        self._changes = np.zeros((MAX_PENDING_UPDATES, size))
        self._factors = np.zeros(MAX_PENDING_UPDATES)
        self._pending = 0

    def _inverse_times(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        correction = (
            self._changes[:, indices] @ values * self._factors
        ) @ self._changes
        return np.where(
            self.patterns[:, 0] > 0, values @ self._inverse[indices] + correction, 0
        )

    def _change_inverse(self, update: np.ndarray, factor: float) -> None:
        self._changes[self._pending], self._factors[self._pending] = update, factor
        self._pending = (self._pending + 1) % MAX_PENDING_UPDATES
        if not self._pending:
            self._inverse += (self._changes.T * self._factors) @ self._changes
            self._factors[:] = 0

    def misfit(self, histogram: np.ndarray) -> np.ndarray:
        fitted_counts = np.bincount(
            self.patterns.ravel(), np.repeat(self.repeats, 3), len(histogram)
        )
        return self.weights * (histogram - fitted_counts)

    def add(self, pattern: np.ndarray, gain: float) -> None:
        weighted_counts = self.weights * np.bincount(
            pattern, minlength=len(self.weights)
        )
        gram_column = weighted_counts[self.patterns].sum(axis=1)
        update = self._inverse_times(
            np.flatnonzero(gram_column), gram_column[gram_column != 0]
        )
        schur_complement = weighted_counts[pattern].sum() - gram_column @ update
        free_slot = self.patterns[:, 0].argmin()
        self.patterns[free_slot], update[free_slot] = pattern, -1
        self.repeats -= update * gain / schur_complement
        self._change_inverse(update, 1 / schur_complement)

    def remove(self, place: int) -> None:
        update = self._inverse_times(np.array([place]), np.ones(1))
        self.repeats -= update * self.repeats[place] / update[place]
        self.patterns[place] = self.repeats[place] = 0
        self._change_inverse(update, -1 / update[place])


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select patterns and fit their fractional repeat counts using the Lawson-Hanson active-set method.

    Residuals are weighted by length because short leftover items are easier to pack than long ones. The solution has no
    more patterns than there are distinct lengths, so little is lost when the repeat counts are rounded.
    """
    lengths = np.unique(np.append(patterns, 0))
    solver = _IncrementalLeastSquares(lengths / (len(histogram) - 1))
    patterns = np.searchsorted(lengths, patterns)
    histogram = histogram[lengths]
    first, second, third = np.ascontiguousarray(patterns.T)
    for _ in range(STEPS_PER_LENGTH * len(histogram)):
        residual = solver.misfit(histogram)
        gains = residual.take(first) + residual.take(second) + residual.take(third)
        if gains.max(initial=0) < max(MIN_GAIN, TOLERANCE * histogram.max()):
            break
        feasible = solver.repeats.copy()
        solver.add(patterns[gains.argmax()], gains.max())
        while len(negative_idx := np.flatnonzero(solver.repeats < 0)):
            step_sizes = feasible[negative_idx] / (
                feasible[negative_idx] - solver.repeats[negative_idx]
            )
            feasible = np.maximum(
                feasible + step_sizes.min() * (solver.repeats - feasible), 0
            )
            solver.remove(negative_idx[step_sizes.argmin()])
    return (
        lengths[solver.patterns[solver.repeats > 0]],
        solver.repeats[solver.repeats > 0],
    )


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Counter, np.ndarray]:
    """Return integer repeat counts capped by the available items, and the histogram of the remaining items."""
    plan, remaining = Counter(), histogram.copy()
    longest_first = np.argsort(-patterns[:, 0], kind="stable")
    for target_counts in (np.floor(repeats), np.rint(repeats) - np.floor(repeats)):
        for idx in longest_first:
            pattern = tuple(int(length) for length in patterns[idx] if length)
            count = int(
                min(
                    target_counts[idx],
                    *(remaining[length] // pattern.count(length) for length in pattern),
                )
            )
            np.subtract.at(remaining, list(pattern), count)
            plan[pattern] += count
    return +plan, remaining


def best_fit_decreasing(histogram: np.ndarray) -> Counter:
    """Pack items longest first into the fullest sequence they fit in. Identical sequences are filled as a group."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, Pattern, int]] = [(capacity, (), int(histogram.sum()))]
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space, pattern, count = groups.pop(bisect_left(groups, (length,)))
            items_per_seq = min(free_space // length, remaining)
            n_filled = min(count, remaining // items_per_seq)
            insort(
                groups,
                (
                    free_space - items_per_seq * length,
                    pattern + (length,) * items_per_seq,
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(groups, (free_space, pattern, count - n_filled))
            remaining -= items_per_seq * n_filled
    plan = Counter()
    for _, pattern, count in groups:
        plan[pattern] += count
    del plan[()]
    return plan


def plan_patterns(histogram: np.ndarray) -> dict[Pattern, int]:
    """Return the number of sequences to build per pattern so that every item is packed exactly once.

    ``histogram[n]`` is the number of items of length ``n``, up to the sequence capacity; index 0 is unused. Lengths
    are never rounded.
    """
    top_histogram = histogram.copy()
    top_histogram[
        np.argsort(-histogram * np.arange(len(histogram)), kind="stable")[
            MOST_FITTED_LENGTHS:
        ]
    ] = 0
    fitted_plan, remaining = round_repeats(
        *fit_repeats(enumerate_exact_patterns(top_histogram), top_histogram), histogram
    )
    return dict(
        sorted((fitted_plan + best_fit_decreasing(remaining)).items(), reverse=True)
    )
