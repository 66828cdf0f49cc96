"""Linear models over hashed features: sparse feature matrices, scoring, and optimizers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelworks.llm.arrays import offsets_from_sizes, list_sums, run_starts

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
FEATURE_COLUMNS = {"slots": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
LBFGS_HISTORY_SIZE = 10
GRADIENT_TOLERANCE = 1e-5


class SparseFeatures(NamedTuple):
    """A CSR-style matrix with one row per text: flat feature indices (``slots``), ``values``, and per-row ``sizes``."""

    slots: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def count(
        cls, num_texts: int, feature_groups: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> SparseFeatures:
        """Count feature occurrences per text. Each group holds the row index and 64-bit hash of every occurrence."""
        shift = np.uint64(64 - FEATURE_BITS)
        group_keys = [
            row_indices << FEATURE_BITS | (hashes >> shift).view(np.int64)
            for row_indices, hashes in feature_groups
        ]
        keys = np.sort(
            np.concatenate(group_keys).astype(
                np.min_scalar_type(num_texts << FEATURE_BITS)
            )
        )
        first_indices = np.flatnonzero(run_starts(keys))
        unique_keys = keys[first_indices].astype(np.int64)
        sizes = np.diff(
            np.searchsorted(unique_keys, np.arange(num_texts + 1) << FEATURE_BITS)
        )
        return cls(
            unique_keys & (FEATURES - 1),
            np.diff(first_indices, append=len(keys)),
            sizes,
        )

    @classmethod
    def from_columns(cls, table: pa.Table) -> SparseFeatures:
        slots, values = (
            pc.list_flatten(table[name]).to_numpy() for name in FEATURE_COLUMNS
        )
        return cls(
            slots.astype(np.intp),
            values,
            pc.list_value_length(table["slots"]).to_numpy(),
        )

    def to_columns(self) -> dict[str, pa.Array]:
        offsets = offsets_from_sizes(self.sizes)
        return {
            name: pa.LargeListArray.from_arrays(offsets, getattr(self, name))
            for name in FEATURE_COLUMNS
        }

    def beside(self, other: SparseFeatures) -> SparseFeatures:
        """Concatenate each row's entries with those of the corresponding row in ``other``."""
        row_ends = np.repeat(np.cumsum(self.sizes), other.sizes)
        slots = np.insert(self.slots, row_ends, other.slots)
        values = np.insert(self.values, row_ends, other.values)
        return SparseFeatures(
            slots, values.astype(np.float32), self.sizes + other.sizes
        )

    def renumbered(self, slot_index: np.ndarray) -> SparseFeatures:
        """Remap slots using a lookup table from ``build_slot_index``, dropping unmapped slots."""
        remapped = slot_index[self.slots]
        valid_indices = np.flatnonzero(remapped >= 0)
        return SparseFeatures(
            remapped[valid_indices],
            self.values[valid_indices],
            np.diff(np.searchsorted(valid_indices, offsets_from_sizes(self.sizes))),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return list_sums(
            weights[self.slots] * self.values, offsets_from_sizes(self.sizes)
        )

    def weighted_sum(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        return np.bincount(
            self.slots, np.repeat(row_weights, self.sizes) * self.values, num_features
        )


class LinearScorer(NamedTuple):
    """A linear model with ``weights`` for the ``slots`` in use: at most ``FEATURES``, regardless of corpus size."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def start(self) -> Callable[[SparseFeatures], np.ndarray]:
        """Return a function that maps features to scores between 0 and 1."""
        weights = np.zeros(FEATURES, np.float32)
        weights[self.slots] = self.weights
        return lambda features: sigmoid(features.times(weights) + self.bias)


def build_slot_index(slots: np.ndarray) -> np.ndarray:
    """Build a lookup table from every feature slot to its index in ``slots``, or -1 if absent."""
    slot_index = np.full(FEATURES, -1)
    slot_index[slots] = np.arange(len(slots))
    return slot_index


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins.astype(np.float64)))


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize a smooth convex ``objective`` with L-BFGS. The objective must return its value and gradient."""
    params, (loss, grad), history = (
        initial_params,
        objective(initial_params),
        deque(maxlen=LBFGS_HISTORY_SIZE),
    )
    for _ in range(steps):
        if np.abs(grad).max() < GRADIENT_TOLERANCE:
            break
        direction, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * grad @ direction:
            direction /= 2
        if direction @ (trial[1] - grad) > 0:
            history.append((direction, trial[1] - grad))
        params, (loss, grad) = params + direction, trial
    return params


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015), for gradients with no smooth objective. ``learning_rate`` decays linearly to 0."""
    params = initial_params.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        params -= (
            learning_rate
            * (1 - step / (steps + 1))
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return params
