"""Locality-sensitive hashing (LSH) for unit vectors, including anisotropic embeddings.

Real embeddings often share a dominant direction, so hashing them relative to the origin puts them all in a few buckets.
A cosine threshold is equivalent to a distance threshold, which is translation invariant. Vectors are therefore hashed
by their direction from a centre near their mean, with the centre and the number of hash tables fitted on a sample.

A bucket id concatenates one or more cross-polytope hashes, each encoding the nearest random axis and the sign of the
projection onto it (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015). This separates similar
pairs less often than hyperplane LSH does.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, field

import numpy as np

LEAST_BITS, MOST_BITS = 3, 31
# Bits per cross-polytope hash: 128 axes with two signs each.
CHOICE_BITS = 8
# Scaling unit vectors by this and rounding makes float32 dot products exact, so every task computes the same buckets.
GRID_SCALE = 2048
# Candidate centres, as fractions of the mean vector. None lies on the unit sphere, so residuals are never zero.
SHIFTS = (0.0, 0.5, 0.8, 0.99)
ANGLES = np.pi * np.linspace(0, 1, 25) ** 2
SIMULATED_TABLES, SIMULATED_PAIRS = 8, 256
# Plans that need at least this many hash tables are rejected.
TABLE_COUNT_LIMIT = 1 << 14


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    return np.rint(unit_vectors * GRID_SCALE).astype(np.float32)


def _choice_sizes(bits: int) -> list[int]:
    return [min(CHOICE_BITS, bits - offset) for offset in range(0, bits, CHOICE_BITS)]


def _cross_polytope_hash(projections: np.ndarray, bits: int) -> np.ndarray:
    """Hash each row to ``bits`` bits: the nearest of the first ``2 ** (bits - 1)`` axes and the projection's sign."""
    nearest = np.abs(projections[:, : 1 << bits - 1]).argmax(axis=1)
    return 2 * nearest + (projections[np.arange(len(nearest)), nearest] > 0)


@dataclass
class BucketPlan:
    """LSH parameters: ``tables`` independent hash tables of 2 ** ``bits`` buckets, over residuals from ``centre``.

    ``spread`` is the median squared distance from the centre. By default all vectors share one bucket.
    """

    centre: np.ndarray
    tables: int = 1
    bits: int = 0
    spread: float = 1.0
    seed: int = 0
    _axes: dict[int, list[np.ndarray]] = field(
        default_factory=dict, init=False, repr=False
    )

    def residuals(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's direction and distance from the centre."""
        distances = np.linalg.norm(unit_vectors - self.centre, axis=1)
        return (unit_vectors - self.centre) / distances[:, None], distances

    def buckets(self, directions: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket id of each direction in the given hash table."""
        hash_sizes = _choice_sizes(self.bits)
        dimension = len(self.centre)
        if table not in self._axes:
            rng = np.random.default_rng([self.seed, dimension, 1, table])
            random_axes = (
                rng.standard_normal((1 << size - 1, dimension)) for size in hash_sizes
            )
            self._axes[table] = [_quantize(_normalize(axes)).T for axes in random_axes]
        quantized = _quantize(directions)
        buckets = np.zeros(len(directions), np.int64)
        for size, axes in zip(hash_sizes, self._axes[table]):
            buckets = buckets << size | _cross_polytope_hash(quantized @ axes, size)
        return buckets.astype(np.int32)


def _simulate_collision_probabilities(
    dimension: int, seed: int
) -> dict[int, np.ndarray]:
    """Estimate the collision probability at each of ``ANGLES`` for every hash size by Monte Carlo simulation."""
    rng = np.random.default_rng([seed, dimension, 2])
    dimension = max(dimension, 2)
    base, other = _normalize(
        rng.standard_normal((2, SIMULATED_TABLES, SIMULATED_PAIRS, dimension))
    )
    orthogonal = _normalize(other - (other * base).sum(axis=-1, keepdims=True) * base)
    axes = _normalize(
        rng.standard_normal((SIMULATED_TABLES, 1 << CHOICE_BITS - 1, dimension))
    ).transpose(0, 2, 1)
    base_proj, orthogonal_proj = (
        np.concatenate(vectors @ axes).astype(np.float32)
        for vectors in (base, orthogonal)
    )
    rotated = [
        base_proj * np.cos(angle) + orthogonal_proj * np.sin(angle)
        for angle in ANGLES.astype(np.float32)
    ]
    collision_probs = {}
    for size in range(1, CHOICE_BITS + 1):
        hashes = np.array(
            [_cross_polytope_hash(projections, size) for projections in rotated]
        )
        collision_probs[size] = (hashes == hashes[0]).mean(axis=1)
    return collision_probs


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _tables_needed(collision_probs: np.ndarray, miss_rate: float) -> int:
    """Return the minimum table count that meets ``miss_rate`` on average, given per-table collision probabilities."""
    return bisect_left(
        range(TABLE_COUNT_LIMIT),
        True,
        lo=1,
        key=lambda n: np.mean((1 - collision_probs) ** n) <= miss_rate,
    )


def plan_buckets(
    sample: np.ndarray,
    n_vectors: float,
    threshold: float,
    miss_rate: float,
    bucket_rows: int,
    seed: int = 0,
) -> BucketPlan:
    """Return the lowest-cost LSH plan for ``n_vectors`` vectors distributed like the unit vectors in ``sample``.

    ``miss_rate`` is the target false negative rate, assuming each sampled vector has a neighbour at cosine similarity
    ``threshold`` and at the same distance from the centre. A plan's cost is its table count, multiplied by the factor
    by which a vector's expected below-threshold collisions per bucket exceed ``bucket_rows``.
    """
    probs_by_size = _simulate_collision_probabilities(sample.shape[1], seed)
    mean = sample.mean(axis=0)
    left, right = np.random.default_rng(seed).integers(
        len(sample), size=(2, 4 * len(sample))
    )
    cosines = (sample @ sample.T)[left, right]
    best_plan = BucketPlan(0 * mean)
    best_cost = np.inf
    for shift in SHIFTS:
        squared_norms = ((sample - shift * mean) ** 2).sum(axis=1)
        products = (squared_norms[left] + squared_norms[right]) / 2 - (1 - cosines)
        match_angles = _angles(1 - (1 - threshold) / squared_norms)
        non_match_angles = _angles(
            products / np.sqrt(squared_norms[left] * squared_norms[right])
        )[cosines < threshold]
        for bits in range(LEAST_BITS, MOST_BITS + 1):
            # Collision probability decays roughly exponentially with the angle, so interpolate in log space.
            log_probs = sum(
                np.log(np.maximum(probs_by_size[size], 1e-4))
                for size in _choice_sizes(bits)
            )
            n_tables = _tables_needed(
                np.exp(np.interp(match_angles, ANGLES, log_probs)), miss_rate
            )
            if n_tables >= min(best_cost, TABLE_COUNT_LIMIT):
                break
            false_positives = (
                n_vectors
                * np.exp(np.interp(non_match_angles, ANGLES, log_probs)).sum()
                / len(cosines)
            )
            if (cost := n_tables * max(false_positives / bucket_rows, 1)) < best_cost:
                best_plan = BucketPlan(
                    shift * mean, n_tables, bits, float(np.median(squared_norms)), seed
                )
                best_cost = cost
    return best_plan
