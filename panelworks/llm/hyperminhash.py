"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

Each shingle is hashed into a sketch bucket. The bucket's register stores its minimum hash in a floating-point style
encoding: the leading zero count plus the bits that follow. This takes 16 bits instead of 64, and equal registers still
imply equal minima apart from rare collisions, whose expected count the estimator subtracts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelworks.llm.arrays import (
    offsets_from_sizes,
    list_sums,
    mix64,
    owners_of,
    concat_ranges,
    run_starts,
)
from panelworks.llm.words import HASH_MULTIPLIER, Words

BUCKETS = 256
MANTISSA_BITS = 10
# Number of hash bits compared within a bucket, chosen so the value is exactly representable as a double.
VALUE_BITS = 53
EMPTY = 0


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, concatenated into a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray


def shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash each text's word n-grams after ASCII lowercasing. Non-empty texts shorter than a shingle produce one hash."""
    words = Words(texts, lower_case=True)
    counts = np.maximum(words.counts - shingle_size + 1, 0)
    short_idx = np.flatnonzero((counts == 0) & (words.counts > 0))
    word_hashes = words.hashes[
        concat_ranges(words.word_bounds[short_idx], words.counts[short_idx])
    ]
    short_hashes = list_sums(
        mix64(word_hashes + mix64(concat_ranges(0, words.counts[short_idx]))),
        offsets_from_sizes(words.counts[short_idx]),
    )
    hashes = np.insert(
        words.windows(shingle_size)[0],
        offsets_from_sizes(counts)[short_idx],
        short_hashes,
    )
    counts[short_idx] = 1
    offsets = offsets_from_sizes(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_mask = run_starts(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return ShingleSets(hashes[distinct_mask], list_sums(distinct_mask, offsets))


def fingerprints(sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit fingerprint of each set as two 64-bit halves."""
    offsets = offsets_from_sizes(sets.sizes)
    return list_sums(sets.hashes, offsets).view(np.int64), list_sums(
        mix64(sets.hashes), offsets
    ).view(np.int64)


def sketch(sets: ShingleSets) -> np.ndarray:
    """Build a row of ``BUCKETS`` registers per set. Each packs the leading zero count plus one, then the mantissa."""
    sentinel = np.uint64(1 << VALUE_BITS)
    min_hashes = np.full(len(sets.sizes) * BUCKETS, sentinel)
    bucket_idx = owners_of(sets.sizes) * BUCKETS + (
        sets.hashes & np.uint64(BUCKETS - 1)
    ).view(np.int64)
    np.minimum.at(
        min_hashes, bucket_idx, sets.hashes >> np.uint64(64 - VALUE_BITS) | np.uint64(1)
    )
    fraction, bit_length = np.frexp(min_hashes.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        ((VALUE_BITS + 1 - bit_length) << MANTISSA_BITS | mantissa)
        .astype("<u2")
        .reshape(-1, BUCKETS)
    )


def densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own pseudorandom probe order.

    Short texts leave most buckets empty, which would cause spurious matches. A densified register has the same match
    probability as any other (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    # rank[source, target] is a pseudorandom rank whose low bits encode the source bucket.
    rank = (
        mix64(np.arange(BUCKETS * BUCKETS)).astype(np.uint32).reshape(BUCKETS, BUCKETS)
    )
    rank = rank // BUCKETS * BUCKETS + np.arange(BUCKETS, dtype=np.uint32)[:, None]
    np.fill_diagonal(rank, np.arange(BUCKETS))
    dense = registers.copy()
    for row in np.flatnonzero(registers.any(axis=1) & ~registers.all(axis=1)):
        dense[row] = registers[row, rank[registers[row] != EMPTY].min(axis=0) % BUCKETS]
    return dense


def registers_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``max_miss_rate``."""
    valid_widths = [
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= max_miss_rate
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute a row of LSH keys per sketch by hashing each band's index and its ``band_width`` registers."""
    n_bands = BUCKETS // band_width
    bands = densify(registers)[:, : n_bands * band_width].reshape(
        -1, n_bands, band_width
    )
    keys = mix64(np.arange(n_bands))
    for idx in range(band_width):
        keys = keys * HASH_MULTIPLIER + bands[:, :, idx]
    return mix64(keys).view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate the number of register collisions between sketches of disjoint sets with the given sizes.

    A bucket's minimum is approximately exponentially distributed. Registers with the same leading zero count split a
    range into equal-width bins, so the collision probability is the bin width times the integral of the product of the
    two densities.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, VALUE_BITS - MANTISSA_BITS)
    tail_prob = np.exp(-(rate + other_rates) * lower_bounds)
    collision_prob = (
        lower_bounds
        / (1 << MANTISSA_BITS)
        * rate
        * other_rates
        / (rate + other_rates)
        * (tail_prob - tail_prob**2)
    )
    return BUCKETS * collision_prob.sum(axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-empty set's estimated Jaccard similarity to each other set, and the bucket count per estimate."""
    is_occupied = registers != EMPTY
    n_matching = np.count_nonzero((other_registers == registers) & is_occupied, axis=1)
    n_occupied = np.count_nonzero((other_registers != EMPTY) | is_occupied, axis=1)
    # Collisions can only occur in buckets whose minima differ.
    collisions = expected_collisions(size, other_sizes)
    return (
        np.maximum(n_matching - collisions, 0) / (n_occupied - collisions),
        n_occupied,
    )
