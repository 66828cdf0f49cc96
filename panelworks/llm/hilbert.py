"""Hilbert curve sort keys in any number of dimensions (Skilling, "Programming the Hilbert curve", 2004).

The curve visits every grid cell and only steps between adjacent cells, so it preserves locality: points that are close
in Hilbert order have a small bounding box.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Target key size in bits, split across dimensions. Bits per dimension are clamped to the range below.
KEY_BITS = 256
LEAST_BITS, MOST_BITS = 2, 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Encode each row of coordinates below ``2 ** bits`` as a row of bytes that sorts in Hilbert order."""
    axes = np.array(cells.T, np.uint16, order="C")
    level_masks = [np.uint16(1 << bit) for bit in range(bits - 1, 0, -1)]
    # From most to least significant, each bit determines whether the lower bits are swapped or inverted.
    for level_mask in level_masks:
        low_mask = level_mask - np.uint16(1)
        for axis in axes:
            is_set = (axis & level_mask) > 0
            swap_mask = (axes[0] ^ axis) & low_mask * ~is_set
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(cells), np.uint16)
    for level_mask in level_masks:
        flip_mask ^= (level_mask - np.uint16(1)) * ((axes[-1] & level_mask) > 0)
    axes ^= flip_mask
    interleaved_bits = np.vstack(
        [(axes >> bit & 1).astype(np.uint8) for bit in reversed(range(bits))]
    )
    return np.ascontiguousarray(np.packbits(interleaved_bits, axis=0).T)


@dataclass(frozen=True, eq=False)
class Grid:
    """A hypercube grid with its origin at ``corner``. Out-of-bounds points are clamped to the nearest cell.

    All dimensions share the same ``width``, so low-variance dimensions have the least influence on the sort order.
    """

    corner: np.ndarray
    width: float

    def keys(self, points: np.ndarray) -> np.ndarray:
        bits = min(max(KEY_BITS // len(self.corner), LEAST_BITS), MOST_BITS)
        cells = np.floor((points - self.corner) * (2**bits / self.width))
        return hilbert_keys(cells.clip(0, 2**bits - 1), bits)
