"""One-bit quantization of randomly rotated unit vectors, with unbiased inner product estimates and standard errors.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound", 2024. A vector's
code holds the signs of its rotated coordinates, and its correction factor is the inner product of the code and the
vector. Dividing the code by the factor gives the vector plus an orthogonal error with a uniformly random direction.
The paper compares a code with an unquantized query. Here both sides are quantized, so each vector is encoded under two
independent rotations: comparing codes from different rotations keeps the estimate unbiased.
"""

from __future__ import annotations

import numpy as np

MIN_CODE_BITS = 128


class Quantizer:
    """Quantizes vectors of one dimension under two rotations. Short vectors are zero-padded to get longer codes."""

    def __init__(
        self, dimension: int, seed: int, min_bits: int = MIN_CODE_BITS
    ) -> None:
        self.dimension = dimension
        self.bits = -(-max(dimension, min_bits) // 64) * 64
        rng = np.random.default_rng([seed, dimension])
        q, r = np.linalg.qr(rng.standard_normal((2, self.bits, dimension)))
        # A positive diagonal makes QR unique, so every machine gets the same uniformly distributed rotations.
        self._rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]
        self._back = (self._rotations / np.sqrt(self.bits)).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of packed bits and a row of two correction factors for each unit vector."""
        rotated = (unit_vectors @ self._rotations.transpose(0, 2, 1)).transpose(1, 0, 2)
        factors = np.abs(rotated).sum(axis=2) / np.sqrt(self.bits)
        return np.packbits(rotated > 0, axis=2).reshape(
            len(unit_vectors), -1
        ), factors.astype("<f4")

    def decode(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return two independent unbiased estimates of each vector, with shape (vectors, 2, dimension)."""
        signs = (
            np.unpackbits(codes, axis=1).reshape(-1, 2, self.bits).transpose(1, 0, 2)
            * np.float32(2)
            - 1
        )
        return (signs @ self._back).transpose(1, 0, 2) / factors[:, :, None]


def estimate_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return unbiased estimates of the pairwise inner products between two sets of decoded vectors."""
    return (left.reshape(len(left), -1) / 2) @ right[:, ::-1].reshape(len(right), -1).T


def squared_error_norms(decoded: np.ndarray) -> np.ndarray:
    """Return the squared norm of the quantization error for both estimates of each decoded vector."""
    return np.maximum(np.einsum("vrd,vrd->vr", decoded, decoded) - 1, 0)


def standard_errors(
    left: np.ndarray, right: np.ndarray, dimension: int, product: float | np.ndarray
) -> np.ndarray:
    """Return the standard errors of ``estimate_products``, assuming the true inner product is ``product``.

    ``left`` and ``right`` are outputs of ``squared_error_norms``.
    """
    # Variance comes from each error times the other vector's orthogonal component, plus the product of the two errors.
    variances = (1 - product**2) * (
        left.sum(axis=1)[:, None] + right.sum(axis=1)
    ) + left @ right[:, ::-1].T
    return np.sqrt(np.maximum(variances, 0) / (4 * max(dimension - 1, 1)))
