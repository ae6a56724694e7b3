"""Exact integer matrix multiplication with Strassen's algorithm (1969): seven half-size products instead of eight."""

from __future__ import annotations

import numpy as np

# Recursion cutoff. With a dimension this small, direct multiplication is cheaper than the additions of another split.
LEAF_SIZE = 16


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for 64-bit integer matrices of any shape.

    Integer arithmetic wraps around on overflow, so every result entry that fits in 64 bits is exact, even if
    intermediate sums overflow.
    """
    (n_rows, n_inner), n_columns = left.shape, right.shape[1]
    if min(n_rows, n_inner, n_columns) <= leaf_size:
        return np.einsum("ik,kj->ij", left, right)
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    product = np.empty((2 * len(a11), 2 * b11.shape[1]), np.int64)
    c11, c12, c21, c22 = _split_quadrants(product)

    m1 = multiply(a11 + a22, b11 + b22, leaf_size)
    m2 = multiply(a21 + a22, b11, leaf_size)
    m3 = multiply(a11, b12 - b22, leaf_size)
    m4 = multiply(a22, b21 - b11, leaf_size)
    m5 = multiply(a11 + a12, b22, leaf_size)
    m6 = multiply(a21 - a11, b11 + b12, leaf_size)
    m7 = multiply(a12 - a22, b21 + b22, leaf_size)
    np.add(m1 + m4 - m5, m7, out=c11)
    np.add(m3, m5, out=c12)
    np.add(m2, m4, out=c21)
    np.add(m1 - m2 + m3, m6, out=c22)
    return product[:n_rows, :n_columns]


def multiply_bounded(left: np.ndarray, right: np.ndarray, bound: int) -> np.ndarray:
    """Like :func:`multiply`, for a product whose entries are at most ``bound`` (below 2 ** 62) in absolute value.

    Several rows of ``left`` are bit-packed into the lanes of a single row. The product is linear in those rows, so its
    entries end up in the same lanes, and one multiplication does the work of several. Intermediate sums may overflow
    into the next lane, but those carries cancel exactly.
    """
    (n_rows, n_inner), n_bits = left.shape, (2 * bound + 1).bit_length()
    n_lanes = 63 // n_bits
    n_packed_rows = -(-n_rows // n_lanes)
    shifts = n_bits * np.arange(n_lanes)[:, None, None]
    lanes = np.pad(left, [(0, n_lanes * n_packed_rows - n_rows), (0, 0)]).reshape(
        n_lanes, n_packed_rows, n_inner
    )
    # Add the bound as a bias so that no entry is negative and borrows from the next higher lane.
    product = (
        multiply((lanes << shifts).sum(axis=0), right) + (bound << shifts).sum()
    ) >> shifts
    product &= (1 << n_bits) - 1
    product -= bound
    return product.reshape(n_lanes * n_packed_rows, right.shape[1])[:n_rows]


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the four quadrants in row-major order, zero-padding odd dimensions first."""
    height, width = ((dim + 1) // 2 for dim in matrix.shape)
    if matrix.shape != (2 * height, 2 * width):
        matrix = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    return (
        matrix[:height, :width],
        matrix[:height, width:],
        matrix[height:, :width],
        matrix[height:, width:],
    )
