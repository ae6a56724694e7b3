"""Hilbert curve indexing, based on Skilling (2004), "Programming the Hilbert curve"."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells`` in a grid with ``2 ** bits`` cells per dimension.

    Consecutive indices map to adjacent cells, so points with close keys are close in space.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("A key must fit into 63 bits.")
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(in_upper_half, low_bits_mask, swap_mask)
            axis ^= swap_mask

    # After each sub-cube is rotated and reflected, the interleaved bits are the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
