"""Longest common extension (LCE) queries on a sequence, using a difference-cover sample of its suffixes.

Based on Burkhardt and Kärkkäinen (2003), and Puglisi and Turpin (2008). Only suffixes that start in the cover, about
a fifth, are sorted. Any two positions are both sampled after a common shift of less than ``MODULUS``. Symbols up to
that shift are compared directly, and the rest is a range minimum query on the longest common prefix (LCP) array.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every residue modulo 31 is the difference of two of its elements.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_IS_SAMPLED = np.isin(
    np.add.outer(range(MODULUS), range(MODULUS)) % MODULUS, DIFFERENCE_COVER
)
# The smallest shift after which two positions are both sampled, indexed by their residues.
_STEPS_TO_SAMPLES = (_IS_SAMPLED[:, None] & _IS_SAMPLED).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, range(MODULUS))


class LceIndex:
    """An index for batched LCE queries on a sequence of non-negative 32-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        n_periods = len(symbols) // MODULUS + 2
        # Pad with unique negative sentinels so that comparisons need no bounds checks.
        padding = -1 - np.arange((n_periods + 1) * MODULUS - len(symbols))
        self._symbols = np.concatenate([symbols, padding], dtype=np.int32)
        sample_positions = np.add.outer(
            np.arange(n_periods) * MODULUS, DIFFERENCE_COVER
        ).ravel()
        prefixes = sliding_window_view(self._symbols, MODULUS)[sample_positions]
        rank_levels = _rank_by_prefix_doubling(prefixes)
        self._ranks = rank_levels[-1]
        self._minima = _build_sparse_table(_build_lcp_array(prefixes, rank_levels))

    def lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions. The two positions of a pair must differ."""
        shifts = _STEPS_TO_SAMPLES[first % MODULUS, second % MODULUS]
        lengths = np.zeros(len(first), np.int64)
        pending = np.flatnonzero(shifts)
        while len(pending):
            n_matched = lengths[pending]
            pending = pending[
                self._symbols[first[pending] + n_matched]
                == self._symbols[second[pending] + n_matched]
            ]
            lengths[pending] += 1
            pending = pending[lengths[pending] < shifts[pending]]

        aligned = np.flatnonzero(lengths == shifts)
        low, high = np.sort(
            [
                self._rank_at(positions[aligned] + shifts[aligned])
                for positions in (first, second)
            ],
            axis=0,
        )
        level = np.frexp(high - low)[1] - 1
        lengths[aligned] += np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return lengths

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        period, residue = np.divmod(positions, MODULUS)
        return self._ranks[period * len(DIFFERENCE_COVER) + _COVER_INDEX[residue]]


def _rank_by_prefix_doubling(prefixes: np.ndarray) -> list[np.ndarray]:
    """Rank the sampled suffixes by their first ``MODULUS * 2 ** k`` symbols at each level ``k``, until no ties remain.

    A sampled position plus a multiple of ``MODULUS`` is also sampled, so each level is derived from pairs of ranks in
    the previous one. Symbols are compared by their raw bytes, since any consistent order works.
    """
    keys = prefixes.view(f"S{prefixes[0].nbytes}").ravel()
    rank_levels = []
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        rank_levels.append(ranks.astype(np.int32))
        if len(unique_keys) == len(ranks):
            return rank_levels
        offset = len(DIFFERENCE_COVER) << (len(rank_levels) - 1)
        keys = ranks << 32
        keys[:-offset] += ranks[offset:]


def _build_lcp_array(prefixes: np.ndarray, rank_levels: list[np.ndarray]) -> np.ndarray:
    """Return the longest common prefix length of each sampled suffix and its successor in sorted order."""
    order = rank_levels[-1].argsort()
    n_periods = np.zeros(len(order) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(rank_levels[:-1]))):
        offsets = n_periods * len(DIFFERENCE_COVER)
        n_periods += (
            ranks[order[:-1] + offsets] == ranks[order[1:] + offsets]
        ) * 2**level
    offsets = n_periods * len(DIFFERENCE_COVER)
    return n_periods * MODULUS + (
        prefixes[order[:-1] + offsets] != prefixes[order[1:] + offsets]
    ).argmax(axis=1)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table for range minimum queries: entry ``[k, i]`` is the minimum of ``values[i : i + 2 ** k]``."""
    minima = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(minima)):
        half = 1 << (level - 1)
        np.minimum(
            minima[level - 1, :-half],
            minima[level - 1, half:],
            out=minima[level, :-half],
        )
    return minima
