"""Vectorised top-k heaps, each keeping the highest-scoring candidates within its score window."""

from __future__ import annotations

import numpy as np

# Bound on score magnitude, so that the difference between any two scores fits in 64 bits.
SCORE_LIMIT = 1 << 61
# Sentinel score that excludes a candidate from every heap.
MASKED_SCORE = -SCORE_LIMIT - 1

_EMPTY_SLOT = np.iinfo(np.uint64).max
# If more than this fraction of a tile's scores pass the filter, extracting them is slower than scanning the full tile.
_NARROWING_THRESHOLD = 0.25


class WindowHeaps:
    """One heap of capacity ``size`` per anchor and window, ordered by descending score, then ascending id.

    Each heap is kept sorted and stores scores as distances below the window's upper bound. Distances are unsigned, so a
    score above the window wraps around and sorts last without a bounds check. Merging is associative and commutative,
    so candidates can be added in any order and across any number of tasks.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, size: int):
        """``lows`` and ``highs`` hold the inclusive window bounds, with a row per anchor and a column per window."""
        self._lows = lows
        self._highs = highs
        self._size = size
        self._distances = np.full((*highs.shape, size), _EMPTY_SLOT, np.uint64)
        self._ids = np.zeros((*highs.shape, size), np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the heaps from a score tile with a row per anchor and a column per id. ``ids`` must be ascending."""
        scores, ids = self._contenders(scores, ids)
        tile_heaps = WindowHeaps(self._lows, self._highs, self._size)
        anchors = np.arange(len(scores))
        for window, high in enumerate(self._highs.T):
            distances = (high[:, None] - scores).view(np.uint64)
            for rank in range(self._size):
                nearest = distances.argmin(axis=1)
                tile_heaps._distances[:, window, rank] = distances[anchors, nearest]
                tile_heaps._ids[:, window, rank] = ids[anchors, nearest]
                distances[anchors, nearest] = _EMPTY_SLOT
        self.merge(tile_heaps)

    def merge(self, other: WindowHeaps) -> None:
        """Merge in the heaps of ``other``, which must cover the same windows and different candidates."""
        distances = np.dstack([self._distances, other._distances])
        ids = np.dstack([self._ids, other._ids])
        top_k = np.lexsort([ids, distances])[:, :, : self._size]
        self._distances, self._ids = np.take_along_axis(
            distances, top_k, 2
        ), np.take_along_axis(ids, top_k, 2)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor index, window index, candidate id and score of every heap entry."""
        distances = self._distances.view(np.int64)
        in_window = (distances >= 0) & (
            distances <= (self._highs - self._lows)[:, :, None]
        )
        anchor_idx, window_idx, _ = np.nonzero(in_window)
        return (
            anchor_idx,
            window_idx,
            self._ids[in_window],
            self._highs[anchor_idx, window_idx] - distances[in_window],
        )

    def _contenders(
        self, scores: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune scores too low for all of their anchor's heaps, if worthwhile. Return the tile and an id per score."""
        widths = self._highs - self._lows
        max_distances = np.minimum(
            self._distances[:, :, -1], widths.astype(np.uint64)
        ).astype(np.int64)
        is_eligible = scores >= np.where(
            widths >= 0, self._highs - max_distances, SCORE_LIMIT
        ).min(axis=1, keepdims=True)
        if np.count_nonzero(is_eligible) > _NARROWING_THRESHOLD * scores.size:
            return scores, np.broadcast_to(ids, scores.shape)
        anchor_idx, column_idx = np.divmod(np.flatnonzero(is_eligible), len(ids))
        counts = np.bincount(anchor_idx, minlength=len(scores))
        is_filled = np.arange(counts.max(initial=1)) < counts[:, None]
        pruned_scores = np.full(is_filled.shape, MASKED_SCORE)
        pruned_ids = np.zeros(is_filled.shape, np.int64)
        pruned_scores[is_filled], pruned_ids[is_filled] = (
            scores[anchor_idx, column_idx],
            ids[column_idx],
        )
        return pruned_scores, pruned_ids
