"""Deterministic per-tree row sampling.

Duplicate rows are stored once, with their count as a weight. Each draw hashes the row with the tree's seed and applies
the inverse CDF of the exact distribution for that weight. Samples are therefore identical across passes, task retries
and cluster sizes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np

# The minimum count that can be drawn, and the cumulative probabilities starting at that count.
_Distribution = tuple[int, np.ndarray]


def draw_subsample_counts(
    weight: np.ndarray, row_hash: np.ndarray, seeds: np.ndarray, share: float
) -> np.ndarray:
    """Draw a binomial count per seed and row, keeping each of the row's duplicates with probability ``share``."""
    if share >= 1:
        return np.tile(weight, (len(seeds), 1))
    uniform = _draw_uniform(row_hash, seeds)
    duplicate_indices = np.flatnonzero(weight > 1)
    counts = np.floor(share + uniform)
    counts[:, duplicate_indices] = _inverse_cdf(
        partial(_binomial_cdf, share=share),
        weight[duplicate_indices],
        uniform[:, duplicate_indices],
    )
    return counts


def draw_bootstrap_counts(
    weight: np.ndarray, row_hash: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Draw a Poisson bootstrap count per seed and row, with mean ``weight`` (Oza and Russell, 2001)."""
    return _inverse_cdf(_poisson_cdf, weight, _draw_uniform(row_hash, seeds))


def _draw_uniform(row_hash: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    bits = row_hash.view(np.uint64) * (seeds[:, None] | np.uint64(1)) >> np.uint64(11)
    return bits.view(np.int64) * 2.0**-53


def _inverse_cdf(
    distribution: Callable[[int], _Distribution],
    weight: np.ndarray,
    uniform: np.ndarray,
) -> np.ndarray:
    counts = np.empty(uniform.shape)
    order = weight.argsort(kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(weight[order], prepend=0)))[
        1:
    ]:
        min_count, cdf = distribution(int(weight[indices[0]]))
        counts[:, indices] = min_count + cdf.searchsorted(uniform[:, indices], "right")
    return counts


@lru_cache(maxsize=1024)
def _binomial_cdf(n: int, share: float) -> _Distribution:
    min_count, max_count = _support_bounds(n * share, n * share * (1 - share))
    counts = np.arange(min_count + 1, min(max_count, n) + 1)
    return min_count, _cdf_from_ratios(
        (n - counts + 1) / counts * (share / (1 - share))
    )


@lru_cache(maxsize=1024)
def _poisson_cdf(mean: int) -> _Distribution:
    min_count, max_count = _support_bounds(mean, mean)
    return min_count, _cdf_from_ratios(mean / np.arange(min_count + 1, max_count + 1))


def _support_bounds(mean: float, variance: float) -> tuple[int, int]:
    """Return count bounds whose tail probability is below the resolution of a 53-bit draw, by Bernstein's inequality."""
    margin = 9 * math.sqrt(variance) + 30
    return max(0, math.floor(mean - margin)), math.ceil(mean + margin)


def _cdf_from_ratios(ratios: np.ndarray) -> np.ndarray:
    """Build a CDF from the successive probability ratios ``P(k) / P(k - 1)``."""
    log_probs = np.append(0, np.log(ratios).cumsum())
    cumulative = np.exp(log_probs - log_probs.max()).cumsum()
    return cumulative / cumulative[-1]
