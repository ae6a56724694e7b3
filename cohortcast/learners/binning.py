"""Exact quantile binning of numeric features without a global sort.

Each feature's values are counted in *key ranges*, which track their minimum, maximum and row count. The first pass
builds a coarse histogram. Each later pass refines only the ranges that contain a bin edge or have too many rows to
skip, until each of those holds a single value. The resulting edges match those computed from the counts of all
distinct values, while only a few ranges per bin are ever shuffled or collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.learners.arrays import to_list_array, to_matrix
from cohortcast.learners.passes import Summaries, TrainingTable
from cohortcast.learners.trees import Trees, deduplicate_with_weights, tree_inputs

# Each pass splits a range into about 2**SPLIT_BITS subranges. Higher values use fewer passes and more memory,
# and give the same bin edges.
SPLIT_BITS = 6

_MANTISSA_BITS = 52
_LOWEST_KEY = np.iinfo(np.int64).min
_HIGHEST_KEY = np.iinfo(np.int64).max


class _KeyRanges(NamedTuple):
    """Sorted key ranges. Each begins at ``start`` and has ``count`` rows with keys from ``low`` to ``high``."""

    start: np.ndarray
    low: np.ndarray
    high: np.ndarray
    count: np.ndarray


class _RefinementPlan(NamedTuple):
    """The key ranges to refine in a pass, and the number of low-order key bits to ignore in each."""

    low: np.ndarray
    high: np.ndarray
    shift: np.ndarray


def find_bin_edges(
    rows: DataFrame, features: Sequence[str], max_bins: int
) -> np.ndarray:
    """Return one row of ascending bin edges per feature, padded with infinity. Bin ``b`` ends at edge ``b``."""
    initial_plan = _RefinementPlan(
        *np.array([[_LOWEST_KEY], [_HIGHEST_KEY], [_MANTISSA_BITS - SPLIT_BITS]])
    )
    pending_plans = dict.fromkeys(range(len(features)), initial_plan)
    resolved_ranges = [_KeyRanges(*np.empty((4, 0), np.int64))] * len(features)
    inputs_df = rows.select(tree_inputs(features).alias("inputs"))
    with TrainingTable(
        inputs_df, rows.sparkSession.sparkContext.defaultParallelism
    ) as table:
        while pending_plans:
            histograms, pending_plans = (
                table.reduce(pending_plans, _count_key_ranges, _merge_key_ranges),
                {},
            )
            for (feature,), refined_ranges in histograms.items():
                ranges = _merge_key_ranges(resolved_ranges[feature], refined_ranges)
                refine_mask = _needs_refinement(ranges, max_bins)
                resolved_ranges[feature] = _KeyRanges(
                    *(array[~refine_mask] for array in ranges)
                )
                if refine_mask.any():
                    pending_plans[feature] = _plan_refinement(
                        _KeyRanges(*(array[refine_mask] for array in ranges))
                    )

    edges_by_feature = [
        _convert_sortable_bits(
            ranges.high[find_bin_end_indices(ranges.count, max_bins)]
        ).view(np.float64)
        for ranges in resolved_ranges
    ]
    bin_edges = np.full((len(features), 1 + max(map(len, edges_by_feature))), np.inf)
    for padded_edges, edges in zip(bin_edges, edges_by_feature):
        padded_edges[: len(edges)] = edges
    return bin_edges


def find_bin_end_indices(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the indices of the values after which a bin ends, given the row count of each distinct value.

    With at most ``max_bins`` values, each gets its own bin. Otherwise, a value with more than two bins' worth of rows
    still gets its own bin, and the remaining rows are spread evenly over the other bins.
    """
    return _allocate_bins(counts, max_bins)[0]


def build_binned_examples(
    labelled_df: DataFrame,
    features: Sequence[str],
    held_out: Sequence[int],
    max_bins: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return the deduplicated, weighted binned rows and the bin edges. Rows held out from every fit do not affect the edges."""
    training_df = (
        labelled_df.filter(F.col("fold") != held_out[0])
        if len(held_out) == 1
        else labelled_df
    )
    bin_edges = find_bin_edges(training_df, features, max_bins)
    return (
        deduplicate_with_weights(labelled_df, bucketize(features, bin_edges)),
        bin_edges,
    )


def bucketize(features: Sequence[str], bin_edges: np.ndarray) -> Column:
    """Return an array column with the bin index of each feature."""

    @F.arrow_udf("array<smallint>")
    def assign_bins(inputs: pa.Array) -> pa.Array:
        return to_list_array(
            np.array(
                [
                    edges.searchsorted(values)
                    for edges, values in zip(bin_edges, to_matrix(inputs))
                ],
                np.int16,
            )
        )

    return assign_bins(tree_inputs(features))


def to_value_thresholds(trees: Trees, bin_edges: np.ndarray) -> Trees:
    """Convert split thresholds from bin indices to raw feature values, so that scoring needs no binning."""
    last_bin = np.minimum(trees.threshold, bin_edges.shape[1] - 1).astype(np.intp)
    return replace(trees, threshold=bin_edges[trees.feature, last_bin])


def to_bin_thresholds(trees: Trees, bin_edges: np.ndarray) -> Trees:
    """Convert split thresholds back to bin indices. This is the inverse of :func:`to_value_thresholds`."""
    last_bin = (bin_edges[trees.feature] < trees.threshold[..., None]).sum(axis=-1)
    return replace(
        trees, threshold=np.where(np.isfinite(trees.threshold), last_bin, np.inf)
    )


def validate_max_bins(max_bins: int) -> None:
    if not 2 <= max_bins <= np.iinfo(np.int16).max:
        raise ValueError("max_bins must be from 2 to 32767.")


def _allocate_bins(counts: np.ndarray, max_bins: int) -> tuple[np.ndarray, float]:
    """Return the indices for :func:`find_bin_end_indices` and the target row count of a multi-value bin."""
    if len(counts) <= max_bins:
        return np.arange(len(counts) - 1), 0
    is_heavy_hitter = counts * max_bins > 2 * counts.sum()
    is_bin_end = is_heavy_hitter[:-1] | is_heavy_hitter[1:]
    candidate_indices = np.flatnonzero(~is_bin_end)
    n_bins = max_bins - is_bin_end.sum()
    # Cap each value's count at the size of one bin, or it would use up bins that it cannot fill.
    descending_counts = np.sort(counts[candidate_indices])[::-1]
    remaining_rows = descending_counts.sum() - np.append(
        0, descending_counts.cumsum()[: n_bins - 1]
    )
    rows_per_bin = (remaining_rows / (n_bins - np.arange(n_bins))).min()
    cumulative_counts = np.minimum(counts[candidate_indices], rows_per_bin).cumsum()
    is_bin_end[
        candidate_indices[
            np.searchsorted(
                cumulative_counts,
                cumulative_counts[-1] * (np.arange(1, n_bins) / n_bins - 1e-12),
            )
        ]
    ] = True
    return np.flatnonzero(is_bin_end), rows_per_bin


def _needs_refinement(ranges: _KeyRanges, max_bins: int) -> np.ndarray:
    """Flag the multi-value ranges that affect a bin edge. To save a pass, flag the others too if splitting them is cheap."""
    is_multi_value = ranges.low < ranges.high
    end_indices, rows_per_bin = _allocate_bins(ranges.count, max_bins)
    affects_edge = ranges.count > rows_per_bin
    affects_edge[end_indices] = affects_edge[-1] = True
    is_cheap = (
        np.minimum(ranges.count[is_multi_value], 1 << SPLIT_BITS).sum()
        <= max_bins << SPLIT_BITS
    )
    return (
        is_multi_value
        if is_cheap and (is_multi_value & affects_edge).any()
        else is_multi_value & affects_edge
    )


def _plan_refinement(ranges: _KeyRanges) -> _RefinementPlan:
    """Choose the bit shift for each range. Ranges with few rows are split directly into their distinct values."""
    shift = np.maximum(np.frexp(ranges.high - ranges.low)[1] - SPLIT_BITS, 0)
    return _RefinementPlan(
        ranges.low, ranges.high, np.where(ranges.count > 1 << SPLIT_BITS, shift, 0)
    )


def _count_key_ranges(
    unsettled: dict[int, _RefinementPlan], batches: Iterator[pa.RecordBatch]
) -> Summaries:
    for batch in batches:
        # Adding 0.0 normalizes -0.0 to 0.0, so that both map to the same key.
        all_keys = _convert_sortable_bits(
            (to_matrix(batch["inputs"]) + 0.0).view(np.int64)
        )
        for feature, (low, high, shift) in unsettled.items():
            keys, counts = np.unique(all_keys[feature], return_counts=True)
            range_index = low.searchsorted(keys, "right") - 1
            in_range = (range_index >= 0) & (keys <= high[range_index])
            if in_range.any():
                start = np.maximum(
                    keys >> shift[range_index] << shift[range_index], low[range_index]
                )
                yield (feature,), _merge_key_ranges(
                    _KeyRanges(
                        start[in_range],
                        keys[in_range],
                        keys[in_range],
                        counts[in_range],
                    )
                )


def _merge_key_ranges(*parts: _KeyRanges) -> _KeyRanges:
    concatenated = np.concatenate(parts, axis=1)
    start, low, high, count = concatenated[:, concatenated[0].argsort(kind="stable")]
    group_offsets = np.flatnonzero(np.append(True, start[1:] != start[:-1]))
    merged = (
        np.minimum.reduceat(low, group_offsets),
        np.maximum.reduceat(high, group_offsets),
        np.add.reduceat(count, group_offsets),
    )
    return _KeyRanges(start[group_offsets], *merged)


def _convert_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float64 bit patterns to order-preserving integer keys, or back. The mapping is its own inverse."""
    return bits ^ (bits >> 63 & _HIGHEST_KEY)
