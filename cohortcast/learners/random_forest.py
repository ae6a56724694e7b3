"""A random forest (Breiman, 2001) that gives identical results on any cluster.

MLlib draws a tree's bootstrap sample per partition, so its forest depends on how the table is partitioned. Here a row's
count in a tree's sample is derived from a hash of the row and the tree. Trees are grown in groups, with one Spark job
per level: tasks count classes by node, candidate feature and bin, a shuffle aggregates each tree's counts, and only the
best splits are collected. All counts are integers, so the splits do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortcast.learners.arrays import columns_to_numpy, to_matrix
from cohortcast.learners.base import KEEP_ALL, Examples, Learner
from cohortcast.learners.binning import (
    build_binned_examples,
    validate_max_bins,
    to_value_thresholds,
)
from cohortcast.learners.forests import ForestModel, gini_split_score
from cohortcast.learners.passes import Key, Summaries, TrainingTable, choose_task_count
from cohortcast.learners.sampling import draw_bootstrap_counts
from cohortcast.learners.trees import Trees, repartition_evenly

# Number of trees grown together, across all folds. It bounds the shuffle size per pass and does not affect the trees.
TREES_PER_GROUP = 100


@dataclass(frozen=True)
class RandomForest(Learner):
    """Fits each tree on a bootstrap sample. Each split minimises Gini impurity over a random subset of the features.

    Thresholds lie between ``max_bins`` quantile bins per feature. ``min_leaf_rows`` counts a row once for each time it
    was sampled.
    """

    n_trees: int = 600
    depth: int = 7
    min_leaf_rows: int = 2
    feature_share: float = 0.4
    max_bins: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        validate_max_bins(self.max_bins)

    def fit(
        self, examples: Examples, held_out: Sequence[int] = (KEEP_ALL,)
    ) -> ForestModel:
        binned_df, bin_edges = build_binned_examples(
            examples.labelled(), examples.features, held_out, self.max_bins
        )
        n_tasks = choose_task_count(binned_df.sparkSession, binned_df.count())
        n_classes = len(examples.classes)
        forests = {
            fold: Trees.unsplit(self.n_trees, self.depth, [n_classes])
            for fold in held_out
        }
        group_size = max(1, TREES_PER_GROUP // len(held_out))
        with TrainingTable(repartition_evenly(binned_df, n_tasks), n_tasks) as table:
            for first_tree in range(0, self.n_trees, group_size):
                group = {
                    fold: forest[first_tree : first_tree + group_size]
                    for fold, forest in forests.items()
                }
                splits = {
                    fold: replace(trees, leaf=np.empty(len(trees)))
                    for fold, trees in group.items()
                }
                for level in range(self.depth):
                    _grow_level(
                        table,
                        group,
                        _LevelState(
                            self, *bin_edges.shape, n_classes, first_tree, level, splits
                        ),
                    )
        return ForestModel.from_counts(
            examples,
            {
                fold: to_value_thresholds(forest, bin_edges)
                for fold, forest in forests.items()
            },
        )

    def sample_seed(self, fold: int, tree: int) -> np.ndarray:
        """Return the seed for a tree's bootstrap sample."""
        return np.random.default_rng([self.seed, fold - KEEP_ALL, tree, 0]).integers(
            0, 2**64, 1, dtype=np.uint64
        )

    def candidates(
        self, fold: int, tree: int, level: int, n_features: int
    ) -> np.ndarray:
        """Return the candidate split features for each node at one level of a tree."""
        rng = np.random.default_rng([self.seed, fold - KEEP_ALL, tree, 1 + level])
        return rng.random((2**level, n_features)).argsort()[
            :, : max(1, int(self.feature_share * n_features))
        ]


class _LevelState(NamedTuple):
    """Broadcast state for a group of trees: the splits above ``level``, without leaf values."""

    settings: RandomForest
    n_features: int
    n_bins: int
    n_classes: int
    first_tree: int
    level: int
    forests: dict[int, Trees]

    def candidates(self, fold: int, tree: int) -> np.ndarray:
        return self.settings.candidates(
            fold, self.first_tree + tree, self.level, self.n_features
        )


class _Histogram(NamedTuple):
    """Sparse row counts by node, candidate, bin and class. ``cells`` lists only non-empty cells and may have duplicates."""

    shape: tuple[int, ...]
    cells: np.ndarray
    counts: np.ndarray

    def dense(self) -> np.ndarray:
        return np.bincount(self.cells, self.counts, math.prod(self.shape)).reshape(
            self.shape
        )

    def compact(self) -> _Histogram:
        totals = self.dense().ravel()
        cells = np.flatnonzero(totals > 0)
        min_dtypes = np.min_scalar_type(len(totals)), np.min_scalar_type(
            int(totals.max())
        )
        return _Histogram(
            self.shape, cells.astype(min_dtypes[0]), totals[cells].astype(min_dtypes[1])
        )

    def merge(self, other: _Histogram) -> _Histogram:
        merged = _Histogram(
            self.shape,
            np.append(self.cells, other.cells),
            np.append(self.counts, other.counts),
        )
        return merged.compact() if len(merged.cells) > math.prod(self.shape) else merged


class _Splits(NamedTuple):
    """The best split for each node of a level. Only the last level needs the children's class counts."""

    feature: np.ndarray
    last_bin: np.ndarray
    child_counts: np.ndarray | None


def _grow_level(
    table: TrainingTable, group: dict[int, Trees], state: _LevelState
) -> None:
    nodes = slice(2**state.level - 1, 2 ** (state.level + 1) - 1)
    best_splits = table.reduce(
        state,
        _build_histograms,
        _Histogram.merge,
        _find_best_splits,
        once_per_task=True,
    )
    for (fold, tree), splits in best_splits.items():
        group[fold].feature[tree, nodes], group[fold].threshold[tree, nodes] = (
            splits.feature,
            splits.last_bin,
        )
        if splits.child_counts is not None:
            group[fold].leaf[tree] = splits.child_counts.reshape(-1, state.n_classes)


def _build_histograms(
    state: _LevelState, batches: Iterator[pa.RecordBatch]
) -> Summaries:
    """Yield a histogram per fold and tree. Buffers the partition's small rows so only one histogram is held at a time."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.concat_batches(batches)
    all_bins = to_matrix(rows["inputs"])
    label, row_fold, weight, row_hash = columns_to_numpy(
        rows, "class_code", "fold", "weight", "row_hash"
    )
    weight_order = weight.argsort(kind="stable")
    for fold, forest in state.forests.items():
        train_indices = weight_order[row_fold[weight_order] != fold]
        for tree in range(len(forest)):
            seed = state.settings.sample_seed(fold, state.first_tree + tree)
            [sample_counts] = draw_bootstrap_counts(
                weight[train_indices], row_hash[train_indices], seed
            )
            sampled_indices = train_indices[sample_counts > 0]
            candidates = state.candidates(fold, tree)
            bins = all_bins.take(sampled_indices, axis=1)
            [node] = forest[tree : tree + 1].nodes_at(state.level, bins)
            coords = (
                node,
                np.arange(candidates.shape[1])[:, None],
                np.take_along_axis(bins, candidates[node].T, 0),
            )
            shape = *candidates.shape, state.n_bins, state.n_classes
            cells = np.ravel_multi_index((*coords, label[sampled_indices]), shape)
            yield (fold, tree), _Histogram(
                shape,
                cells.ravel(),
                np.tile(sample_counts[sample_counts > 0], len(cells)),
            ).compact()


def _find_best_splits(state: _LevelState, key: Key, histogram: _Histogram) -> _Splits:
    """Find the best split for each node.

    Ties go to the first candidate and the lowest bin. The threshold is then centred within any run of empty bins.
    """
    left = histogram.dense().cumsum(axis=2)
    right = left[:, :, -1:] - left
    scores = gini_split_score(left, right, state.settings.min_leaf_rows).reshape(
        len(left), -1
    )
    node, (candidate, first_bin) = np.arange(len(left)), np.divmod(
        scores.argmax(axis=1), state.n_bins
    )
    is_split = np.isfinite(scores.max(axis=1))

    n_left = left[node, candidate].sum(axis=2)
    n_equivalent_bins = (n_left == n_left[node, first_bin, None]).sum(axis=1)
    last_bin = np.where(
        is_split, first_bin + (n_equivalent_bins - 1) // 2, state.n_bins - 1
    )
    child_counts = None
    if state.level == state.settings.depth - 1:
        child_counts = np.stack(
            [side[node, candidate, last_bin] for side in (left, right)], axis=1
        )
    return _Splits(
        state.candidates(*key)[node, candidate],
        np.where(is_split, last_bin, np.inf),
        child_counts,
    )
