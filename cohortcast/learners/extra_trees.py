"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006), which MLlib does not provide.

Trees for all folds are trained in groups, with two Spark jobs per level. The first computes each feature's range per
node and samples candidate thresholds; the second counts classes on both sides of each threshold and selects the best.
Features are not binned, so thresholds are exactly uniform within a node's range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortcast.learners.arrays import columns_to_numpy, to_matrix
from cohortcast.learners.base import KEEP_ALL, Examples, Learner
from cohortcast.learners.forests import ForestModel, gini_split_score
from cohortcast.learners.passes import Key, Summaries, TrainingTable, choose_task_count
from cohortcast.learners.trees import (
    Trees,
    deduplicate_with_weights,
    repartition_evenly,
    tree_inputs,
)

# Number of trees trained together, across all folds. Bounds the size of per-task counts and per-pass broadcasts.
TREES_PER_GROUP = 250


@dataclass(frozen=True)
class ExtraTrees(Learner):
    """Extra-trees classifier without row sampling. Splits try one random threshold per candidate feature, ranked by Gini."""

    n_trees: int = 600
    depth: int = 7
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 0

    def fit(
        self, examples: Examples, held_out: Sequence[int] = (KEEP_ALL,)
    ) -> ForestModel:
        weighted_df = deduplicate_with_weights(
            examples.labelled(), tree_inputs(examples.features)
        )
        n_tasks = choose_task_count(weighted_df.sparkSession, weighted_df.count())
        n_classes = len(examples.classes)
        forests = {
            fold: Trees.unsplit(self.n_trees, self.depth, [n_classes])
            for fold in held_out
        }

        with TrainingTable(repartition_evenly(weighted_df, n_tasks), n_tasks) as table:
            group_size = max(1, TREES_PER_GROUP // len(held_out))
            for start in range(0, self.n_trees, group_size):
                self._grow(
                    table,
                    {
                        fold: forest[start : start + group_size]
                        for fold, forest in forests.items()
                    },
                    start,
                )
        return ForestModel.from_counts(examples, forests)

    def _grow(
        self, table: TrainingTable, group: dict[int, Trees], first_tree: int
    ) -> None:
        """Train a group of trees in place. Only their splits are sent to tasks, not their leaves."""
        n_classes = next(iter(group.values())).leaf.shape[2]
        splits = {
            fold: replace(trees, leaf=np.empty(len(trees)))
            for fold, trees in group.items()
        }
        for level in range(self.depth):
            state = _LevelState(self, n_classes, first_tree, level, splits, {})
            state = state._replace(
                candidates=table.reduce(
                    state, _compute_feature_ranges, np.maximum, _sample_candidates
                )
            )
            for (fold, tree), split in table.reduce(
                state, _count_classes, np.add, _find_best_split
            ).items():
                nodes = state.candidates[fold, tree].node
                group[fold].feature[tree, 2**level - 1 + nodes] = split.feature
                group[fold].threshold[tree, 2**level - 1 + nodes] = split.threshold
                if level == self.depth - 1:
                    group[fold].leaf[tree].reshape(-1, 2, n_classes)[
                        nodes
                    ] = split.child_counts


class _SplitCandidates(NamedTuple):
    """Candidate features and thresholds for each non-empty ``node`` at one level of a tree."""

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray


class _Split(NamedTuple):
    feature: np.ndarray
    threshold: np.ndarray
    child_counts: np.ndarray | None


class _LevelState(NamedTuple):
    settings: ExtraTrees
    n_classes: int
    first_tree: int
    level: int
    forests: dict[int, Trees]
    candidates: dict[Key, _SplitCandidates]


class _RoutedBatch(NamedTuple):
    """The training rows of one batch, with each row's current node in one tree."""

    node: np.ndarray
    values: np.ndarray
    label: np.ndarray
    weight: np.ndarray


def _route_rows(
    state: _LevelState, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[Key, _RoutedBatch]]:
    for batch in batches:
        all_values = to_matrix(batch["inputs"])
        label, row_fold, weight = columns_to_numpy(
            batch, "class_code", "fold", "weight"
        )
        for fold, forest in state.forests.items():
            train_indices = np.flatnonzero(row_fold != fold)
            if len(train_indices):
                train_data = (
                    all_values.take(train_indices, axis=1),
                    label[train_indices],
                    weight[train_indices],
                )
                for tree in range(len(forest)):
                    yield (fold, tree), _RoutedBatch(
                        forest[tree : tree + 1].nodes_at(state.level, train_data[0])[0],
                        *train_data,
                    )


def _compute_feature_ranges(
    state: _LevelState, batches: Iterator[pa.RecordBatch]
) -> Summaries:
    """Yield each tree's feature ranges per node. The minimum is negated so both bounds can be merged with ``np.maximum``."""
    for key, rows in _route_rows(state, batches):
        node_sizes = np.bincount(rows.node, minlength=2**state.level)
        nonempty_nodes = np.flatnonzero(node_sizes)
        node_offsets = (node_sizes.cumsum() - node_sizes)[nonempty_nodes]
        values_by_node = rows.values.take(
            rows.node.astype(np.uint16).argsort(kind="stable"), axis=1
        )
        ranges = np.full((2, len(node_sizes), len(values_by_node)), -np.inf)
        ranges[0, nonempty_nodes] = -np.minimum.reduceat(
            values_by_node, node_offsets, axis=1
        ).T
        ranges[1, nonempty_nodes] = np.maximum.reduceat(
            values_by_node, node_offsets, axis=1
        ).T
        yield key, ranges


def _sample_candidates(
    state: _LevelState, key: Key, ranges: np.ndarray
) -> _SplitCandidates:
    """Sample candidate splits from each node's non-constant features. An unsplit node is a leaf, so nothing below it splits."""
    fold, tree = key
    rng = np.random.default_rng(
        [state.settings.seed, fold - KEEP_ALL, state.first_tree + tree, state.level]
    )
    is_splittable = ranges[1] > -ranges[0]
    if state.level:
        parent_thresholds = state.forests[fold].threshold[
            tree, 2 ** (state.level - 1) - 1 : 2**state.level - 1
        ]
        is_splittable &= np.isfinite(parent_thresholds).repeat(2)[:, None]
    low = np.where(is_splittable, -ranges[0], 0)
    high = np.where(is_splittable, ranges[1], 0)
    threshold = np.where(is_splittable, rng.uniform(low, high), np.inf)
    n_candidates = max(1, int(state.settings.feature_share * is_splittable.shape[1]))
    feature = (rng.random(is_splittable.shape) - is_splittable).argsort()[
        :, :n_candidates
    ]
    nonempty_nodes = np.flatnonzero(ranges[1, :, 0] >= -ranges[0, :, 0])
    return _SplitCandidates(
        nonempty_nodes,
        feature[nonempty_nodes],
        np.take_along_axis(threshold, feature, axis=1)[nonempty_nodes],
    )


def _count_classes(state: _LevelState, batches: Iterator[pa.RecordBatch]) -> Summaries:
    """Yield each tree's weighted row counts by candidate, non-empty node, split side and class."""
    for key, rows in _route_rows(state, batches):
        n_classes = state.n_classes
        n_rows = len(rows.node)
        node = state.candidates[key].node.searchsorted(np.arange(2**state.level))[
            rows.node
        ]
        left_bucket = node * (2 * n_classes) + rows.label
        counts = []
        for feature, threshold in zip(
            state.candidates[key].feature.T, state.candidates[key].threshold.T
        ):
            goes_right = (
                rows.values.take((feature * n_rows)[node] + np.arange(n_rows))
                > threshold[node]
            )
            counts.append(
                np.bincount(
                    left_bucket + goes_right * n_classes,
                    rows.weight,
                    len(feature) * 2 * n_classes,
                )
            )
        yield key, np.reshape(counts, (len(counts), -1, 2, n_classes))


def _find_best_split(state: _LevelState, key: Key, counts: np.ndarray) -> _Split:
    scores = gini_split_score(
        counts[:, :, 0], counts[:, :, 1], state.settings.min_leaf_rows
    )
    best = scores.argmax(axis=0)
    node = np.arange(counts.shape[1])
    is_split = np.isfinite(scores[best, node])

    child_counts = None
    if state.level == state.settings.depth - 1:
        child_counts = counts[best, node]
        child_counts[~is_split, 0] = child_counts[~is_split].sum(axis=1)
    _, feature, threshold = state.candidates[key]
    return _Split(
        feature[node, best],
        np.where(is_split, threshold[node, best], np.inf),
        child_counts,
    )
