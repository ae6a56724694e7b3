"""Softmax gradient boosting of decision stumps, with an exact split search over every value of every feature.

There is no sampling or binning, and tie-breaking is deterministic, so every cluster produces the same model. The table
is range-partitioned and sorted once by feature and value. Each boosting round then takes two scans: the first sums the
gradients per partition, and the second uses those totals as prefix sum offsets to score every possible split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.learners.arrays import columns_to_numpy, softmax, to_matrix
from cohortcast.learners.base import KEEP_ALL, Examples, Learner
from cohortcast.learners.boosting import BoostedModel
from cohortcast.learners.passes import Key, Summaries, TrainingTable, choose_task_count
from cohortcast.learners.trees import Trees, deduplicate_with_weights, tree_inputs
from cohortcast.storage import checkpoint

# Scores within this relative tolerance of the best count as tied. Ties go to the first feature, then the lowest value.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BoostedStumps(Learner):
    """An additive model: margins start at 0, and every round adds one stump per class."""

    n_rounds: int = 10
    rate: float = 0.3
    l2_penalty: float = 1.0
    min_child_weight: float = 1.0

    def fit(
        self, examples: Examples, held_out: Sequence[int] = (KEEP_ALL,)
    ) -> BoostedModel:
        n_classes = len(examples.classes)
        fold_models = []
        for fold in held_out:
            train_df = (
                examples.labelled()
                .filter(F.col("fold") != fold)
                .withColumn("fold", F.lit(0))
            )
            with _sort_by_feature(train_df, examples.features) as table:
                rounds: list[Trees] = []
                for _ in range(self.n_rounds):
                    rounds.append(self._next_stumps(table, rounds, n_classes))
            fold_models.append(
                BoostedModel.pack(np.zeros(n_classes), rounds, self.n_rounds)
            )
        return BoostedModel(
            examples.features, examples.classes, tuple(held_out), fold_models
        )

    def _next_stumps(
        self, table: TrainingTable, rounds: list[Trees], n_classes: int
    ) -> Trees:
        state = _ScanState(self, n_classes, rounds, {}, {})
        for (feature, partition_id), run_totals in sorted(
            table.reduce(state, _compute_run_totals, merge=None).items()
        ):
            prefix = state.totals.get(
                feature, _PrefixSums(np.zeros((2, n_classes)), np.nan)
            )
            state.before[feature, partition_id] = prefix
            state.totals[feature] = _PrefixSums(
                prefix.sums + run_totals.sums, run_totals.last_value
            )

        stumps = Trees.unsplit(n_classes, depth=1)
        if state.totals:
            stumps.leaf[:, 0] = self.leaf_value(state.totals[0].sums)
        for (tree,), (split, *_) in table.reduce(
            state, _find_candidate_splits, _merge_candidate_splits
        ).items():
            stumps.feature[tree], stumps.threshold[tree] = split.feature, split.value
            stumps.leaf[tree] = split.left_leaf, split.right_leaf
        return stumps

    def leaf_value(self, sums: np.ndarray) -> np.ndarray:
        return -self.rate * sums[0] / (sums[1] + self.l2_penalty)


class _PrefixSums(NamedTuple):
    """Per-class gradient and hessian sums over a prefix of a feature's sorted rows, and the last value in it."""

    sums: np.ndarray
    last_value: float


class _ScanState(NamedTuple):
    settings: BoostedStumps
    n_classes: int
    rounds: list[Trees]
    before: dict[Key, _PrefixSums]
    totals: dict[int, _PrefixSums]


class _Split(NamedTuple):
    feature: int
    value: float
    score: float
    left_leaf: float
    right_leaf: float


def _sort_by_feature(labelled_df: DataFrame, features: Sequence[str]) -> TrainingTable:
    """Explode to one row per example and feature, then range-partition and sort by feature and value.

    The row hash in the sort key avoids skew by letting a frequent value span several partitions.
    """
    weighted_df = deduplicate_with_weights(labelled_df, tree_inputs(features))
    n_tasks = choose_task_count(
        weighted_df.sparkSession, weighted_df.count() * len(features)
    )
    sort_keys = ["feature", "value", "row_hash"]
    exploded_df = weighted_df.select(
        "*", F.posexplode("inputs").alias("feature", "value")
    )
    sorted_df = (
        exploded_df.repartitionByRange(n_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("fold", "row_hash")
    )
    return TrainingTable(
        checkpoint(sorted_df.withColumn("part", F.spark_partition_id())), n_tasks
    )


def _iter_feature_runs(
    state: _ScanState, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[Key, np.ndarray, np.ndarray]]:
    """Yield the key, values and per-class gradients and hessians of each contiguous run of one feature in a batch."""
    for batch in batches:
        inputs = to_matrix(batch["inputs"])
        feature, partition_id, value, label, weight = columns_to_numpy(
            batch, "feature", "part", "value", "class_code", "weight"
        )
        margins = sum(
            (stumps.leaf_values(inputs) for stumps in state.rounds),
            np.zeros((state.n_classes, len(batch))),
        )
        probs = softmax(margins, axis=0)
        derivatives = weight * np.stack(
            [
                probs - (label == np.arange(state.n_classes)[:, None]),
                2 * probs * (1 - probs),
            ]
        )
        offsets = [0, *(np.flatnonzero(np.diff(feature)) + 1), len(batch)]
        for start, stop in zip(offsets, offsets[1:]):
            yield (int(feature[start]), int(partition_id[start])), value[
                start:stop
            ], derivatives[:, :, start:stop]


def _compute_run_totals(
    state: _ScanState, batches: Iterator[pa.RecordBatch]
) -> Summaries:
    totals: dict[Key, _PrefixSums] = {}
    for key, values, derivatives in _iter_feature_runs(state, batches):
        prev_sums = totals[key].sums if key in totals else 0
        totals[key] = _PrefixSums(prev_sums + derivatives.sum(axis=2), values[-1])
    return totals.items()


def _find_candidate_splits(
    state: _ScanState, batches: Iterator[pa.RecordBatch]
) -> Summaries:
    """Yield this partition's candidates for each class's best split. A split is scored at its first right-side row."""
    settings, prefix_by_key = state.settings, {}
    for key, values, derivatives in _iter_feature_runs(state, batches):
        prefix = prefix_by_key.get(key, state.before[key])
        running_sums = np.concatenate(
            [prefix.sums[:, :, None], derivatives], axis=2
        ).cumsum(axis=2)
        prefix_by_key[key] = _PrefixSums(running_sums[:, :, -1], values[-1])

        prev_values = np.concatenate([[prefix.last_value], values[:-1]])
        split_points = np.flatnonzero(prev_values < values)
        left = running_sums[:, :, split_points]
        right = state.totals[key[0]].sums[:, :, None] - left
        score = sum(
            side[0] ** 2 / (side[1] + settings.l2_penalty) for side in (left, right)
        )
        score[np.minimum(left[1], right[1]) < settings.min_child_weight] = -1
        tie_cutoff = score.max(axis=1, initial=0, keepdims=True) * (1 - TIE_TOLERANCE)
        is_new_max = (
            np.diff(np.maximum.accumulate(score, axis=1), axis=1, prepend=-1) > 0
        )
        for tree, idx in np.argwhere(is_new_max & (score >= tie_cutoff)).tolist():
            leaves = (
                float(settings.leaf_value(side[:, tree, idx])) for side in (left, right)
            )
            yield (tree,), [
                _Split(
                    key[0],
                    float(prev_values[split_points[idx]]),
                    float(score[tree, idx]),
                    *leaves,
                )
            ]


def _merge_candidate_splits(some: list[_Split], others: list[_Split]) -> list[_Split]:
    """Return, in tie-break order, the splits that tie with the best so far and outscore every earlier split."""
    tie_cutoff = max(split.score for split in some + others) * (1 - TIE_TOLERANCE)
    candidates: list[_Split] = []
    for split in sorted(some + others):
        if split.score >= tie_cutoff and (
            not candidates or split.score > candidates[-1].score
        ):
            candidates.append(split)
    return candidates
