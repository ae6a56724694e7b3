"""Shared utilities for the tree learners: the array layout of a batch of trees, and training table preparation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.storage import materialize

# Trees are stored as full binary trees, whose size doubles with every level.
MAX_DEPTH = 12


@dataclass(frozen=True)
class Trees:
    """Trees of equal depth, one per array row. Internal nodes are in level order, and ``leaf`` holds the leaf values.

    An example goes right if its ``feature`` exceeds the node's ``threshold``. An unsplit node has an infinite
    threshold, so it routes every example to its left child.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @staticmethod
    def unsplit(
        n_trees: int, depth: int, leaf_shape: Sequence[int] = (), dtype=np.float64
    ) -> Trees:
        if not 1 <= depth <= MAX_DEPTH:
            raise ValueError(f"The depth must be from 1 to {MAX_DEPTH}.")
        node_shape = (n_trees, 2**depth - 1)
        return Trees(
            np.zeros(node_shape, np.int32),
            np.full(node_shape, np.inf),
            np.zeros((n_trees, 2**depth, *leaf_shape), dtype),
        )

    def __getitem__(self, lines: slice) -> Trees:
        return Trees(self.feature[lines], self.threshold[lines], self.leaf[lines])

    def __len__(self) -> int:
        return len(self.feature)

    def nodes_at(self, level: int, inputs: np.ndarray) -> np.ndarray:
        """Return the index within ``level`` of the node that each example reaches in each tree.

        ``inputs`` has shape ``(n_features, n_rows)``.
        """
        n_rows = inputs.shape[1]
        if level == 0:
            return np.zeros((len(self), n_rows), np.intp)
        node = (inputs[self.feature[:, 0]] > self.threshold[:, :1]).astype(np.intp)
        tree_offsets = np.arange(len(self))[:, None] * self.feature.shape[1]
        feature_offsets = self.feature.astype(np.intp) * n_rows
        for parent_level in range(1, level):
            flat_idx = node + (tree_offsets + 2**parent_level - 1)
            node = 2 * node + (
                inputs.take(feature_offsets.take(flat_idx) + np.arange(n_rows))
                > self.threshold.take(flat_idx)
            )
        return node

    def leaf_values(self, inputs: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each example reaches in each tree."""
        depth = self.feature.shape[1].bit_length()
        return self.leaf[np.arange(len(self))[:, None], self.nodes_at(depth, inputs)]


def tree_inputs(features: Sequence[str]) -> Column:
    """Return the features as an array of doubles. A null or NaN fails the job: trees have no missing-value branch."""
    feature_exprs = (
        f"coalesce(nanvl(double(`{feature}`), NULL), raise_error('Feature {feature} holds a null or NaN'))"
        for feature in features
    )
    return F.expr(f"array({', '.join(feature_exprs)})")


def deduplicate_with_weights(labelled_df: DataFrame, inputs: Column) -> DataFrame:
    """Deduplicate on ``(inputs, class_code, fold)`` and materialize the result, with the row count as ``weight``.

    Such duplicates are indistinguishable to a tree. With low-cardinality features, such as handset codes, this bounds
    the size of the table that every later pass reads.
    """
    grouped = labelled_df.select(inputs.alias("inputs"), "class_code", "fold").groupBy(
        "inputs", "class_code", "fold"
    )
    weighted_df = grouped.agg(F.count("*").cast("double").alias("weight"))
    return materialize(
        weighted_df.withColumn("row_hash", F.xxhash64("inputs", "class_code", "fold")),
        "examples",
    )


def repartition_evenly(weighted_df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition and sort by row hash, giving balanced partitions with deterministic content and order."""
    return weighted_df.repartition(n_tasks, "row_hash").sortWithinPartitions("row_hash")
