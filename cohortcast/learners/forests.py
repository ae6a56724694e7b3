"""Split criterion and fitted model shared by the two forest learners."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cohortcast.learners.array_model import ArrayModel, Arrays
from cohortcast.learners.arrays import to_matrix
from cohortcast.learners.base import Examples
from cohortcast.learners.trees import Trees, tree_inputs


@dataclass(frozen=True, eq=False)
class ForestModel(ArrayModel):
    """Forest model. Each fit predicts by averaging the leaf class probabilities over its trees."""

    @staticmethod
    def from_counts(examples: Examples, forests: Mapping[int, Trees]) -> ForestModel:
        """Build a model from per-fold trees whose leaves hold class counts. Empty leaves get a uniform distribution."""
        fits = []
        for trees in forests.values():
            counts = np.where(trees.leaf.any(axis=-1, keepdims=True), trees.leaf, 1)
            fits.append(
                vars(trees) | {"leaf": counts / counts.sum(axis=-1, keepdims=True)}
            )
        return ForestModel(examples.features, examples.classes, tuple(forests), fits)

    def _inputs(self, rows: DataFrame) -> Column:
        return tree_inputs(self.features)

    def _score(self, fit: Arrays, inputs: pa.Array) -> np.ndarray:
        forest, values = Trees(**fit), to_matrix(inputs)
        return sum(
            forest[tree : tree + 1].leaf_values(values)[0]
            for tree in range(len(forest))
        ) / len(forest)


def gini_split_score(
    left_counts: np.ndarray, right_counts: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Score splits from their children's class counts (higher is better). Splits with an undersized child score ``-inf``.

    Minimising weighted Gini impurity is equivalent to maximising ``sum(counts**2) / size``, summed over both children.
    """
    sizes = left_counts.sum(axis=-1), right_counts.sum(axis=-1)
    scores = (
        np.einsum("...k,...k", counts, counts) / np.maximum(size, 1)
        for counts, size in zip((left_counts, right_counts), sizes)
    )
    return np.where(np.minimum(*sizes) >= max(min_leaf_rows, 1), sum(scores), -np.inf)
