"""A binary classification tree for small in-memory datasets, split by Gini impurity (Breiman et al., 1984)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node. Rows whose ``feature`` is at most ``threshold`` go ``below``. A child is a split or a leaf."""

    feature: int
    threshold: float
    below: Tree
    above: Tree


Tree = Split | bool


def fit_decision_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree. Ties go to the first feature and the lowest threshold, and a leaf with tied classes is ``True``."""
    n_rows, n_true = len(labels), labels.sum()
    majority_label = bool(2 * n_true >= n_rows)
    if not max_depth or n_true in (0, n_rows):
        return majority_label
    order = np.argsort(features.T, kind="stable")
    sorted_values = np.take_along_axis(features.T, order, axis=1)
    n_below = np.arange(1, n_rows)
    n_true_below = np.cumsum(labels[order], axis=1)[:, :-1]
    purity = n_true_below**2 / n_below + (n_true - n_true_below) ** 2 / (
        n_rows - n_below
    )
    is_valid_split = (sorted_values[:, 1:] > sorted_values[:, :-1]) & (
        np.minimum(n_below, n_rows - n_below) >= min_leaf
    )
    if not is_valid_split.any():
        return majority_label

    feature, split_idx = np.unravel_index(
        np.where(is_valid_split, purity, -1).argmax(), purity.shape
    )
    threshold = sorted_values[feature, split_idx : split_idx + 2].mean()
    is_below = features[:, feature] <= threshold
    below, above = (
        fit_decision_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_below, ~is_below)
    )
    return (
        below if below == above else Split(int(feature), float(threshold), below, above)
    )


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the predicted label for each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    predictions = np.empty(len(features), bool)
    is_below = features[:, tree.feature] <= tree.threshold
    predictions[is_below] = classify(tree.below, features[is_below])
    predictions[~is_below] = classify(tree.above, features[~is_below])
    return predictions
