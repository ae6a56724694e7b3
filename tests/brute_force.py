"""Brute-force reference implementations of the learners, for data that fits in memory."""

from __future__ import annotations

import numpy as np


def softmax(margins):
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def boosted_stumps(features, label, is_train, n_classes, n_rounds=10):
    """Fit boosted stumps by exhaustive split search for each class, and return probabilities for all rows."""
    train = features[is_train]
    splits = [
        (feature, value)
        for feature in range(features.shape[1])
        for value in np.unique(train[:, feature])
    ]
    left_mask = np.array(
        [train[:, feature] <= value for feature, value in splits], float
    )
    margins = np.zeros((len(features), n_classes))
    for _ in range(n_rounds):
        p = softmax(margins)[is_train]
        gradient, hessian = p - np.eye(n_classes)[label[is_train]], 2 * p * (1 - p)
        (gl, hl), (gr, hr) = (
            (mask @ gradient, mask @ hessian) for mask in (left_mask, 1 - left_mask)
        )
        scores = np.where(
            (hl >= 1) & (hr >= 1), gl**2 / (hl + 1) + gr**2 / (hr + 1), -1
        )
        for class_code, score in enumerate(scores.T):
            if score.max() < 0:
                margins[:, class_code] -= (
                    0.3
                    * gradient[:, class_code].sum()
                    / (hessian[:, class_code].sum() + 1)
                )
                continue
            best_split = np.flatnonzero(score >= score.max() * (1 - 1e-9))[0]
            feature, value = splits[best_split]
            steps = (gl / (hl + 1))[best_split, class_code], (gr / (hr + 1))[
                best_split, class_code
            ]
            margins[:, class_code] -= 0.3 * np.where(
                features[:, feature] <= value, *steps
            )
    return softmax(margins)


def boosted_trees(features, label, is_train, n_classes, settings):
    """Fit boosted trees by recursive splitting, without subsampling, and return probabilities for all rows."""

    def compute_step_and_score(gradient, hessian, mask):
        gradient_sum = gradient[mask & is_train].sum()
        soft_thresholded = np.sign(gradient_sum) * max(
            abs(gradient_sum) - settings.l1_penalty, 0
        )
        step = soft_thresholded / (hessian[mask & is_train].sum() + settings.l2_penalty)
        return step, soft_thresholded * step

    def grow(gradient, hessian, mask, depth):
        step, score = compute_step_and_score(gradient, hessian, mask)
        best_gain, best_children = max(settings.min_split_gain, 1e-6), None
        for column in features.T if depth else ():
            for threshold in np.unique(column[is_train]):
                children = mask & (column <= threshold), mask & (column > threshold)
                gain = (
                    sum(
                        compute_step_and_score(gradient, hessian, child)[1]
                        for child in children
                    )
                    - score
                )
                min_child_hessian = min(
                    hessian[child & is_train].sum() for child in children
                )
                if gain > best_gain and min_child_hessian >= settings.min_child_weight:
                    best_gain, best_children = gain, children
        if best_children is None:
            return mask * (-settings.rate * step)
        return sum(grow(gradient, hessian, child, depth - 1) for child in best_children)

    margins = np.tile(
        np.log(np.bincount(label[is_train], minlength=n_classes) + 1.0),
        (len(features), 1),
    )
    for _ in range(settings.max_rounds):
        for k, p in enumerate(softmax(margins).T):
            margins[:, k] += grow(
                p - (label == k),
                2 * p * (1 - p),
                np.ones(len(features), bool),
                settings.depth,
            )
    return softmax(margins)
