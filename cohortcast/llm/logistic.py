"""Logistic regression by Newton steps, on rows in memory or on sums that tasks have made of theirs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 100
# A step that promises less than this share of the loss is the last.
_TOLERANCE = 1e-6

# A loss, its gradient and its matrix of second derivatives.
LossAndDerivatives = tuple[float, np.ndarray, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    signed: np.ndarray, weights: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """The coefficients ``w`` that minimise ``sum(weights * log(1 + exp(-signed @ w))) + penalty * |w - prior|² / 2``.

    A row of ``signed`` holds the features of a positive example, the negated ones of a negative example, or the
    difference between a winner's and a loser's.
    """
    return minimise(
        lambda coefficients: logistic_loss(signed, weights, coefficients),
        prior,
        penalty,
    )


def logistic_loss(
    signed: np.ndarray, weights: np.ndarray, coefficients: np.ndarray
) -> LossAndDerivatives:
    """The loss of some rows, without a penalty. Those of several sets of rows add up."""
    margins = signed @ coefficients
    wrong = sigmoid(-margins)
    scaled = signed * np.sqrt(weights * wrong * (1 - wrong))[:, None]
    return (
        weights @ np.logaddexp(0, -margins),
        -(weights * wrong) @ signed,
        scaled.T @ scaled,
    )


def minimise(
    expand: Callable[[np.ndarray], LossAndDerivatives],
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise a convex loss plus ``penalty * |w - prior|² / 2``. Steps are halved until they lower that sum."""

    def penalised(coefficients: np.ndarray) -> LossAndDerivatives:
        (loss, gradient, curvature), away = expand(coefficients), coefficients - prior
        return (
            loss + penalty * away @ away / 2,
            gradient + penalty * away,
            curvature + penalty * np.eye(len(prior)),
        )

    coefficients = np.array(prior, float)
    loss, gradient, curvature = penalised(coefficients)
    step = np.linalg.solve(curvature, gradient)
    for _ in range(_MAX_STEPS):
        if gradient @ step <= _TOLERANCE * loss:
            return coefficients - step
        trial = penalised(coefficients - step)
        if trial[0] > loss:
            step /= 2
        else:
            coefficients, (loss, gradient, curvature) = coefficients - step, trial
            step = np.linalg.solve(curvature, gradient)
    return coefficients
