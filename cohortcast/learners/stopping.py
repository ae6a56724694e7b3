"""Learning curves and early stopping."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from cohortcast.functions.probability import EPSILON

log = logging.getLogger(__name__)

CURVE_SCHEMA = (
    "fold int, bag int, step int, n_train bigint, n_valid bigint, train_loss double, valid_loss double, "
    "train_accuracy double, valid_accuracy double, is_best boolean"
)


class CurvePoint(NamedTuple):
    """Training and validation metrics of one fit after a 0-based boosting round or epoch."""

    fold: int
    bag: int
    step: int
    n_train: int
    n_valid: int
    train_loss: float | None
    valid_loss: float | None
    train_accuracy: float | None
    valid_accuracy: float | None
    is_best: bool = False


class FitSummary(NamedTuple):
    """The full learning curve of one fit."""

    curve: Sequence[CurvePoint]

    @property
    def best(self) -> CurvePoint:
        return next(point for point in self.curve if point.is_best)

    @property
    def last(self) -> CurvePoint:
        return self.curve[-1]

    def has_ended(self, patience: int | None, max_steps: int) -> bool:
        return (
            len(self.curve) >= max_steps or self.last.step - self.best.step == patience
        )


def compute_metric_sums(
    probability: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray,
    is_held_out: np.ndarray,
) -> np.ndarray:
    """Return weighted sums of rows, log loss and correct predictions, each for training and held-out rows.

    The results are additive across batches.
    """
    loss = -np.log(
        np.maximum(probability[np.arange(len(label)), label], EPSILON), dtype=np.float64
    )
    is_correct = probability.argmax(axis=1) == label
    return np.array(
        [
            np.bincount(is_held_out, weight * metric, minlength=2)
            for metric in (1.0, loss, is_correct)
        ]
    )


@dataclass
class Progress:
    """Tracks one fit's learning curve and signals early stopping ``patience`` steps after its lowest held-out loss.

    If ``patience`` is ``None``, early stopping is disabled. Without held-out rows, the last step is treated as the best.
    """

    name: str
    fold: int
    patience: int | None
    bag: int = 0
    best_step: int = -1
    _points: list[CurvePoint] = field(default_factory=list)

    def record(self, metric_sums: np.ndarray) -> bool:
        """Record the next step from its :func:`compute_metric_sums` totals, and return whether it is the best so far."""
        n_rows, losses, n_correct = metric_sums.tolist()
        means = [
            total / n if n else None
            for totals in (losses, n_correct)
            for total, n in zip(totals, n_rows)
        ]
        point = CurvePoint(
            self.fold, self.bag, len(self._points), *map(round, n_rows), *means
        )
        log.info(
            "%s, fold %d, bag %d, step %d: train loss %s, held-out loss %s",
            self.name,
            *point[:3],
            *means[:2],
        )
        return self._add(point)

    def replay(self, curve: Sequence[CurvePoint]) -> None:
        """Append previously recorded points."""
        for point in curve:
            self._add(point)

    def restore(self, curve: Sequence[CurvePoint], n_steps: int) -> None:
        """Restore the curve after ``n_steps``. The last step is left to be rescored, unless the fit stopped early."""
        self.replay(curve[: n_steps - 1])
        if (
            len(curve) == n_steps
            and not curve[-1].is_best
            and n_steps - 1 - self.best_step == self.patience
        ):
            self._add(curve[-1])

    def _add(self, point: CurvePoint) -> bool:
        improved = (
            not self._points
            or not point.n_valid
            or point.valid_loss < self._points[self.best_step].valid_loss
        )
        if improved:
            self.best_step = point.step
        self._points.append(point)
        return improved

    @property
    def stalled(self) -> bool:
        return (
            self.patience is not None
            and len(self._points) - 1 - self.best_step >= self.patience
        )

    @property
    def curve(self) -> list[CurvePoint]:
        return [
            point._replace(is_best=point.step == self.best_step)
            for point in self._points
        ]
