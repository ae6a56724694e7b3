"""Logging and JSON reports for the inputs and metrics of training jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortcast import storage
from cohortcast.learners.stopping import CurvePoint
from cohortcast.operators.metrics import log_loss

log = logging.getLogger(__name__)


def report_scores(
    name: str,
    predictions_df: DataFrame,
    classes: Sequence[str],
    curve: Sequence[CurvePoint],
    output: str,
    **metadata,
) -> None:
    """Log per-fold and overall out-of-fold loss, and write it to ``reports/NAME.json`` with ``curve`` and ``metadata``."""
    fold_metrics = sorted(
        log_loss(predictions_df, "target", classes, by=["fold"]).collect()
    )
    n_labelled = sum(n_rows for _, n_rows, _ in fold_metrics)
    overall_loss = (
        sum(n_rows * loss for _, n_rows, loss in fold_metrics) / n_labelled
        if fold_metrics
        else None
    )
    for fold, n_rows, loss in fold_metrics:
        log.info(
            "%s, fold %d: log loss %.6f on %d held-out rows", name, fold, loss, n_rows
        )
    log.info("%s: out-of-fold log loss %s", name, overall_loss)
    metrics = {
        "log_loss": overall_loss,
        "folds": [row.asDict() for row in fold_metrics],
        "curve": [point._asdict() for point in curve],
    }
    storage.write_json(
        predictions_df.sparkSession, f"{output}/reports/{name}.json", metadata | metrics
    )
