"""Generate submission files directly from first-level model predictions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import CLASSES, MODELS
from cohortcast.operators.metrics import log_loss
from cohortcast.plans.predictions import get_latest_predictions
from cohortcast.session import run_concurrently
from cohortcast.sources.submission import write_submission
from cohortcast.storage import materialize, save_table


class ScoredSubmission(NamedTuple):
    model: str
    score: float
    path: str


def write_model_submission(
    predictions_df: DataFrame,
    devices_df: DataFrame,
    model: str,
    output_dir: str,
    run_time: datetime,
) -> str:
    """Write one model's submission and return its path. Unlabelled devices with no prediction go to ``unscored_devices``."""
    latest_df = get_latest_predictions(
        predictions_df.filter(F.col("model") == model)
    ).select("device_id", "probability")
    unlabelled_df = devices_df.filter("target IS NULL").select("device_id")
    submission_df = materialize(
        unlabelled_df.join(latest_df, "device_id", "left"), "scores"
    )
    save_table(
        submission_df.filter("probability IS NULL").select("device_id"),
        f"{output_dir}/unscored_devices",
    )
    return write_submission(
        submission_df.filter("probability IS NOT NULL"), CLASSES, output_dir, run_time
    )


def write_scored_submissions(
    predictions_df: DataFrame,
    devices_df: DataFrame,
    output_dir: str,
    run_time: datetime,
    models: Sequence[str] = MODELS,
) -> list[ScoredSubmission]:
    """Write each model's submission to its own directory, named by out-of-fold log loss. Skip models with no score."""
    latest_df = get_latest_predictions(
        predictions_df.filter(F.col("model").isin(*models))
    ).join(devices_df, "device_id")
    latest_df = materialize(
        latest_df.select("model", "device_id", "target", "probability"), "scores"
    )
    scores = {
        row["model"]: row["log_loss"]
        for row in log_loss(latest_df, "target", CLASSES, by=["model"]).collect()
    }

    def write_for_model(model: str) -> ScoredSubmission:
        submission_df = latest_df.filter(F.isnull("target") & (F.col("model") == model))
        path = write_submission(
            submission_df, CLASSES, f"{output_dir}/{model}", run_time, scores[model]
        )
        return ScoredSubmission(model, scores[model], path)

    return run_concurrently(
        predictions_df.sparkSession,
        [partial(write_for_model, model) for model in models if model in scores],
    )
