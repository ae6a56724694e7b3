"""Publish a model's rerun predictions only if they outperform the stored ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import CLASSES
from cohortcast.functions import probability as P
from cohortcast.jobs.merges import accept_rerun
from cohortcast.operators.joins import semi_join
from cohortcast.operators.metrics import with_class_code
from cohortcast.sources.prediction_store import PredictionStore
from cohortcast.storage import materialize

log = logging.getLogger(__name__)

# A smaller gain may just be floating-point noise from the summation order.
MIN_GAIN = 1e-9


def promote_reruns(
    fit_predictions_df: DataFrame,
    devices_df: DataFrame,
    store: PredictionStore,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Upsert a model's rerun into the store if it lowers that model's log loss by more than ``min_gain``.

    A model's rerun is the per-device mean of its valid rows in ``fit_predictions_df``. It is compared with the stored
    predictions on the labelled devices in ``devices_df`` that have both, so that neither side benefits from covering
    easier devices. All promoted models are published atomically. The job is idempotent, even after an interruption.

    Returns one row per stored or rerun ``model`` with ``n_compared``, ``stored_loss``, ``rerun_loss`` and ``promoted``,
    plus ``n_published`` and ``published_loss`` computed from the store after the upsert.
    """
    labels_df = with_class_code(devices_df, "target", CLASSES).select(
        "device_id", "class_code"
    )
    reruns_df = accept_rerun(fit_predictions_df, store)
    comparison_df = materialize(
        _compare_losses(store.read(), reruns_df, labels_df, min_gain), "verdicts"
    )
    promoted_df = comparison_df.filter("promoted")
    n_promoted = promoted_df.count()
    log.info("Publishing the reruns of %d models", n_promoted)
    if n_promoted:
        store.upsert(semi_join(reruns_df, promoted_df, ["model"]))

    published_stats_df = (
        store.read()
        .join(labels_df, "device_id", "left")
        .groupBy("model")
        .agg(
            F.count("*").alias("n_published"),
            F.avg(P.loss("probability", "class_code", len(CLASSES))).alias(
                "published_loss"
            ),
        )
    )
    return comparison_df.join(published_stats_df, "model", "left").fillna(
        0, ["n_published"]
    )


def _compare_losses(
    stored_df: DataFrame, reruns_df: DataFrame, labels_df: DataFrame, min_gain: float
) -> DataFrame:
    join_keys = ["model", "device_id"]
    dfs_by_side = {"stored": stored_df, "rerun": reruns_df}
    stored_df, reruns_df = (
        df.select(*join_keys, F.col("probability").alias(side))
        for side, df in dfs_by_side.items()
    )
    joined_df = stored_df.join(reruns_df, join_keys, "full").join(
        labels_df, "device_id", "left"
    )
    joined_df = joined_df.withColumn(
        "class_code",
        F.when(F.isnotnull("stored") & F.isnotnull("rerun"), F.col("class_code")),
    )
    loss_aggs = (
        F.avg(P.loss(side, "class_code", len(CLASSES))).alias(f"{side}_loss")
        for side in dfs_by_side
    )
    comparison_df = joined_df.groupBy("model").agg(
        F.count("class_code").alias("n_compared"), *loss_aggs
    )
    return comparison_df.withColumn(
        "promoted", F.expr(f"(stored_loss - rerun_loss > {min_gain!r}D) IS TRUE")
    )
