"""Streaming jobs that score devices and aggregate model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import CLASSES, DEVICE_KEY
from cohortcast.functions import probability as P
from cohortcast.learners import load_model
from cohortcast.operators.ensembling import average
from cohortcast.operators.metrics import with_class_code
from cohortcast.operators.skew import (
    deduplicate_within_batches,
    keep_latest_within_batches,
)
from cohortcast.plans.predictions import FIT_KEY, N_CLASSES, deduplicate_fits, is_valid
from cohortcast.sources.batch_tables import AppendTable
from cohortcast.sources.state_table import StateTable
from cohortcast.streaming.keyed_state import latest_changes
from cohortcast.streaming.runner import CATCH_UP, StreamJob, Trigger, each_batch, start


def score_devices(
    devices: DataFrame,
    features: DataFrame,
    model_path: str,
    folder: str,
    trigger: Trigger = CATCH_UP,
) -> StreamJob:
    """Join incoming devices to the static ``features`` and append a saved model's ``probability`` for each.

    The join key is ``split`` and ``device_id``. The model is loaded once. Each micro-batch is scored as a static
    DataFrame, so models of any size work. Writes are keyed by batch ID, so replaying a batch is idempotent.
    """
    model = load_model(devices.sparkSession, model_path)
    schema = "split string, device_id bigint, probability array<double>"
    scores_table = AppendTable(devices.sparkSession, f"{folder}/scores", schema)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.write(
            batch_id, model.predict(batch_df.join(features, list(DEVICE_KEY)))
        )

    return start(
        each_batch(devices.select(*DEVICE_KEY), score_batch),
        folder,
        trigger,
        scores_table.read,
    )


def keep_fit_averages(
    fits: DataFrame, folder: str, trigger: Trigger = CATCH_UP
) -> StreamJob:
    """Maintain ``n_fits`` and mean ``probability`` per device and model, deduplicating retried writes however late."""
    keys = ["device_id", "model"]
    schema = "device_id bigint, model string, n_fits bigint, probability array<double>"
    means = StateTable(fits.sparkSession, f"{folder}/means", schema, keys)
    changes_df = average(
        deduplicate_fits(deduplicate_within_batches(fits, FIT_KEY)),
        keys,
        N_CLASSES,
        F.count("*").alias("n_fits"),
    )
    return start(
        each_batch(changes_df, lambda df, batch_id: means.write(batch_id, df)),
        folder,
        trigger,
        means.read,
    )


def keep_log_losses(
    written: DataFrame, devices: DataFrame, folder: str, trigger: Trigger = CATCH_UP
) -> StreamJob:
    """Maintain each model's out-of-fold ``log_loss`` over its ``n_devices`` latest predictions. ``devices`` is static.

    The state store holds the loss of the latest valid row per device and model, and a micro-batch looks up only the
    devices it contains. Each model has a running count and an exact sum. A micro-batch adds its new losses and
    retracts the ones they supersede.
    """
    schema = "model string, n_devices bigint, total decimal(38, 18)"
    scores_table = StateTable(
        written.sparkSession,
        f"{folder}/scores",
        schema,
        ["model"],
        ["n_devices", "total"],
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        sums = F.sum("sign").alias("n_devices"), F.expr(
            "sum(sign * cast(loss AS decimal(20, 18)))"
        ).alias("total")
        scores_table.write(batch_id, batch_df.groupBy("model").agg(*sums))

    def read_log_losses() -> DataFrame:
        return scores_table.read().selectExpr(
            "model", "n_devices", "double(total) / n_devices AS log_loss"
        )

    # Deduplicate before joining the labels, so a hot device key sends few rows to the join and the state store.
    valid_df = written.select("device_id", "model", "row_pos", "probability").filter(
        is_valid()
    )
    labels_df = with_class_code(devices, "target", CLASSES).select(
        "device_id", "class_code"
    )
    labelled_df = keep_latest_within_batches(
        valid_df, ["device_id", "model"], "row_pos"
    ).join(labels_df, "device_id")
    losses_df = labelled_df.withColumn(
        "loss", P.loss("probability", "class_code", N_CLASSES)
    )
    changes_df = latest_changes(losses_df, "device_id", "model", "row_pos", "loss")
    return start(
        each_batch(changes_df, update_totals), folder, trigger, read_log_losses
    )
