"""Validate and deduplicate prediction logs, and build the input of the second-level (stacking) model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import CLASSES, MODELS, TEST, TRAIN
from cohortcast.functions import probability as P
from cohortcast.operators.ensembling import align_predictions

N_CLASSES = len(CLASSES)

FIT_KEY = ("device_id", "model", "fold", "bag")


def is_valid() -> Column:
    return P.is_valid("probability", N_CLASSES)


def get_invalid_predictions(prediction_log: DataFrame) -> DataFrame:
    return prediction_log.filter(~is_valid())


def get_latest_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the latest valid row per device and model. A later invalid row never supersedes a valid one.

    Probabilities are aggregated element by element, because Spark can use hash aggregation for scalars but falls
    back to sort aggregation for arrays.
    """

    def get_latest_value(column: str) -> Column:
        if column != "probability":
            return F.max_by(column, "row_pos").alias(column)
        return F.array(
            *(F.max_by(F.get(column, index), "row_pos") for index in range(N_CLASSES))
        ).alias(column)

    value_columns = [
        column
        for column in prediction_log.columns
        if column not in ("device_id", "model", "row_pos")
    ]
    return (
        prediction_log.filter(is_valid())
        .groupBy("device_id", "model")
        .agg(*map(get_latest_value, value_columns))
    )


def labelled_predictions(prediction_log: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the latest predictions for labelled devices, with their ``target``."""
    labels = devices.filter("target IS NOT NULL").select("device_id", "target")
    return get_latest_predictions(prediction_log.drop("split")).join(
        labels, "device_id"
    )


def deduplicate_fits(fit_predictions: DataFrame) -> DataFrame:
    """Return the valid per-fit predictions without duplicates from retried writes. Supports batch and streaming input.

    A retried write duplicates the entire row. Batch input is deduplicated on all columns, which avoids a sort.
    Streaming input is deduplicated on ``FIT_KEY`` alone, which keeps the state small.
    """
    return fit_predictions.filter(is_valid()).dropDuplicates(
        list(FIT_KEY) if fit_predictions.isStreaming else None
    )


def with_split(devices: DataFrame) -> DataFrame:
    """Add a ``split`` column: test if ``target`` is null, train otherwise."""
    return devices.withColumn(
        "split", F.when(F.isnull("target"), TEST).otherwise(TRAIN)
    )


def stacking_candidates(prediction_log: DataFrame, devices: DataFrame) -> DataFrame:
    """Join every device to the latest probabilities from each of the six models.

    ``problem`` holds the reason a device is excluded from stacking, or null if it is eligible.
    """
    aligned = align_predictions(
        get_latest_predictions(prediction_log.drop("split", "fold")),
        ["device_id"],
        MODELS,
    )
    unknown_class = F.when(~F.col("target").isin(*CLASSES), "unknown_class")
    exclusion_reason = F.when(
        F.expr("complete IS NOT TRUE"), "missing_model"
    ).otherwise(unknown_class)
    return (
        with_split(devices)
        .join(aligned, "device_id", "left")
        .withColumn("problem", exclusion_reason)
        .drop("complete")
    )


def aligned_predictions(prediction_log: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the devices eligible for stacking: all six models are present, and the target is a known class or null."""
    return (
        stacking_candidates(prediction_log, devices)
        .filter("problem IS NULL")
        .drop("problem")
    )


def expand_probability_columns(df: DataFrame) -> DataFrame:
    """Replace the ``probability`` array with the columns ``p0`` to ``p11``, preserving column order."""
    index = df.columns.index("probability")
    class_columns = P.spread("probability", P.probability_column_names(N_CLASSES))
    return df.select(*df.columns[:index], *class_columns, *df.columns[index + 1 :])


def explode_by_class(
    df: DataFrame,
    classes: Sequence[str],
    array_columns: Sequence[str] = ("probability",),
) -> DataFrame:
    """Explode each row into one row per ``class_name``, replacing each of ``array_columns`` with that class's value."""
    exploded = df.select(
        "*", F.posexplode(P.class_array(classes)).alias("_class", "class_name")
    )
    return exploded.withColumns(
        {name: F.get(name, "_class") for name in array_columns}
    ).drop("_class")
