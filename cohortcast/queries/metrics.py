"""Queries that evaluate each model's latest out-of-fold predictions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortcast.domain import CLASSES, MISSING
from cohortcast.operators import metrics
from cohortcast.plans.predictions import labelled_predictions
from cohortcast.queries.predictions import LATEST_PREDICTIONS_SQL, PREDICTION_LOSSES_SQL
from cohortcast.sources.tables import ParquetTables


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multiclass log loss per model."""
    return _score(spark, data_dir, metrics.log_loss, "model")


LOG_LOSS_SQL = f"SELECT model, count(*) AS n_devices, avg(loss) AS log_loss FROM ({PREDICTION_LOSSES_SQL}) GROUP BY ALL"


def log_loss_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per model and fold to assess stability. Predictions with a null fold are grouped under -1."""
    return _score(spark, data_dir, metrics.log_loss, "model", "fold")


LOG_LOSS_BY_FOLD_SQL = f"""
    SELECT model, coalesce(fold, -1) AS fold, count(*) AS n_devices, avg(loss) AS log_loss
    FROM ({PREDICTION_LOSSES_SQL}) GROUP BY ALL
"""


def log_loss_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unclipped log loss per model, which exposes predictions that assign the true class zero probability."""
    return _score(spark, data_dir, metrics.raw_log_loss, "model")


RAW_LOG_LOSS_SQL = f"""
    SELECT model, count(*) AS n_devices, count(*) FILTER (chance = 0) AS n_zero,
           if(min(chance) = 0, 'infinity'::DOUBLE, avg(-ln(nullif(chance, 0)))) AS log_loss,
           avg(-ln(nullif(chance, 0))) AS finite_log_loss
    FROM ({PREDICTION_LOSSES_SQL}) GROUP BY model
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1 accuracy per model."""
    return _score(spark, data_dir, metrics.accuracy, "model")


ACCURACY_SQL = f"""
    SELECT model, count(*) AS n_devices, count(*) FILTER (predicted = target) AS n_correct,
           n_correct / n_devices AS accuracy
    FROM ({PREDICTION_LOSSES_SQL}) GROUP BY model
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per model, true class and predicted class."""
    return _score(spark, data_dir, metrics.confusion_matrix, "model")


CONFUSION_MATRIX_SQL = f"""
    SELECT *, n_devices / sum(n_devices) OVER (PARTITION BY model, target) AS share
    FROM (SELECT model, target, predicted, count(*) AS n_devices FROM ({PREDICTION_LOSSES_SQL}) GROUP BY ALL)
"""


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with observed frequency per model and class, in ten equal-width bins."""
    return _score(spark, data_dir, metrics.calibration, "model")


CALIBRATION_SQL = f"""
    SELECT model, class_name, least(floor(p * 10), 9)::INT AS bin, count(*) AS n_devices,
           count(*) FILTER (class_name = target) AS n_true, avg(p) AS mean_probability,
           n_true / n_devices AS observed_share
    FROM (
        SELECT model, target, unnest(probability) AS p, unnest({list(CLASSES)}) AS class_name
        FROM ({LATEST_PREDICTIONS_SQL}) JOIN stack_devices USING (device_id) WHERE target IN {CLASSES}
    )
    GROUP BY model, class_name, bin
"""


def _score(
    spark: SparkSession,
    data_dir: str,
    metric: Callable[..., DataFrame],
    *group_cols: str,
) -> DataFrame:
    tables = ParquetTables(spark, data_dir)
    labelled = labelled_predictions(
        tables["stored_predictions"], tables["stack_devices"]
    ).fillna(MISSING, ["fold"])
    return metric(labelled, "target", CLASSES, group_cols).withColumnRenamed(
        "n_rows", "n_devices"
    )
