"""Queries that store, average, blend and submit predictions."""

from __future__ import annotations

import posixpath
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import CLASSES, DEVICE_KEY, MODELS
from cohortcast.functions import probability as P
from cohortcast.jobs.merges import merge_rerun, store_predictions
from cohortcast.jobs.promotion import promote_reruns
from cohortcast.jobs.submissions import (
    ScoredSubmission,
    write_model_submission,
    write_scored_submissions,
)
from cohortcast.operators.ensembling import (
    average,
    fit_mixing_weights,
    build_meta_features,
)
from cohortcast.operators.metrics import with_class_code
from cohortcast.plans.predictions import (
    N_CLASSES,
    aligned_predictions,
    get_latest_predictions,
    deduplicate_fits,
    expand_probability_columns,
)
from cohortcast.session import run_concurrently
from cohortcast.sources.csv_files import read_header
from cohortcast.sources.prediction_store import PredictionStore
from cohortcast.sources.submission import read_submission
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import new_scratch_path, create_small_df

RUN_TIME = datetime(2025, 3, 10, 9, 5)

_IS_VALID_SQL = (
    "len(probability) = 12 AND len([p FOR p IN probability IF p BETWEEN 0 AND 1]) = 12"
)

PROBABILITY_COLUMNS_SQL = ", ".join(
    f"probability[{i + 1}] AS p{i}" for i in range(N_CLASSES)
)

MEAN_PROBABILITIES_SQL = ", ".join(
    f"avg(probability[{i + 1}]) AS p{i}" for i in range(N_CLASSES)
)

LATEST_PREDICTIONS_SQL = f"""
    SELECT device_id, model, split, fold, probability FROM stored_predictions WHERE {_IS_VALID_SQL}
    QUALIFY row_number() OVER (PARTITION BY device_id, model ORDER BY row_pos DESC) = 1
"""

VALID_PREDICTIONS_SQL = f"SELECT * FROM stored_predictions WHERE {_IS_VALID_SQL}"

DISTINCT_FITS_SQL = f"SELECT DISTINCT * FROM fit_predictions WHERE {_IS_VALID_SQL}"

STACKABLE_DEVICES_SQL = f"""
    SELECT if(target IS NULL, 'test', 'train') AS split, device_id, target, row_pos
    FROM stack_devices
    WHERE (target IS NULL OR target IN {CLASSES})
      AND device_id IN (
          SELECT device_id FROM ({LATEST_PREDICTIONS_SQL}) WHERE model IN {MODELS} GROUP BY ALL HAVING count(*) = 6
      )
"""


def prediction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest valid prediction per device and model to the prediction store, and read it back."""
    store = _build_prediction_store(ParquetTables(spark, data_dir))
    return expand_probability_columns(
        store.read().select("device_id", "model", "split", "fold", "probability")
    )


STORED_PREDICTIONS_SQL = f"SELECT device_id, model, split, fold, {PROBABILITY_COLUMNS_SQL} FROM ({LATEST_PREDICTIONS_SQL})"


def prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a rerun's averaged predictions into the store, and return every row with its merge action."""
    tables = ParquetTables(spark, data_dir)
    store = _build_prediction_store(tables)
    actions = merge_rerun(tables["fit_predictions"], store)
    merged = (
        store.read()
        .join(actions, ["device_id", "model"], "left")
        .fillna("kept", ["action"])
    )
    return expand_probability_columns(
        merged.select("device_id", "model", "action", "probability")
    )


MERGED_PREDICTIONS_SQL = f"""
    WITH stored AS ({LATEST_PREDICTIONS_SQL}),
         rerun AS (SELECT device_id, model, {MEAN_PROBABILITIES_SQL} FROM ({DISTINCT_FITS_SQL}) GROUP BY ALL)
    SELECT device_id, model, 'kept' AS action, {PROBABILITY_COLUMNS_SQL} FROM stored ANTI JOIN rerun USING (device_id, model)
    UNION ALL BY NAME SELECT *, 'updated' AS action FROM rerun SEMI JOIN stored USING (device_id, model)
    UNION ALL BY NAME SELECT *, 'inserted' AS action FROM rerun ANTI JOIN stored USING (device_id, model)
"""


def rerun_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote reruns with lower log loss than the stored predictions, and report the outcome per model."""
    tables = ParquetTables(spark, data_dir)
    return promote_reruns(
        tables["fit_predictions"],
        tables["stack_devices"],
        _build_prediction_store(tables),
    )


def _log_loss_sql(probability_col: str) -> str:
    clipped = f"[least(greatest(p, 1e-15), 1 - 1e-15) FOR p IN {probability_col}]"
    return (
        f"-ln({clipped}[list_position({list(CLASSES)}, target)] / list_sum({clipped}))"
    )


PROMOTIONS_SQL = f"""
    WITH rerun AS (
        SELECT device_id, model, [{", ".join(P.probability_column_names(N_CLASSES))}] AS mean
        FROM (SELECT device_id, model, {MEAN_PROBABILITIES_SQL} FROM ({DISTINCT_FITS_SQL}) GROUP BY ALL)
    ), pairs AS (
        SELECT model, probability IS NOT NULL AS is_stored,
               {_log_loss_sql("probability")} AS old, {_log_loss_sql("mean")} AS new
        FROM ({LATEST_PREDICTIONS_SQL}) FULL JOIN rerun USING (device_id, model)
        LEFT JOIN stack_devices USING (device_id)
    )
    SELECT model, count(old + new) AS n_compared,
           avg(old) FILTER (new IS NOT NULL) AS stored_loss, avg(new) FILTER (old IS NOT NULL) AS rerun_loss,
           coalesce(rerun_loss < stored_loss - 1e-9, false) AS promoted,
           if(promoted, count(*), count(*) FILTER (is_stored)) AS n_published,
           if(promoted, avg(coalesce(new, old)), avg(old)) AS published_loss
    FROM pairs GROUP BY model
"""


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 72 stacking meta-features, one per model and class, for devices scored by all six models."""
    tables = ParquetTables(spark, data_dir)
    aligned = aligned_predictions(tables["stored_predictions"], tables["stack_devices"])
    return build_meta_features(
        aligned.select(*DEVICE_KEY, "target", *MODELS), MODELS, N_CLASSES
    )


_META_FEATURES_SQL = ", ".join(
    f"max(probability[{i + 1}]) FILTER (model = '{model}') AS {model}_p{i}"
    for model in MODELS
    for i in range(N_CLASSES)
)

ALIGNED_PREDICTIONS_SQL = f"""
    SELECT devices.split, device_id, target, {_META_FEATURES_SQL}
    FROM ({STACKABLE_DEVICES_SQL}) devices JOIN ({LATEST_PREDICTIONS_SQL}) USING (device_id) GROUP BY ALL
"""


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the valid test predictions across folds and bags for each device and model."""
    fit_predictions = deduplicate_fits(
        ParquetTables(spark, data_dir)["fit_predictions"].filter("split = 'test'")
    )
    count_cols = F.count("*").alias("n_fits"), F.count_distinct("fold").alias("n_folds")
    return expand_probability_columns(
        average(fit_predictions, ["device_id", "model"], N_CLASSES, *count_cols)
    )


FOLD_AVERAGES_SQL = f"""
    SELECT device_id, model, count(*) AS n_fits, count(DISTINCT fold) AS n_folds, {MEAN_PROBABILITIES_SQL}
    FROM ({DISTINCT_FITS_SQL}) WHERE split = 'test' GROUP BY ALL
"""


def bag_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average predictions across bags per device, model and fold. ``spread`` is the largest per-class range."""
    fit_predictions = deduplicate_fits(
        ParquetTables(spark, data_dir)["fit_predictions"]
    )
    keys = ["device_id", "model", "fold"]
    averaged = average(
        fit_predictions,
        keys,
        N_CLASSES,
        F.count("*").alias("n_bags"),
        P.max_elementwise_range("probability", N_CLASSES).alias("spread"),
    )
    return expand_probability_columns(
        averaged.select(*keys, "n_bags", "probability", "spread")
    )


_RANGES_SQL = ", ".join(
    f"max(probability[{i}]) - min(probability[{i}])" for i in range(1, N_CLASSES + 1)
)

BAG_AVERAGES_SQL = f"""
    SELECT device_id, model, fold, count(*) AS n_bags, {MEAN_PROBABILITIES_SQL}, greatest({_RANGES_SQL}) AS spread
    FROM ({DISTINCT_FITS_SQL}) GROUP BY ALL
"""


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each device's predictions across models with equal weights, as a simple alternative to stacking."""
    latest = get_latest_predictions(
        ParquetTables(spark, data_dir)["stored_predictions"].drop("split", "fold")
    )
    return expand_probability_columns(
        average(latest, ["device_id"], N_CLASSES, F.count("*").alias("n_models"))
    )


BLENDED_PREDICTIONS_SQL = f"""
    SELECT device_id, count(*) AS n_models, {MEAN_PROBABILITIES_SQL} FROM ({LATEST_PREDICTIONS_SQL}) GROUP BY ALL
"""


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize the six models' blend weights for out-of-fold log loss over 20 iterations, and return the history."""
    tables = ParquetTables(spark, data_dir)
    train = with_class_code(
        aligned_predictions(tables["stored_predictions"], tables["stack_devices"]),
        "target",
        CLASSES,
    )
    records = [
        (iteration, model, weight, step.log_loss)
        for iteration, step in enumerate(
            fit_mixing_weights(train, MODELS, "class_code", N_CLASSES, iterations=20)
        )
        for model, weight in zip(MODELS, step.weights)
    ]
    return create_small_df(
        spark, records, "iteration int, model string, weight double, log_loss double"
    )


def submission_sink(
    spark: SparkSession,
    data_dir: str,
    model: str = "boosted_activity",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write one model's submission CSV for the test devices, and read it back."""
    tables = ParquetTables(spark, data_dir)
    path = write_model_submission(
        tables["stored_predictions"],
        tables["stack_devices"],
        model,
        new_scratch_path(spark, "submission"),
        run_time,
    )
    submission = read_submission(spark, path, CLASSES)
    return expand_probability_columns(
        submission.select(
            "device_id",
            F.lit(posixpath.basename(path)).alias("file_name"),
            "probability",
        )
    )


SUBMISSION_SQL = f"""
    SELECT device_id, 'submission_2025-03-10-09-05.csv' AS file_name, {PROBABILITY_COLUMNS_SQL}
    FROM stack_devices
    JOIN ({LATEST_PREDICTIONS_SQL}) USING (device_id) WHERE target IS NULL AND model = 'boosted_activity'
"""


def scored_submission_sink(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write each base model's submission, named by its CV score, and return the file name, header and row count."""
    tables = ParquetTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "submissions")
    submissions = write_scored_submissions(
        tables["stored_predictions"], tables["stack_devices"], output_dir, run_time
    )

    def summarize_submission(submission: ScoredSubmission) -> tuple:
        model, score, path = submission
        header = ",".join(read_header(spark, path))
        n_lines = read_submission(spark, path, CLASSES).count()
        return model, score, posixpath.basename(path), header, n_lines

    records = run_concurrently(
        spark, [partial(summarize_submission, submission) for submission in submissions]
    )
    return create_small_df(
        spark,
        records,
        "model string, score double, file_name string, header string, n_lines bigint",
    )


PREDICTION_LOSSES_SQL = f"""
    SELECT model, fold, target, probability[place] AS chance, -ln(clipped[place] / list_sum(clipped)) AS loss,
           {list(CLASSES)}[list_position(probability, list_max(probability))] AS predicted
    FROM (
        SELECT *, list_position({list(CLASSES)}, target) AS place,
               [least(greatest(p, 1e-15), 1 - 1e-15) FOR p IN probability] AS clipped
        FROM ({LATEST_PREDICTIONS_SQL}) JOIN stack_devices USING (device_id) WHERE target IN {CLASSES}
    )
"""

SCORED_SUBMISSIONS_SQL = f"""
    SELECT model, score, printf('submission_%.6f_2025-03-10-09-05.csv', score) AS file_name,
           'device_id,{",".join(CLASSES)}' AS header, coalesce(n_lines, 0) AS n_lines
    FROM (SELECT model, avg(loss) AS score FROM ({PREDICTION_LOSSES_SQL}) WHERE model IN {MODELS} GROUP BY ALL)
    LEFT JOIN (
        SELECT model, count(*) AS n_lines
        FROM ({LATEST_PREDICTIONS_SQL}) JOIN stack_devices USING (device_id) WHERE target IS NULL GROUP BY ALL
    ) USING (model)
"""


def _build_prediction_store(tables: ParquetTables) -> PredictionStore:
    store = PredictionStore(tables.spark, new_scratch_path(tables.spark, "predictions"))
    store_predictions(tables["stored_predictions"], store)
    return store
