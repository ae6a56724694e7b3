"""Queries that read a table as a stream, process all available data, and return the streaming job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import DEVICE_KEY, HELD_OUT, TEST
from cohortcast.jobs import experiments
from cohortcast.jobs.settings import QUICK
from cohortcast.learners import load_model
from cohortcast.plans.predictions import expand_probability_columns, explode_by_class
from cohortcast.queries.activity import ACTIVITY_TOTALS_SQL
from cohortcast.queries.handsets import HANDSET_CONFLICTS_SQL
from cohortcast.queries.learners import HELD_OUT_FOLD
from cohortcast.queries.metrics import LOG_LOSS_SQL
from cohortcast.queries.predictions import DISTINCT_FITS_SQL, MEAN_PROBABILITIES_SQL
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import create_table, new_scratch_path
from cohortcast.streaming import devices, predictions


def stream_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each device's four activity totals from streamed app rows."""
    tables = ParquetTables(spark, data_dir)
    static_tables = (
        tables["device_events"],
        tables["app_labels"],
        tables["label_categories"],
    )
    return devices.keep_activity_totals(
        tables.stream("app_events"), *static_tables, new_scratch_path(spark, "stream")
    ).finish()


FINAL_ACTIVITY_TOTALS_SQL = ACTIVITY_TOTALS_SQL


def stream_handset_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first handset record per device from a stream that may arrive out of order."""
    handset_stream = ParquetTables(spark, data_dir).stream("phone_brand_device_model")
    return devices.keep_first_handsets(
        handset_stream, new_scratch_path(spark, "stream")
    ).finish()


FINAL_HANDSETS_SQL = f"SELECT * EXCLUDE (n_variants) FROM ({HANDSET_CONFLICTS_SQL})"


def stream_event_device_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich app rows with their event's device and timestamp using a stream-stream join."""
    tables = ParquetTables(spark, data_dir)
    app_events = tables.stream("app_events")
    device_events = tables.stream("device_events")
    return devices.join_event_streams(
        app_events, device_events, new_scratch_path(spark, "stream")
    ).finish()


MATCHED_APP_ROWS_SQL = """
    SELECT row_pos, event_id, app_id, device_id, event_time FROM app_events JOIN device_events USING (event_id)
"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct devices per hour of event time, updating the counts as late events arrive."""
    events = ParquetTables(spark, data_dir).stream("device_events")
    return devices.watch_hourly_activity(
        events, new_scratch_path(spark, "stream")
    ).finish()


HOURLY_ACTIVITY_SQL = """
    SELECT event_time::DATE AS event_date, hour(event_time)::INT AS event_hour, count(*) AS n_events,
           count(DISTINCT device_id) AS n_devices, count(*) - count(device_id) AS n_anonymous
    FROM device_events WHERE event_time IS NOT NULL GROUP BY ALL
"""


def stream_bag_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running mean probabilities per device and model as individual fits complete."""
    fit_stream = ParquetTables(spark, data_dir).stream("fit_predictions")
    return expand_probability_columns(
        predictions.keep_fit_averages(
            fit_stream, new_scratch_path(spark, "stream")
        ).finish()
    )


FIT_AVERAGES_SQL = f"SELECT device_id, model, count(*) AS n_fits, {MEAN_PROBABILITIES_SQL} FROM ({DISTINCT_FITS_SQL}) GROUP BY ALL"


def stream_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each model's out-of-fold log loss from streamed predictions and their corrections."""
    tables = ParquetTables(spark, data_dir)
    prediction_stream = tables.stream("stored_predictions")
    return predictions.keep_log_losses(
        prediction_stream, tables["stack_devices"], new_scratch_path(spark, "stream")
    ).finish()


FINAL_LOG_LOSS_SQL = LOG_LOSS_SQL


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed held-out and test devices with a saved extra trees model, and join the model's batch scores."""
    tables = ParquetTables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream")
    examples = experiments.build_activity_examples(tables, QUICK.n_folds)
    QUICK.extra_trees.fit(examples, [HELD_OUT_FOLD]).save(spark, f"{scratch_dir}/model")
    features = create_table(
        experiments.select_unseen_rows(examples.rows, HELD_OUT_FOLD),
        f"{scratch_dir}/features",
    )

    held_out = (
        spark.readStream.schema("split string, device_id bigint")
        .parquet(f"{scratch_dir}/features")
        .filter(F.col("split") == HELD_OUT)
    )
    device_stream = held_out.unionByName(
        tables.stream("gender_age_test").withColumn("split", F.lit(TEST))
    )
    stream_scores = predictions.score_devices(
        device_stream, features, f"{scratch_dir}/model", scratch_dir
    ).finish()

    batch_scores = load_model(spark, f"{scratch_dir}/model").predict(
        features, "batch_probability"
    )
    probability_columns = ["probability", "batch_probability"]
    return explode_by_class(
        stream_scores.join(batch_scores, list(DEVICE_KEY)),
        examples.classes,
        probability_columns,
    ).select(*DEVICE_KEY, "class_name", *probability_columns)
