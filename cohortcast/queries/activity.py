"""Queries on events, apps and labels, including the main feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.plans import activity, apps, features, usage
from cohortcast.plans.devices import listed_devices
from cohortcast.queries.handsets import (
    HANDSET_FEATURES_SQL,
    HANDSET_FREQUENCIES_SQL,
    TRAIN_TEST_DEVICES_SQL,
)
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import create_table, new_scratch_path

SAMPLE_APP_ROWS = 10_000

DEVICE_APP_ROWS_SQL = """
    SELECT row_pos, event_id, app_id, device_id
    FROM app_events JOIN device_events USING (event_id) WHERE device_id IS NOT NULL
"""

CATEGORY_CODES_SQL = """
    SELECT category, (row_number() OVER (ORDER BY min(row_pos)) - 1)::INT AS category_code
    FROM label_categories WHERE category IS NOT NULL GROUP BY category
"""

EXPANDED_ROWS_SQL = f"""
    SELECT device_id, app_rows.row_pos, app_id, label_id, category,
           count(*) OVER (PARTITION BY device_id, app_id) AS nbr_same_app,
           count(*) OVER (PARTITION BY device_id, label_id) AS nbr_same_label,
           count(*) OVER (PARTITION BY device_id, category) AS nbr_same_category
    FROM ({DEVICE_APP_ROWS_SQL}) app_rows
    LEFT JOIN app_labels USING (app_id) LEFT JOIN label_categories USING (label_id)
"""

ACTIVITY_TOTALS_SQL = f"""
    SELECT device_id, count(*) AS device_occur, sum(nbr_same_label)::BIGINT AS sum_of_labels,
           sum(nbr_same_app)::BIGINT AS sum_of_app, sum(nbr_same_category)::BIGINT AS sum_of_category
    FROM ({EXPANDED_ROWS_SQL}) GROUP BY device_id
"""


def join_event_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each app row to the device of its event. Unmatched rows are kept, with ``event_known`` set to false."""
    tables = ParquetTables(spark, data_dir)
    return activity.attach_devices(
        tables["app_events"].drop("is_active"), tables["device_events"]
    )


APP_ROW_DEVICES_SQL = """
    SELECT row_pos, app_events.event_id, app_id, device_id, device_events.event_id IS NOT NULL AS event_known
    FROM app_events LEFT JOIN device_events ON app_events.event_id = device_events.event_id
"""


def join_label_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each app label to its category name, keeping duplicates."""
    tables = ParquetTables(spark, data_dir)
    return apps.attach_categories(tables["app_labels"], tables["label_categories"])


APP_CATEGORIES_SQL = "SELECT app_id, label_id, category FROM app_labels LEFT JOIN label_categories USING (label_id)"


def seen_app_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of apps that occur in events, with app, label and category codes and label frequencies."""
    tables = ParquetTables(spark, data_dir)
    return apps.encode_app_labels(
        tables["app_events"], tables["app_labels"], tables["label_categories"]
    )


SEEN_APP_LABELS_SQL = f"""
    WITH apps AS (
        SELECT app_id, (row_number() OVER (ORDER BY app_id) - 1)::INT AS app_code FROM app_events GROUP BY app_id
    ), labels AS (
        SELECT *, count(*) OVER (PARTITION BY label_id) AS label_occurence FROM app_labels
    )
    SELECT app_id, label_id, app_code, (dense_rank() OVER (ORDER BY label_id) - 1)::INT AS label_code,
           coalesce(category_code, -1) AS category_code, label_occurence
    FROM labels JOIN apps USING (app_id)
    LEFT JOIN label_categories USING (label_id) LEFT JOIN ({CATEGORY_CODES_SQL}) USING (category)
"""


def device_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct events per device and app."""
    tables = ParquetTables(spark, data_dir)
    return activity.device_app_usage(tables["app_events"], tables["device_events"])


DEVICE_APP_COUNTS_SQL = f"""
    SELECT device_id, app_id, count(*) AS n_rows, count(DISTINCT event_id) AS n_events
    FROM ({DEVICE_APP_ROWS_SQL}) GROUP BY ALL
"""


def device_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct apps per device and label. Unlabelled apps are counted under label -1."""
    tables = ParquetTables(spark, data_dir)
    app_counts = activity.device_app_counts(
        tables["app_events"], tables["device_events"]
    )
    return activity.device_label_counts(app_counts, tables["app_labels"])


DEVICE_LABEL_COUNTS_SQL = f"""
    SELECT device_id, coalesce(label_id, -1) AS label_id, count(*) AS n_rows, count(DISTINCT app_id) AS n_apps
    FROM ({EXPANDED_ROWS_SQL}) GROUP BY ALL
"""


def device_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per device and app category, with each category's share of the device's total."""
    tables = ParquetTables(spark, data_dir)
    app_counts = activity.device_app_counts(
        tables["app_events"], tables["device_events"]
    )
    return activity.device_category_counts(
        app_counts, tables["app_labels"], tables["label_categories"]
    )


DEVICE_CATEGORY_COUNTS_SQL = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY device_id) AS share
    FROM (
        SELECT device_id, coalesce(category_code, -1) AS category_code, category, count(*) AS n_rows
        FROM ({EXPANDED_ROWS_SQL}) LEFT JOIN ({CATEGORY_CODES_SQL}) USING (category) GROUP BY ALL
    )
"""


def entity_count_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four activity totals for every device with app rows, whether or not it is listed in a split."""
    tables = ParquetTables(spark, data_dir)
    app_counts = activity.device_app_counts(
        tables["app_events"], tables["device_events"]
    )
    return activity.activity_totals(
        app_counts, tables["app_labels"], tables["label_categories"]
    )


def occurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed device, app row and label, with the device's totals.

    Each row also has the device's row counts for the same app, label and category.
    """
    tables = ParquetTables(spark, data_dir)
    return activity.build_expanded_rows(
        listed_devices(tables),
        tables["app_events"],
        tables["device_events"],
        tables["app_labels"],
        tables["label_categories"],
    )


OCCURRENCE_COUNTS_SQL = f"""
    SELECT split, device_id, row_pos, app_id, label_id,
           coalesce(nbr_same_app, -1) AS nbr_same_app, coalesce(nbr_same_label, -1) AS nbr_same_label,
           coalesce(nbr_same_category, -1) AS nbr_same_category, coalesce(device_occur, 1) AS device_occur,
           coalesce(sum_of_app, -1) AS sum_of_app, coalesce(sum_of_labels, -1) AS sum_of_labels,
           coalesce(sum_of_category, -1) AS sum_of_category
    FROM ({TRAIN_TEST_DEVICES_SQL})
    LEFT JOIN ({EXPANDED_ROWS_SQL}) USING (device_id) LEFT JOIN ({ACTIVITY_TOTALS_SQL}) USING (device_id)
"""


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the main feature table: eleven handset, frequency and activity features per listed device."""
    return create_table(
        features.activity_features(ParquetTables(spark, data_dir)),
        new_scratch_path(spark, "activity_features"),
    )


ACTIVITY_FEATURES_SQL = f"""
    SELECT split, device_id, target, codes.phone_brand, codes.device_model,
           coalesce(phone_brand_occurence, -1) AS phone_brand_occurence,
           coalesce(device_model_occurence, -1) AS device_model_occurence,
           if(device_occur IS NULL, -1, 1) AS app, app AS label, app AS category,
           coalesce(device_occur, 1) AS device_occur, coalesce(sum_of_labels, -1) AS sum_of_labels,
           coalesce(sum_of_app, -1) AS sum_of_app, coalesce(sum_of_category, -1) AS sum_of_category
    FROM ({HANDSET_FEATURES_SQL}) codes
    LEFT JOIN ({HANDSET_FREQUENCIES_SQL}) USING (device_id) LEFT JOIN ({ACTIVITY_TOTALS_SQL}) USING (device_id)
"""


def activity_features_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main feature table from only the first 10,000 app rows, for quick trial runs."""
    return features.activity_features(ParquetTables(spark, data_dir), SAMPLE_APP_ROWS)


TRIAL_ACTIVITY_FEATURES_SQL = f"""
    WITH first_rows AS (SELECT * FROM app_events ORDER BY row_pos LIMIT {SAMPLE_APP_ROWS})
    SELECT * FROM (WITH app_events AS (SELECT * FROM first_rows) {ACTIVITY_FEATURES_SQL})
"""


def bucketed_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main feature table from bucketed copies of the event tables, so that they join without a shuffle."""
    tables = ParquetTables(spark, data_dir).with_bucketed_events(
        new_scratch_path(spark, "bucketed")
    )
    return features.activity_features(tables)


BUCKETED_ACTIVITY_FEATURES_SQL = ACTIVITY_FEATURES_SQL


def event_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the usage feature table: event time, location and app usage features per listed device."""
    return create_table(
        usage.usage_features(ParquetTables(spark, data_dir)),
        new_scratch_path(spark, "usage_features"),
    )


USAGE_FEATURES_SQL = f"""
    WITH by_event AS (
        SELECT split, device_id, count(event_id) AS n_events, count(DISTINCT event_time::DATE) AS n_days,
               count(*) FILTER (hour(event_time) BETWEEN 0 AND 5) AS n_night,
               count(*) FILTER (hour(event_time) BETWEEN 6 AND 11) AS n_morning,
               count(*) FILTER (hour(event_time) BETWEEN 12 AND 17) AS n_afternoon,
               count(*) FILTER (hour(event_time) BETWEEN 18 AND 23) AS n_evening,
               count(*) FILTER (located) AS n_located,
               median(longitude) FILTER (located) AS median_longitude,
               median(latitude) FILTER (located) AS median_latitude
        FROM ({TRAIN_TEST_DEVICES_SQL}) LEFT JOIN (
            SELECT *, abs(longitude) <= 180 AND abs(latitude) <= 90 AND NOT (longitude = 0 AND latitude = 0) AS located
            FROM device_events
        ) USING (device_id)
        GROUP BY ALL
    ), by_app AS (
        SELECT split, device_id, count(DISTINCT app_id) AS n_apps,
               count(DISTINCT app_id) FILTER (is_active = 1) AS n_active_apps,
               avg(is_active) FILTER (is_active IN (0, 1)) AS active_share
        FROM ({TRAIN_TEST_DEVICES_SQL}) LEFT JOIN device_events USING (device_id) LEFT JOIN app_events USING (event_id)
        GROUP BY ALL
    )
    SELECT * FROM by_event JOIN by_app USING (split, device_id)
"""
