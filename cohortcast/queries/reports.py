"""Profiling and data quality queries to run before building on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import ACTIVITY_FEATURES, HANDSET_CODES, MODELS
from cohortcast.operators import sketches
from cohortcast.operators.grouping import unpivot_columns, union_all
from cohortcast.plans import reports
from cohortcast.plans.features import activity_features
from cohortcast.queries.handsets import DEVICE_HANDSETS_SQL, TRAIN_TEST_DEVICES_SQL
from cohortcast.queries.predictions import VALID_PREDICTIONS_SQL
from cohortcast.sources.tables import ParquetTables

FEATURE_BINS = 32

# Midpoint between the frequency that must be reported (0.5%) and the frequency that must not be (0.4%).
HEAVY_HITTER_THRESHOLD = 0.0045

# Columns to estimate cardinality for, by table.
ENCODED_COLUMNS = {
    "phone_brand_device_model": HANDSET_CODES,
    "device_events": ("device_id",),
    "app_events": ("event_id", "app_id"),
    "app_labels": ("label_id",),
}


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's share and the baseline log loss of predicting the class priors."""
    return reports.class_distribution(
        ParquetTables(spark, data_dir)["gender_age_train"]
    )


CLASS_DISTRIBUTION_SQL = """
    SELECT target, (row_number() OVER (ORDER BY target) - 1)::INT AS class_code, n_devices, share,
           (count(*) OVER ())::INT AS n_classes, -sum(share * ln(share)) OVER () AS class_entropy
    FROM (
        SELECT target, count(*) AS n_devices, count(*) / sum(count(*)) OVER () AS share
        FROM gender_age_train GROUP BY target
    )
"""


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten duplicate key and referential integrity checks on the seven source tables."""
    return reports.source_integrity(ParquetTables(spark, data_dir))


SOURCE_INTEGRITY_SQL = f"""
    SELECT 'test_also_train' AS check_name, count(*) AS n_rows,
        count(*) FILTER (device_id IN (SELECT device_id FROM gender_age_train)) AS n_failed FROM gender_age_test
    UNION ALL SELECT 'test_without_handset', count(*),
        count(*) FILTER (device_id NOT IN (SELECT device_id FROM phone_brand_device_model)) FROM gender_age_test
    UNION ALL SELECT 'train_without_handset', count(*),
        count(*) FILTER (device_id NOT IN (SELECT device_id FROM phone_brand_device_model)) FROM gender_age_train
    UNION ALL SELECT 'handset_repeated', count(*), count(*) - count(DISTINCT device_id) FROM phone_brand_device_model
    UNION ALL SELECT 'event_without_listed_device', count(*),
        count(*) FILTER (device_id IS NULL OR device_id NOT IN (SELECT device_id FROM ({TRAIN_TEST_DEVICES_SQL})))
        FROM device_events
    UNION ALL SELECT 'app_row_without_event', count(*),
        count(*) FILTER (event_id NOT IN (SELECT event_id FROM device_events)) FROM app_events
    UNION ALL SELECT 'app_row_without_label', count(*),
        count(*) FILTER (app_id NOT IN (SELECT app_id FROM app_labels)) FROM app_events
    UNION ALL SELECT 'app_row_repeated', count(*), count(*) - count(DISTINCT [event_id, app_id]) FROM app_events
    UNION ALL SELECT 'app_label_repeated', count(*), count(*) - count(DISTINCT [app_id, label_id]) FROM app_labels
    UNION ALL SELECT 'app_label_without_category', count(*),
        count(*) FILTER (label_id NOT IN (SELECT label_id FROM label_categories WHERE category IS NOT NULL))
        FROM app_labels
"""


def activity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train and test devices that have handsets, events and app rows."""
    return reports.activity_coverage(ParquetTables(spark, data_dir))


ACTIVITY_COVERAGE_SQL = f"""
    WITH per_device AS (
        SELECT device_id, count(DISTINCT event_id) AS events, count(app_id) AS app_rows
        FROM device_events LEFT JOIN app_events USING (event_id) GROUP BY device_id
    )
    SELECT split, has_handset,
           CASE WHEN app_rows > 0 THEN 'apps' WHEN events > 0 THEN 'events_only' ELSE 'none' END AS activity,
           count(*) AS n_devices, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
           coalesce(sum(events), 0)::BIGINT AS n_events, coalesce(sum(app_rows), 0)::BIGINT AS n_app_rows
    FROM ({DEVICE_HANDSETS_SQL}) LEFT JOIN per_device USING (device_id) GROUP BY split, has_handset, activity
"""


def unseen_handset_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handset brands and models that appear in the test split but not in the train split."""
    return reports.unseen_handset_levels(ParquetTables(spark, data_dir))


UNSEEN_HANDSET_LEVELS_SQL = f"""
    SELECT feature, value, count(*) AS n_devices, count(*) / (SELECT count(*) FROM gender_age_test) AS share
    FROM (
        SELECT split, unnest(['phone_brand', 'device_model']) AS feature, unnest([phone_brand, device_model]) AS value
        FROM ({DEVICE_HANDSETS_SQL})
    )
    WHERE value IS NOT NULL GROUP BY feature, value HAVING bool_and(split = 'test')
"""


def prediction_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing predictions per first-level model and split. Incomplete models must be rerun before stacking."""
    tables = ParquetTables(spark, data_dir)
    return reports.prediction_audit(
        tables["stored_predictions"], tables["stack_devices"]
    )


PREDICTION_AUDIT_SQL = f"""
    WITH expected AS (
        SELECT split, device_id, unnest({list(MODELS)}) AS model
        FROM (VALUES ('train'), ('test')) splits(split)
        LEFT JOIN stack_devices ON split = if(target IS NULL, 'test', 'train')
    )
    SELECT model, split, count(device_id) AS n_devices, count(device_id) - count(valid) AS n_missing,
           (coalesce(sum(written), 0) - coalesce(sum(valid), 0))::BIGINT AS n_invalid,
           coalesce(sum(valid - 1), 0)::BIGINT AS n_superseded, n_missing = 0 AS complete
    FROM expected
    LEFT JOIN (
        SELECT device_id, model, count(*) AS written FROM stored_predictions GROUP BY ALL
    ) USING (device_id, model)
    LEFT JOIN (
        SELECT device_id, model, count(*) AS valid FROM ({VALID_PREDICTIONS_SQL}) GROUP BY ALL
    ) USING (device_id, model)
    GROUP BY model, split
"""


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct brands, models, devices, events, apps and labels."""
    tables = ParquetTables(spark, data_dir)
    return union_all(
        sketches.approx_distinct_counts(tables[table], columns)
        for table, columns in ENCODED_COLUMNS.items()
    )


def approx_app_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices per app and per label."""
    return reports.app_reach(ParquetTables(spark, data_dir))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 31 approximate quantiles that divide each activity feature into 32 bins, per split."""
    feature_values = unpivot_columns(
        activity_features(ParquetTables(spark, data_dir)),
        ACTIVITY_FEATURES,
        keep=["split"],
    )
    quantiles = feature_values.groupBy("split", "column_name").agg(
        F.count("*").alias("n_devices"),
        sketches.quantile_cuts("value", FEATURE_BINS).alias("cuts"),
    )
    quantiles = quantiles.select("*", F.posexplode("cuts").alias("place", "cut_value"))
    return quantiles.selectExpr(
        "split",
        "column_name AS feature",
        "place + 1 AS cut_no",
        "n_devices",
        "cut_value",
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the apps and devices that account for roughly 0.5% or more of the rows in their event table."""
    tables = ParquetTables(spark, data_dir)
    return union_all(
        sketches.heavy_hitters(
            tables[table], f"{kind}_id", HEAVY_HITTER_THRESHOLD
        ).selectExpr(f"'{kind}' AS kind", "item AS item_id", "approx_rows", "n_total")
        for kind, table in (("app", "app_events"), ("device", "device_events"))
    )
