"""Queries that deduplicate, join and encode handset reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.plans import features, handsets
from cohortcast.plans.devices import listed_devices
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import create_table, new_scratch_path

TRAIN_TEST_DEVICES_SQL = """
    SELECT 'train' AS split, device_id, target FROM gender_age_train
    UNION ALL
    SELECT 'test', device_id, NULL FROM gender_age_test
"""

DEDUPLICATED_HANDSETS_SQL = """
    SELECT * FROM phone_brand_device_model QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY row_pos) = 1
"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first handset report, with its report count and distinct handset count."""
    return handsets.get_earliest_reports_with_conflicts(
        ParquetTables(spark, data_dir)["phone_brand_device_model"]
    )


HANDSET_CONFLICTS_SQL = f"""
    SELECT device_id, row_pos, phone_brand, device_model, n_rows, n_variants
    FROM ({DEDUPLICATED_HANDSETS_SQL})
    JOIN (
        SELECT device_id, count(*) AS n_rows, count(DISTINCT [phone_brand, device_model]) AS n_variants
        FROM phone_brand_device_model GROUP BY device_id
    ) USING (device_id)
"""


def join_device_handset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union train and test devices, without gender and age, and left join the first reported brand and model."""
    tables = ParquetTables(spark, data_dir)
    return handsets.attach_handsets(
        listed_devices(tables), tables["phone_brand_device_model"]
    )


DEVICE_HANDSETS_SQL = f"""
    SELECT split, device_id, target, phone_brand, device_model, row_pos IS NOT NULL AS has_handset
    FROM ({TRAIN_TEST_DEVICES_SQL}) LEFT JOIN ({DEDUPLICATED_HANDSETS_SQL}) USING (device_id)
"""


def encode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each reported device's brand and model as the number of devices with the same value."""
    return handsets.handset_popularity(
        ParquetTables(spark, data_dir)["phone_brand_device_model"]
    )


HANDSET_FREQUENCIES_SQL = f"""
    SELECT device_id, phone_brand, device_model,
           count(*) OVER (PARTITION BY phone_brand) AS phone_brand_occurence,
           count(*) OVER (PARTITION BY device_model) AS device_model_occurence
    FROM ({DEDUPLICATED_HANDSETS_SQL})
"""


def handset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the handset feature table: the encoded brand and model of every train and test device."""
    return create_table(
        features.handset_features(ParquetTables(spark, data_dir)),
        new_scratch_path(spark, "handset_features"),
    )


HANDSET_FEATURES_SQL = f"""
    WITH coded AS (
        SELECT device_id,
               if(phone_brand IS NULL, -1, dense_rank() OVER (ORDER BY phone_brand NULLS LAST) - 1) AS brand,
               if(device_model IS NULL, -1, dense_rank() OVER (ORDER BY device_model NULLS LAST) - 1) AS model
        FROM ({DEDUPLICATED_HANDSETS_SQL})
    )
    SELECT split, device_id, target, coalesce(brand, -1)::INT AS phone_brand, coalesce(model, -1)::INT AS device_model
    FROM ({TRAIN_TEST_DEVICES_SQL}) LEFT JOIN coded USING (device_id)
"""
