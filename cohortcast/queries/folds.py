"""Queries that assign and summarize cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import TRAIN
from cohortcast.jobs.settings import QUICK
from cohortcast.operators.folds import expand_fold_roles
from cohortcast.plans.devices import attach_folds, assign_device_folds
from cohortcast.plans.features import activity_features
from cohortcast.queries.activity import ACTIVITY_FEATURES_SQL
from cohortcast.session import run_concurrently
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import create_table, new_scratch_path


def folds_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training devices to five stratified folds with a seeded shuffle, and write the result."""
    folds = assign_device_folds(
        ParquetTables(spark, data_dir)["gender_age_train"],
        QUICK.n_folds,
        QUICK.fold_seed,
    )
    return create_table(folds, new_scratch_path(spark, "folds"))


def folds_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five stratified folds, formed by splitting each class into contiguous blocks in source order."""
    return create_table(
        assign_device_folds(
            ParquetTables(spark, data_dir)["gender_age_train"], QUICK.n_folds
        ),
        new_scratch_path(spark, "folds"),
    )


ORDERED_FOLDS_SQL = """
    SELECT device_id, target, (ntile(5) OVER (PARTITION BY target ORDER BY row_pos) - 1)::INT AS fold
    FROM gender_age_train
"""


def fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training features partitioned by fold, and summarize class balance and activity per fold and role.

    Partitioning lets ``operators.folds.split_fold`` read a fold's training or held-out set without scanning the other.
    """
    tables = ParquetTables(spark, data_dir)
    features, folds = run_concurrently(
        spark,
        [
            lambda: activity_features(tables),
            lambda: assign_device_folds(tables["gender_age_train"], QUICK.n_folds),
        ],
    )
    train = attach_folds(features.filter(F.col("split") == TRAIN), folds)
    partitioned = create_table(
        train, new_scratch_path(spark, "fold_sets"), partition_by=["fold"]
    )
    return (
        expand_fold_roles(partitioned, QUICK.n_folds)
        .groupBy("fold", "role", "target")
        .agg(
            F.count("*").alias("n_devices"),
            F.expr("count_if(app = 1)").alias("n_active"),
            F.sum("device_occur").alias("total_occur"),
        )
    )


FOLD_BALANCE_SQL = f"""
    SELECT fit::INT AS fold, if(fit = own_fold, 'held_out', 'fit') AS role, target, count(*) AS n_devices,
           count(*) FILTER (app = 1) AS n_active, sum(device_occur)::BIGINT AS total_occur
    FROM (
        SELECT target, app, device_occur, fold AS own_fold, unnest(range(5)) AS fit
        FROM ({ACTIVITY_FEATURES_SQL}) JOIN ({ORDERED_FOLDS_SQL}) USING (device_id, target)
    )
    GROUP BY ALL
"""
