"""Queries for categorical encoding, design matrices and feature scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import (
    ACTIVITY_FEATURES,
    ACTIVITY_TOTALS,
    DEVICE_KEY,
    HANDSET_CODES,
    TRAIN,
)
from cohortcast.functions import probability as P
from cohortcast.operators import grouping
from cohortcast.operators.design_matrix import DesignMatrix
from cohortcast.operators.encoding import (
    Vocabulary,
    get_class_names,
    fit_first_seen,
    fit_sorted,
    fit_sorted_vocabularies,
)
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.scaling import Scaler
from cohortcast.operators.skew import scale_shuffle_partitions
from cohortcast.plans import matrices
from cohortcast.plans.apps import fit_app_and_label_vocabularies
from cohortcast.plans.features import activity_features, handset_features
from cohortcast.plans.handsets import get_earliest_reports
from cohortcast.queries.activity import ACTIVITY_FEATURES_SQL, DEVICE_APP_ROWS_SQL
from cohortcast.queries.handsets import (
    DEDUPLICATED_HANDSETS_SQL,
    TRAIN_TEST_DEVICES_SQL,
)
from cohortcast.session import run_concurrently
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import create_table, materialize, new_scratch_path

FEATURE_VALUES_SQL = f"""
    SELECT split, device_id, unnest({list(ACTIVITY_FEATURES)}) AS feature,
           unnest([{", ".join(ACTIVITY_FEATURES)}]) AS raw_value
    FROM ({ACTIVITY_FEATURES_SQL})
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each brand, device model, label and app."""
    tables = ParquetTables(spark, data_dir)
    count_dfs = (
        grouping.value_counts(
            get_earliest_reports(tables["phone_brand_device_model"]), HANDSET_CODES
        ),
        grouping.value_counts(tables["app_labels"], ["label_id"]),
        grouping.value_counts(tables["app_events"], ["app_id"]),
    )
    return grouping.union_all(
        df.withColumn("value", F.col("value").cast("string")) for df in count_dfs
    )


VALUE_COUNTS_SQL = f"""
    SELECT column_name, value, count(*) AS n_rows
    FROM (
        SELECT 'phone_brand' AS column_name, phone_brand AS value FROM ({DEDUPLICATED_HANDSETS_SQL})
        UNION ALL SELECT 'device_model', device_model FROM ({DEDUPLICATED_HANDSETS_SQL})
        UNION ALL SELECT 'label_id', label_id::VARCHAR FROM app_labels
        UNION ALL SELECT 'app_id', app_id::VARCHAR FROM app_events
    )
    WHERE value IS NOT NULL GROUP BY ALL
"""


def encode_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vocabularies that map brands, models, observed apps and their labels to dense codes in sort order."""
    tables = ParquetTables(spark, data_dir)
    handset_vocabs, (app_vocab, label_vocab) = run_concurrently(
        spark,
        [
            lambda: fit_sorted_vocabularies(
                get_earliest_reports(tables["phone_brand_device_model"]), HANDSET_CODES
            ),
            lambda: fit_app_and_label_vocabularies(
                tables["app_events"], tables["app_labels"]
            ),
        ],
    )
    levels = grouping.union_all(
        vocabulary.levels.filter("value IS NOT NULL").selectExpr(
            f"'{column}' AS column_name", "string(value) AS value", "code"
        )
        for column, vocabulary in (
            handset_vocabs | {"app_id": app_vocab, "label_id": label_vocab}
        ).items()
    )
    return create_table(levels, new_scratch_path(spark, "vocabularies"))


SORTED_VOCABULARIES_SQL = f"""
    WITH texts AS (
        SELECT 'phone_brand' AS column_name, phone_brand AS level FROM ({DEDUPLICATED_HANDSETS_SQL})
        UNION SELECT 'device_model', device_model FROM ({DEDUPLICATED_HANDSETS_SQL})
    ), ids AS (
        SELECT 'app_id' AS column_name, app_id AS level FROM app_events
        UNION SELECT 'label_id', label_id FROM app_labels WHERE app_id IN (SELECT app_id FROM app_events)
    )
    SELECT column_name, level AS value, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS code
    FROM texts WHERE level IS NOT NULL
    UNION ALL
    SELECT column_name, level::VARCHAR, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT FROM ids
"""


def encode_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode app IDs in order of first appearance, so appending rows never changes existing codes."""
    app_events = ParquetTables(spark, data_dir)["app_events"].select(
        "row_pos", "app_id"
    )
    return fit_first_seen(app_events, "app_id", "row_pos").encode(
        app_events, "app_id", "app_code"
    )


FIRST_SEEN_CODES_SQL = """
    SELECT row_pos, app_id, (dense_rank() OVER (ORDER BY first_pos) - 1)::INT AS app_code
    FROM (SELECT *, min(row_pos) OVER (PARTITION BY app_id) AS first_pos FROM app_events)
"""


def encode_fitted(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode ``app_labels`` with a saved app vocabulary. Unseen apps are flagged, or raise an error if ``strict``."""
    tables = ParquetTables(spark, data_dir)
    path = new_scratch_path(spark, "app_vocabulary")
    fit_sorted(tables["app_events"], "app_id").save(path)
    encoded = Vocabulary.load(spark, path).encode(
        tables["app_labels"], "app_id", "app_code", strict=strict
    )
    return encoded.withColumn("unseen", F.isnull("app_code"))


FITTED_APP_CODES_SQL = """
    SELECT app_id, label_id, app_code, app_code IS NULL AS unseen
    FROM app_labels
    LEFT JOIN (
        SELECT app_id, (row_number() OVER (ORDER BY app_id) - 1)::INT AS app_code FROM app_events GROUP BY app_id
    )
    USING (app_id)
"""


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode and one-hot encode the target, returning one row per training device and class."""
    train = ParquetTables(spark, data_dir)["gender_age_train"]
    classes = get_class_names(train, "target")
    encoded = train.select(
        "device_id", P.class_code("target", classes).alias("target_code")
    )
    exploded = encoded.select(
        "*",
        F.posexplode(P.one_hot_array("target_code", len(classes))).alias(
            "class_code", "indicator"
        ),
    )
    class_name_col = P.class_name("class_code", classes).alias("class_name")
    return exploded.select(
        "device_id", "class_code", class_name_col, "target_code", "indicator"
    )


TARGET_INDICATORS_SQL = """
    SELECT device_id, (list_position(classes, class_name) - 1)::INT AS class_code, class_name,
           (list_position(classes, target) - 1)::INT AS target_code, (class_name = target)::INT AS indicator
    FROM (
        SELECT *, unnest(classes) AS class_name
        FROM (
            SELECT *, (SELECT list(DISTINCT target ORDER BY target) FROM gender_age_train) AS classes
            FROM gender_age_train
        )
    )
"""


def handset_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the handset network's design matrix and return its entries: one-hot model and brand per device."""
    features = materialize(handset_features(ParquetTables(spark, data_dir)), "features")
    return _stored_matrix_entries(
        matrices.handset_matrix(features), matrices.HANDSET_BLOCKS
    )


def activity_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activity network's design matrix and return its entries: seven indicators, four totals per device."""
    features = materialize(
        activity_features(ParquetTables(spark, data_dir), exact=False), "features"
    )
    with scale_shuffle_partitions(features):
        return _stored_matrix_entries(
            matrices.activity_matrix(features),
            matrices.ACTIVITY_BLOCKS + ACTIVITY_TOTALS,
        )


def _stored_matrix_entries(
    matrix: DesignMatrix, feature_names: Sequence[str]
) -> DataFrame:
    saved_matrix = matrix.save(
        new_scratch_path(matrix.rows.sparkSession, "design_matrix"),
        partition_by=["split"],
    )
    return saved_matrix.entries().select(
        *DEVICE_KEY,
        F.get(F.lit(list(feature_names)), "slot").alias("feature"),
        "position",
        "value",
        "width",
    )


_MATRIX_ENTRIES_SQL = """
    SELECT *, max(position) OVER () + 1 AS width
    FROM (
        SELECT split, device_id, feature,
               (dense_rank() OVER (ORDER BY slot, if(is_block, raw_value, 0)) - 1)::INT AS position,
               if(is_block, 1, raw_value)::DOUBLE AS value
        FROM (
            SELECT *, list_position({features}, feature) AS slot, list_contains({blocks}, feature) AS is_block
            FROM ({values}) WHERE slot > 0
        )
    )
"""

HANDSET_MATRIX_SQL = _MATRIX_ENTRIES_SQL.format(
    values=FEATURE_VALUES_SQL,
    blocks=list(matrices.HANDSET_BLOCKS),
    features=list(matrices.HANDSET_BLOCKS),
)

ACTIVITY_MATRIX_SQL = _MATRIX_ENTRIES_SQL.format(
    values=FEATURE_VALUES_SQL,
    blocks=list(matrices.ACTIVITY_BLOCKS),
    features=list(matrices.ACTIVITY_BLOCKS + ACTIVITY_TOTALS),
)


def device_app_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the multi-hot matrix of apps and labels for train and test devices, and return its entries."""
    app_matrix = matrices.app_matrix(ParquetTables(spark, data_dir))
    entries = (
        app_matrix.matrix.whole()
        .save(new_scratch_path(spark, "app_matrix"), partition_by=["split"])
        .entries()
    )
    return lookup_join(entries, app_matrix.columns, ["position"]).select(
        *DEVICE_KEY, "position", "kind", "item_id", "width"
    )


APP_MATRIX_SQL = f"""
    WITH items AS (
        SELECT 'app' AS kind, app_id AS item_id FROM app_events
        UNION SELECT 'label', label_id FROM app_labels WHERE app_id IN (SELECT app_id FROM app_events)
    ), placed AS (
        SELECT *, (row_number() OVER (ORDER BY kind, item_id) - 1)::INT AS position, (count(*) OVER ())::INT AS width
        FROM items
    ), owned AS (
        SELECT device_id, 'app' AS kind, app_id AS item_id FROM ({DEVICE_APP_ROWS_SQL})
        UNION SELECT device_id, 'label', label_id FROM ({DEVICE_APP_ROWS_SQL}) JOIN app_labels USING (app_id)
    )
    SELECT split, device_id, position, kind, item_id, width
    FROM ({TRAIN_TEST_DEVICES_SQL}) JOIN owned USING (device_id) JOIN placed USING (kind, item_id)
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's raw and standardized activity features, using a saved scaler fitted on the train split."""
    features = materialize(
        activity_features(ParquetTables(spark, data_dir)), "features"
    )
    path = new_scratch_path(spark, "scaler")
    Scaler.fit(features.filter(F.col("split") == TRAIN), ACTIVITY_FEATURES).save(
        spark, path
    )
    scaler = Scaler.load(spark, path)
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.expr(f"bigint({name}) AS raw_value"),
            scaler.scaled(name).alias("scaled_value"),
        )
        for name in ACTIVITY_FEATURES
    )
    return features.select(*DEVICE_KEY, F.inline(F.array(*feature_structs)))


SCALED_FEATURES_SQL = f"""
    WITH cells AS ({FEATURE_VALUES_SQL})
    SELECT split, device_id, feature, raw_value, (raw_value - mean) / if(deviation = 0, 1, deviation) AS scaled_value
    FROM cells
    JOIN (
        SELECT feature, avg(raw_value) AS mean, stddev_pop(raw_value) AS deviation
        FROM cells WHERE split = 'train' GROUP BY ALL
    )
    USING (feature)
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and feature counts of the four model inputs per split, for sizing a training run."""
    return matrices.input_shapes(activity_features(ParquetTables(spark, data_dir)))


INPUT_SHAPES_SQL = f"""
    SELECT unnest(['handset_features', 'activity_features', 'handset_design_matrix', 'activity_design_matrix'])
               AS input_name,
           split, n_rows, unnest([2, 11, handset_width, activity_width]) AS n_features
    FROM (
        SELECT split, count(device_id) AS n_rows,
               (SELECT max(width) FROM ({HANDSET_MATRIX_SQL})) AS handset_width,
               (SELECT max(width) FROM ({ACTIVITY_MATRIX_SQL})) AS activity_width
        FROM (VALUES ('train'), ('test')) splits(split) LEFT JOIN ({TRAIN_TEST_DEVICES_SQL}) USING (split) GROUP BY split
    )
"""
