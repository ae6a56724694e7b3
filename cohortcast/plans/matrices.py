"""Build sparse design matrices for the neural networks.

Category levels are fitted on train and test together, which does not use the target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import (
    ACTIVITY_FEATURES,
    ACTIVITY_FLAGS,
    ACTIVITY_TOTALS,
    DEVICE_KEY,
    HANDSET_CODES,
    HANDSET_POPULARITY,
    SPLITS,
    TRAIN,
)
from cohortcast.operators.design_matrix import (
    BlockedMatrix,
    DesignMatrix,
    multi_hot_matrix,
    one_hot_matrix,
)
from cohortcast.operators.grouping import unpivot_columns
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.scaling import Scaler
from cohortcast.operators.skew import hot_keys
from cohortcast.plans.activity import device_app_rows
from cohortcast.plans.apps import fit_app_and_label_vocabularies, labels_of_seen_apps
from cohortcast.plans.devices import listed_devices
from cohortcast.sources.tables import Tables
from cohortcast.storage import materialize, create_small_df

# Features to one-hot encode, in the order of their blocks in the matrix.
HANDSET_BLOCKS = ("device_model", "phone_brand")
ACTIVITY_BLOCKS = HANDSET_BLOCKS + HANDSET_POPULARITY + ACTIVITY_FLAGS


def handset_matrix(features: DataFrame) -> DesignMatrix:
    """One-hot encode the model and brand from either feature table."""
    return one_hot_matrix(
        features.select(*DEVICE_KEY, "target", *HANDSET_BLOCKS), HANDSET_BLOCKS
    )


def activity_matrix(features: DataFrame) -> DesignMatrix:
    """Build a matrix of seven one-hot blocks followed by the four activity totals, unchanged."""
    return one_hot_matrix(features, ACTIVITY_BLOCKS, ACTIVITY_TOTALS)


def with_log_scaled_totals(
    features: DataFrame, scaler: Scaler | None = None
) -> DataFrame:
    """Log-transform and standardise the activity totals.

    Squared counts span ten orders of magnitude and would otherwise dominate a network's other inputs.
    """
    return (scaler or fit_total_scaler(features)).transform(_with_log_totals(features))


def fit_total_scaler(features: DataFrame) -> Scaler:
    """Fit the scaler for :func:`with_log_scaled_totals` on the train rows."""
    return Scaler.fit(
        _with_log_totals(features).filter(F.col("split") == TRAIN), ACTIVITY_TOTALS
    )


def _with_log_totals(features: DataFrame) -> DataFrame:
    return features.withColumns(
        {column: F.expr(f"log1p(greatest({column}, 0))") for column in ACTIVITY_TOTALS}
    )


def input_shapes(features: DataFrame) -> DataFrame:
    """Compute per-split ``n_rows`` and ``n_features`` of both feature tables and matrices from activity features."""
    unpivoted = unpivot_columns(features, ACTIVITY_BLOCKS, keep=["split"])
    split_counts = (
        F.count_if(F.col("split") == split).alias(split) for split in SPLITS
    )
    blocks = (
        unpivoted.groupBy("column_name")
        .agg(F.count_distinct("value").alias("width"), *split_counts)
        .collect()
    )
    widths = {
        "handset_features": len(HANDSET_CODES),
        "activity_features": len(ACTIVITY_FEATURES),
        "handset_design_matrix": sum(
            block["width"] for block in blocks if block["column_name"] in HANDSET_BLOCKS
        ),
        "activity_design_matrix": sum(block["width"] for block in blocks)
        + len(ACTIVITY_TOTALS),
    }
    shapes = [
        (name, split, blocks[0][split] if blocks else 0, width)
        for name, width in widths.items()
        for split in SPLITS
    ]
    return create_small_df(
        features.sparkSession,
        shapes,
        "input_name string, split string, n_rows bigint, n_features int",
    )


@dataclass(frozen=True)
class AppMatrix:
    """A multi-hot matrix. ``columns`` maps each ``position`` to its ``kind`` ('app' or 'label') and ``item_id``."""

    matrix: BlockedMatrix
    columns: DataFrame


def app_matrix(tables: Tables) -> AppMatrix:
    """Multi-hot encode each listed device's apps, followed by the labels of those apps."""
    app_vocab, label_vocab = fit_app_and_label_vocabularies(
        tables["app_events"], tables["app_labels"]
    )
    app_columns = app_vocab.levels.selectExpr(
        "code AS position", "'app' AS kind", "value AS item_id"
    )
    label_columns = label_vocab.levels.selectExpr(
        f"code + {app_vocab.size} AS position", "'label' AS kind", "value AS item_id"
    )

    app_labels = (
        labels_of_seen_apps(tables["app_labels"], app_vocab)
        .selectExpr("app_id", "label_id AS item_id")
        .distinct()
    )
    label_positions = lookup_join(app_labels, label_columns, ["item_id"]).select(
        "app_id", "position"
    )
    positions_per_app = app_columns.selectExpr(
        "item_id AS app_id", "position"
    ).unionByName(label_positions)

    device_apps = (
        device_app_rows(*tables.joinable_events())
        .select("device_id", "app_id")
        .distinct()
    )
    device_apps = materialize(device_apps, "device-apps")
    entries = lookup_join(device_apps, positions_per_app, ["app_id"], "inner")
    hot_devices = hot_keys(device_apps, "device_id")
    matrix = multi_hot_matrix(
        listed_devices(tables),
        entries,
        "device_id",
        app_vocab.size + label_vocab.size,
        hot_devices,
    )
    return AppMatrix(matrix, app_columns.unionByName(label_columns))
