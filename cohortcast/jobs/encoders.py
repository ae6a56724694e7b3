"""Feature encoding for each first-level model. Fitted encoders can be saved alongside the model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortcast.domain import ACTIVITY_FEATURES, ACTIVITY_TOTALS, HANDSET_CODES
from cohortcast.operators.design_matrix import FEATURES_COL, OneHotLayout
from cohortcast.operators.scaling import Scaler
from cohortcast.plans.matrices import (
    ACTIVITY_BLOCKS,
    HANDSET_BLOCKS,
    fit_total_scaler,
    with_log_scaled_totals,
)

# One-hot blocks and scaled numeric columns for each neural network. Tree models use the feature columns directly.
_NET_INPUTS = {
    "net_activity": (ACTIVITY_BLOCKS, ACTIVITY_TOTALS),
    "net_handset": (HANDSET_BLOCKS, ()),
}


@dataclass(frozen=True)
class Encoder:
    model: str
    one_hot: OneHotLayout | None = None
    scaler: Scaler | None = None

    @staticmethod
    def fit(model: str, features_df: DataFrame) -> Encoder:
        if model not in _NET_INPUTS:
            return Encoder(model)
        blocks, numeric_cols = _NET_INPUTS[model]
        return Encoder(
            model,
            OneHotLayout.fit(features_df, blocks, numeric_cols),
            fit_total_scaler(features_df) if numeric_cols else None,
        )

    @staticmethod
    def load(spark: SparkSession, model: str, path: str) -> Encoder:
        if model not in _NET_INPUTS:
            return Encoder(model)
        blocks, numeric_cols = _NET_INPUTS[model]
        return Encoder(
            model,
            OneHotLayout.load(spark, path, blocks, numeric_cols),
            Scaler.load(spark, path) if numeric_cols else None,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        for transformer in (self.one_hot, self.scaler):
            if transformer:
                transformer.save(spark, path)

    @property
    def columns(self) -> Sequence[str]:
        """The output columns of :meth:`transform` that the model uses as features."""
        return (
            (FEATURES_COL,)
            if self.one_hot
            else HANDSET_CODES if self.model == "boosted_handset" else ACTIVITY_FEATURES
        )

    @property
    def width(self) -> int:
        return self.one_hot.width if self.one_hot else len(self.columns)

    def transform(self, features_df: DataFrame) -> DataFrame:
        if self.scaler:
            features_df = with_log_scaled_totals(features_df, self.scaler)
        return self.one_hot.transform(features_df).rows if self.one_hot else features_df
