"""Standardisation (centring and scaling) of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import storage


@dataclass(frozen=True)
class Scaler:
    """Standardises columns by their mean and population standard deviation. Constant columns use a deviation of 1."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @staticmethod
    def fit(df: DataFrame, columns: Sequence[str]) -> Scaler:
        # Detect constant columns by min and max, since merging partial aggregates can leave a stddev of 1e-17.
        stddev_exprs = (
            F.expr(f"if(min(`{column}`) < max(`{column}`), stddev_pop(`{column}`), 0)")
            for column in columns
        )
        means, deviations = df.agg(
            F.array(*map(F.avg, columns)), F.array(*stddev_exprs)
        ).first()
        return Scaler(
            {column: mean or 0.0 for column, mean in zip(columns, means)},
            {
                column: deviation or 1.0
                for column, deviation in zip(columns, deviations)
            },
        )

    def scaled(self, column: str) -> Column:
        return (F.col(column) - self.means[column]) / self.deviations[column]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({column: self.scaled(column) for column in self.means})

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, f"{path}/scaler.json", asdict(self))

    @staticmethod
    def load(spark: SparkSession, path: str) -> Scaler:
        return Scaler(**storage.read_json(spark, f"{path}/scaler.json"))
