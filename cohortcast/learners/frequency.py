"""Baseline model that predicts smoothed class frequencies per category."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.learners.base import KEEP_ALL, NO_FOLD, Examples, Learner, Model
from cohortcast.operators.ensembling import average
from cohortcast.operators.grouping import group_sizes
from cohortcast.operators.joins import lookup_join
from cohortcast.storage import create_table, materialize


@dataclass(frozen=True, eq=False)
class FrequencyModel(Model):
    """Lookup ``table`` of probabilities by category and held-out fold. Scoring is a join, so the table can be any size."""

    table: DataFrame

    def _predict(self, rows: DataFrame, fold: Column, output: str) -> DataFrame:
        uniform = F.array_repeat(F.lit(1 / len(self.classes)), len(self.classes))
        joined_df = lookup_join(
            rows.withColumn("_fold", fold), self.table, [*self.features, "_fold"]
        )
        return joined_df.withColumn(output, F.coalesce("_probability", uniform)).drop(
            "_fold", "_probability"
        )

    def _save_fits(self, spark: SparkSession, path: str) -> None:
        create_table(self.table, f"{path}/frequencies")

    @classmethod
    def _load_fits(cls, spark: SparkSession, path: str, n_fits: int) -> DataFrame:
        return spark.read.parquet(f"{path}/frequencies")


@dataclass(frozen=True)
class ClassFrequencies(Learner):
    """Predicts ``(c + smoothing) / (n + K * smoothing)`` for a class with ``c`` of a category's ``n`` training rows.

    A category is a distinct combination of values in the ``by`` columns. If ``by`` is empty, this is the class prior.
    """

    by: Sequence[str] = ()
    smoothing: float = 1.0

    def fit(
        self, examples: Examples, held_out: Sequence[int] = (KEEP_ALL,)
    ) -> FrequencyModel:
        n_classes = len(examples.classes)
        counts_df = group_sizes(examples.labelled(), [*self.by, "fold", "class_code"])
        per_fit_df = counts_df.withColumn("_fold", F.explode(F.lit(list(held_out))))
        per_fit_df = per_fit_df.withColumn(
            "seen", F.expr("if(fold = _fold, 0, n_rows)")
        )
        count_exprs = (
            f"(sum(if(class_code = {code}, seen, 0)) + {self.smoothing}D)"
            for code in range(n_classes)
        )
        probabilities_sql = ", ".join(
            f"{count} / (sum(seen) + {self.smoothing * n_classes}D)"
            for count in count_exprs
        )
        probabilities_df = per_fit_df.groupBy(*self.by, "_fold").agg(
            F.expr(f"array({probabilities_sql})").alias("probability")
        )
        # Each fit predicts its held-out fold and contributes to the average used for all other rows (NO_FOLD).
        exploded_df = probabilities_df.select(
            *self.by,
            "probability",
            F.explode(F.array("_fold", F.lit(NO_FOLD))).alias("_fold"),
        )
        lookup_df = average(
            exploded_df, [*self.by, "_fold"], n_classes
        ).withColumnRenamed("probability", "_probability")
        return FrequencyModel(
            tuple(self.by),
            examples.classes,
            tuple(held_out),
            materialize(lookup_df, "frequencies"),
        )
