"""Adapters that expose MLlib classifiers through the learner interface."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.functions.probability import elementwise_mean
from cohortcast.functions.vectors import is_vector, to_double_array
from cohortcast.learners.base import KEEP_ALL, NO_FOLD, Examples, Learner, Model
from cohortcast.session import run_concurrently
from cohortcast.storage import checkpoint


@dataclass(frozen=True, eq=False)
class MllibModel(Model):
    """Fitted MLlib models, chained over one DataFrame so that scoring stays in the JVM and needs no shuffle."""

    fits: Sequence[Transformer]

    def _predict(self, rows: DataFrame, fold: Column, output: str) -> DataFrame:
        vector = _build_feature_vector(rows, self.features)
        scored_df = rows.select(
            F.struct("*").alias("_row"), fold.alias("_fold"), vector.alias("features")
        )
        probability_cols = [f"_fit{i}" for i in range(len(self.fits))]
        for name, fit, held_out in zip(probability_cols, self.fits, self.held_out):
            probability = F.when(
                F.col("_fold").isin(held_out, NO_FOLD),
                vector_to_array(F.col("probability")),
            )
            scored_df = fit.transform(scored_df).select(
                *scored_df.columns, probability.alias(name)
            )
        passthrough_cols = [
            F.col("_row")[column].alias(column)
            for column in rows.columns
            if column != output
        ]
        return scored_df.select(
            *passthrough_cols,
            elementwise_mean(probability_cols, len(self.classes)).alias(output),
        )

    def _save_fits(self, spark: SparkSession, path: str) -> None:
        PipelineModel(list(self.fits)).save(f"{path}/fits")

    @classmethod
    def _load_fits(
        cls, spark: SparkSession, path: str, n_fits: int
    ) -> list[Transformer]:
        return PipelineModel.load(f"{path}/fits").stages


@dataclass(frozen=True)
class MllibLearner(Learner):
    """Wraps any estimator that reads the ``features`` and ``label`` columns and whose model outputs ``probability``.

    ``seed`` is forwarded if the estimator supports it. Classes missing from a fit's training data get probability 0.

    MLlib samples per partition, so rows are hash-partitioned by key into partitions of about ``rows_per_partition``
    rows, regardless of cluster size. Like the seed, this setting affects the fitted model.
    """

    estimator: Estimator
    seed: int = 0
    rows_per_partition: int = 50_000

    def __repr__(self) -> str:
        """Include the estimator's parameters so a resumed job can detect changes. Its own repr is only a random UID."""
        params = sorted(
            (param.name, value)
            for param, value in self._seeded().extractParamMap().items()
        )
        return f"MllibLearner({type(self.estimator).__name__}, {params}, {self.rows_per_partition})"

    def _seeded(self) -> Estimator:
        has_seed = self.estimator.hasParam("seed")
        return self.estimator.copy(
            {self.estimator.getParam("seed"): self.seed} if has_seed else {}
        )

    def fit(
        self, examples: Examples, held_out: Sequence[int] = (KEEP_ALL,)
    ) -> MllibModel:
        labelled_df = examples.labelled()
        spark = labelled_df.sparkSession
        n_partitions = max(2, math.ceil(labelled_df.count() / self.rows_per_partition))
        partitioned_df = labelled_df.repartition(
            n_partitions, *examples.key
        ).sortWithinPartitions(*examples.key)
        label = (
            F.col("class_code")
            .cast("double")
            .alias("label", metadata=_label_metadata(len(examples.classes)))
        )
        train_df = checkpoint(
            partitioned_df.select(
                _build_feature_vector(labelled_df, examples.features).alias("features"),
                label,
                "fold",
            )
        )
        fits = run_concurrently(
            spark,
            [
                partial(self._seeded().fit, train_df.filter(f"fold != {fold}"))
                for fold in held_out
            ],
        )
        return MllibModel(examples.features, examples.classes, tuple(held_out), fits)


@dataclass(frozen=True)
class Perceptron(Learner):
    """MLlib's sigmoid multilayer perceptron, trained with full-batch L-BFGS. Needs scaled inputs, but no Python workers."""

    hidden_layers: tuple[int, ...] = (1200, 1000)
    max_iterations: int = 100
    seed: int = 1991

    def fit(
        self, examples: Examples, held_out: Sequence[int] = (KEEP_ALL,)
    ) -> MllibModel:
        layers = [_count_features(examples), *self.hidden_layers, len(examples.classes)]
        estimator = MultilayerPerceptronClassifier(
            layers=layers, maxIter=self.max_iterations
        )
        return MllibLearner(estimator, self.seed).fit(examples, held_out)


def to_mllib_vector(vector: Column) -> Column:
    """Convert a sparse vector column to ``VectorUDT`` via JSON, the only built-in conversion, which stays in the JVM."""
    fields = F.struct(
        F.lit(0).alias("type"),
        *(vector[name].alias(name) for name in ("size", "indices", "values")),
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _build_feature_vector(df: DataFrame, features: Sequence[str]) -> Column:
    return (
        to_mllib_vector(F.col(features[0]))
        if is_vector(df, features)
        else array_to_vector(to_double_array(features))
    )


def _count_features(examples: Examples) -> int:
    if is_vector(examples.rows, examples.features):
        return examples.rows.select(F.col(examples.features[0])["size"]).first()[0]
    return len(examples.features)


def _label_metadata(n_classes: int) -> dict:
    """Return label metadata that sets the number of classes, which MLlib would otherwise infer from each fold."""
    return {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
