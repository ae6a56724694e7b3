"""MLlib wrappers for the learners: fit on feature vectors and class indices, output probabilities and predictions."""

from __future__ import annotations

import re
from dataclasses import asdict, fields
from typing import Any, ClassVar, Self

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasValidationIndicatorCol,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import probability as P
from cohortcast.functions.vectors import sparse_vector
from cohortcast.learners import (
    BoostedTrees,
    Examples,
    ExtraTrees,
    Learner,
    Model,
    NeuralNet,
    RandomForest,
    load_model,
)
from cohortcast.learners.net import NetModel
from cohortcast.learners.stopping import CURVE_SCHEMA
from cohortcast.ml.stages import EstimatorStage, ModelStage, param
from cohortcast.operators.encoding import MAX_CLASSES
from cohortcast.storage import create_small_df

_VALIDATION_FOLD, _TRAINING_FOLD = 0, 1


class ClassifierModel(ModelStage, HasFeaturesCol, HasProbabilityCol, HasPredictionCol):
    """Adds the class probability vector and the predicted class index. Fails on feature vectors of the wrong size."""

    fitted: Model
    numFeatures = param(
        "numFeatures",
        "the size of the vectors that the model was fitted on",
        TypeConverters.toInt,
    )

    @property
    def numClasses(self) -> int:
        return len(self.fitted.classes)

    def learningCurve(self, spark: SparkSession) -> DataFrame:
        """Return the training and validation loss and accuracy after each boosting round or epoch."""
        return create_small_df(spark, self.fitted.curve, CURVE_SCHEMA).drop("fold")

    def _scorer(self) -> Model:
        return self.fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = _inputs(
            self.getFeaturesCol(),
            self.getOrDefault("numFeatures"),
            isinstance(self.fitted, NetModel),
        )
        scored_df = self._scorer().predict(
            dataset.select(F.struct("*").alias("row"), *inputs.values())
        )
        outputs = {
            self.getProbabilityCol(): array_to_vector("probability"),
            self.getPredictionCol(): P.argmax("probability").cast("double"),
        }
        return scored_df.select(
            "row.*", *(value.alias(name) for name, value in outputs.items() if name)
        )

    def _save_fitted(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(spark, path)

    def _load_fitted(self, spark: SparkSession, path: str) -> Model:
        return load_model(spark, path)


class BoostedTreesModel(ClassifierModel):
    """Predicts using the rounds up to the best one, or all rounds if there was no validation set."""

    roundLimit = param(
        "roundLimit",
        "if set, score with this many of the rounds that were run",
        TypeConverters.toInt,
    )

    def _scorer(self) -> Model:
        return (
            self.fitted.first_rounds(self.getOrDefault("roundLimit"))
            if self.isSet("roundLimit")
            else self.fitted
        )


class _Classifier(
    EstimatorStage,
    HasFeaturesCol,
    HasLabelCol,
    HasProbabilityCol,
    HasPredictionCol,
    HasValidationIndicatorCol,
):
    """Base estimator that exposes each learner hyperparameter as a param, e.g. ``max_rounds`` as ``maxRounds``.

    Labels are zero-based class indices, and rows with a null label are ignored. Rows flagged by
    ``validationIndicatorCol`` are held out from training and used for early stopping of boosted trees and neural nets.
    """

    learner_type: ClassVar[type[Learner]]
    model_type: ClassVar[type[ClassifierModel]] = ClassifierModel

    def __init_subclass__(cls) -> None:
        for field in fields(cls.learner_type):
            name = _to_camel_case(field.name)
            setattr(
                cls,
                name,
                param(name, f"the setting {field.name} of {cls.learner_type.__name__}"),
            )

    @classmethod
    def like(cls, learner: Learner, **params: Any) -> Self:
        """Create an estimator from a learner's hyperparameters, extended or overridden by ``params``."""
        return cls(
            **{_to_camel_case(name): value for name, value in asdict(learner).items()}
            | params
        )

    def learner(self) -> Learner:
        """Build a learner from the current param values."""
        kwargs = {
            field.name: self.getOrDefault(_to_camel_case(field.name))
            for field in fields(self.learner_type)
        }
        return self.learner_type(
            **{
                name: tuple(val) if isinstance(val, list) else val
                for name, val in kwargs.items()
            }
        )

    def _defaults(self) -> dict[str, Any]:
        return {
            _to_camel_case(field.name): field.default
            for field in fields(self.learner_type)
        }

    def _row_key(self) -> Column:
        """Return a constant key, since tree learners identify rows by content alone."""
        return F.lit(0)

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        learner = self.learner()
        label = F.col(self.getLabelCol())
        labelled_df = dataset.filter(label.isNotNull())
        n_classes, n_features = _infer_dimensions(
            labelled_df, label, self.getFeaturesCol()
        )
        is_held_out = (
            F.col(self.getValidationIndicatorCol())
            if self.isSet("validationIndicatorCol")
            else F.lit(False)
        )
        inputs = _inputs(
            self.getFeaturesCol(), n_features, isinstance(learner, NeuralNet)
        )
        df = labelled_df.select(
            self._row_key().alias("key"),
            *inputs.values(),
            label.cast("int").cast("string").alias("target"),
            F.when(is_held_out, _VALIDATION_FOLD)
            .otherwise(_TRAINING_FOLD)
            .alias("fold"),
        )
        examples = Examples(
            df,
            ["key"],
            tuple(inputs),
            tuple(map(str, range(n_classes))),
            n_folds=2,
            name=self.uid,
        )
        model = self.model_type(learner.fit(examples, [_VALIDATION_FOLD]))
        return self._copyValues(model).setParams(numFeatures=n_features)


def _to_camel_case(name: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), name)


class BoostedTreesClassifier(_Classifier):
    """Estimator for ``BoostedTrees``: multiclass gradient boosting."""

    learner_type = BoostedTrees
    model_type = BoostedTreesModel


class ExtraTreesClassifier(_Classifier):
    """Estimator for ``ExtraTrees``: a forest with random split thresholds."""

    learner_type = ExtraTrees


class HashedForestClassifier(_Classifier):
    """Estimator for ``RandomForest``. Unlike MLlib's implementation, the result is independent of partitioning."""

    learner_type = RandomForest


class NeuralNetClassifier(_Classifier):
    """Estimator for ``NeuralNet``: bagged neural nets with dropout and Adam. Sparse vectors are not densified."""

    learner_type = NeuralNet
    keyCols = param(
        "keyCols",
        "the columns that identify a row, by which it is dealt out",
        TypeConverters.toListString,
    )

    def _row_key(self) -> Column:
        if not self.isSet("keyCols"):
            raise ValueError(
                "A net needs keyCols, so that it does not depend on how the rows are partitioned."
            )
        return F.struct(*self.getOrDefault("keyCols"))


def _infer_dimensions(
    labelled_df: DataFrame, label: Column, vector_col: str
) -> tuple[int, int]:
    """Validate the labels and return the number of classes and the feature vector size."""
    is_valid_label = label.between(0, MAX_CLASSES - 1) & (label % 1 == 0)
    max_label, all_valid, n_features = labelled_df.agg(
        F.max(label), F.bool_and(is_valid_label), F.max(_size(vector_col))
    ).first()
    if max_label is None:
        raise ValueError("There are no labelled rows to train on.")
    if not all_valid:
        raise ValueError(f"Labels must be whole numbers from 0 to {MAX_CLASSES - 1}.")
    return int(max_label) + 1, n_features


def _size(vector_col: str) -> Column:
    vector_struct = F.unwrap_udt(vector_col)
    return F.coalesce(vector_struct["size"], F.array_size(vector_struct["values"]))


def _inputs(vector_col: str, n_features: int, keep_sparse: bool) -> dict[str, Column]:
    """Convert an MLlib vector to named learner inputs: a single sparse vector, or one numeric column per feature."""

    def with_size_check(value: Column) -> Column:
        return F.when(_size(vector_col) == n_features, value).otherwise(
            F.raise_error(f"Every vector must have size {n_features}.")
        )

    if keep_sparse:
        vector_struct = F.unwrap_udt(vector_col)
        indices = F.coalesce(
            vector_struct["indices"], F.sequence(F.lit(0), _size(vector_col) - 1)
        )
        columns = {
            "vector": with_size_check(
                sparse_vector(n_features, indices, vector_struct["values"])
            )
        }
    else:
        columns = {
            f"x{i}": F.get(with_size_check(vector_to_array(F.col(vector_col))), i)
            for i in range(n_features)
        }
    return {name: column.alias(name) for name, column in columns.items()}
