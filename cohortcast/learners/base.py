"""Base classes for learners and models, and the cross-validation built on them."""

from __future__ import annotations

import pkgutil
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import storage
from cohortcast.functions.probability import class_code
from cohortcast.learners.stopping import CurvePoint, FitSummary

# Sentinel fold that matches no row. Hold it out to train on every labelled row.
KEEP_ALL = -1

# Sentinel fold for rows that are not held out from any fit.
NO_FOLD = -2


@dataclass(frozen=True)
class Examples:
    """A dataset of labelled rows for training and unlabelled rows for scoring.

    ``rows`` has the ``key`` columns, the ``features`` (numeric columns, or a single sparse vector column),
    ``target`` (one of ``classes``) and ``fold`` (0 to ``n_folds - 1``). The last two are null in unlabelled rows.
    ``name`` distinguishes the log messages of concurrent fits.
    """

    rows: DataFrame
    key: Sequence[str]
    features: Sequence[str]
    classes: Sequence[str]
    n_folds: int
    name: str = "model"

    def __post_init__(self) -> None:
        if not self.classes:
            raise ValueError("There are no labelled rows to train on.")

    def labelled(self) -> DataFrame:
        """Return the rows whose target is a known class, with the encoded label as ``class_code``."""
        encoded_columns = {
            "class_code": class_code("target", self.classes),
            "fold": F.coalesce("fold", F.lit(NO_FOLD)),
        }
        return (
            self.rows.filter("target IS NOT NULL")
            .withColumns(encoded_columns)
            .filter("class_code IS NOT NULL")
        )

    def using(self, features: Sequence[str]) -> Examples:
        return replace(self, features=tuple(features))


@dataclass(frozen=True, eq=False)
class Model(ABC):
    """One or more fits of a learner. Fit ``i`` was trained without the rows of fold ``held_out[i]``."""

    features: Sequence[str]
    classes: Sequence[str]
    held_out: Sequence[int]
    curve: Sequence[CurvePoint] = field(default=(), kw_only=True)

    def predict(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add an array column of class probabilities, in the order of ``classes``.

        Rows in a held-out ``fold`` get out-of-fold predictions from the fits that excluded it. All other rows get
        the mean of all fits, as does every row if there is no ``fold`` column.
        """
        return self._predict(rows, self._fold_of(rows), output)

    def summaries(self) -> list[FitSummary]:
        """Return the learning curve of each fit, if the learner records one."""
        return [
            FitSummary(list(points))
            for _, points in groupby(self.curve, lambda point: (point.fold, point.bag))
        ]

    def save(self, spark: SparkSession, path: str) -> storage.ManagedFolder:
        """Save the model with its feature and class names as a new version under ``path``, and return that version.

        If the save is interrupted, the previous version remains current.
        """
        metadata = {
            "type": f"{type(self).__module__}:{type(self).__qualname__}",
            "features": list(self.features),
            "classes": list(self.classes),
            "held_out": list(self.held_out),
            "curve": list(self.curve),
        }
        with storage.new_version(spark, path) as version:
            self._save_fits(spark, version.path)
            storage.write_json(
                spark, f"{version.path}/model.json", metadata, replace=False
            )
        return version

    def _fold_of(self, rows: DataFrame) -> Column:
        """Build the fold column that :meth:`_predict` uses to select each row's fits. Raise if a feature is missing."""
        missing_features = [
            feature for feature in self.features if feature not in rows.columns
        ]
        if missing_features:
            raise ValueError(
                f"The table to score lacks these features: {', '.join(missing_features)}"
            )
        if "fold" not in rows.columns:
            return F.lit(NO_FOLD)
        return F.when(F.col("fold").isin(*set(self.held_out)), F.col("fold")).otherwise(
            NO_FOLD
        )

    @abstractmethod
    def _predict(self, rows: DataFrame, fold: Column, output: str) -> DataFrame:
        """Add the ``output`` column. ``fold`` is one of ``held_out``, or ``NO_FOLD`` for rows scored by all fits."""

    @abstractmethod
    def _save_fits(self, spark: SparkSession, path: str) -> None:
        """Save the subclass-specific state that the model metadata does not cover."""

    @classmethod
    @abstractmethod
    def _load_fits(cls, spark: SparkSession, path: str, n_fits: int) -> Any:
        """Load the state written by :meth:`_save_fits`."""


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the current version of a saved model of any type, or the specific version that ``path`` points to."""
    path = storage.current_version(spark, path)
    metadata = storage.read_json(spark, f"{path}/model.json")
    model_type = pkgutil.resolve_name(metadata["type"])
    fits = model_type._load_fits(spark, path, len(metadata["held_out"]))
    curve = [CurvePoint(*point) for point in metadata["curve"]]
    return model_type(
        tuple(metadata["features"]),
        tuple(metadata["classes"]),
        tuple(metadata["held_out"]),
        fits,
        curve=curve,
    )


class Learner(ABC):
    """A classifier's hyperparameters. Implement :meth:`fit`, or wrap an MLlib estimator in ``MllibLearner``."""

    @abstractmethod
    def fit(self, examples: Examples, held_out: Sequence[int] = (KEEP_ALL,)) -> Model:
        """Fit once per fold in ``held_out``, each time on the labelled rows outside that fold.

        Passing all folds in one call lets a learner train them in shared passes over the data.
        """

    def fit_resumably(
        self,
        examples: Examples,
        held_out: Sequence[int],
        checkpoint_dir: str,
        stop_after: int | None = None,
    ) -> Model:
        """Run :meth:`fit` with checkpoints under ``checkpoint_dir``, resuming from any existing checkpoint.

        Stopping and resuming does not affect the result. With ``stop_after``, every fit pauses after that many steps.
        Learners with no steps to checkpoint fall back to :meth:`fit`.
        """
        return self.fit(examples, held_out)

    def has_ended(self, model: Model) -> bool:
        """Return whether :meth:`fit_resumably` trained this model to completion rather than pausing it."""
        return True


def claim_checkpoint_dir(
    spark: SparkSession, checkpoint_dir: str, *run_identity: Any
) -> None:
    """Reserve a checkpoint directory for the run identified by ``run_identity``. Raise if it belongs to another run."""
    journal = storage.Journal(spark, f"{checkpoint_dir}/run")
    claim = {"run": repr(run_identity)}
    existing_claim = journal.latest()
    if existing_claim is None:
        journal.append(claim)
    elif existing_claim != claim:
        raise ValueError(
            f"{checkpoint_dir} holds a run with other settings or sources."
        )


def cross_validate(
    learner: Learner, examples: Examples, checkpoint_dir: str | None = None
) -> tuple[Model, DataFrame]:
    """Fit once per fold and predict a ``probability`` for every row. Resume from ``checkpoint_dir`` if it is given.

    Labelled rows get out-of-fold predictions. Unlabelled rows get the mean of the fold models, with no refit.
    """
    folds = range(examples.n_folds)
    model = (
        learner.fit_resumably(examples, folds, checkpoint_dir)
        if checkpoint_dir
        else learner.fit(examples, folds)
    )
    return model, model.predict(examples.rows).select(
        *examples.key, "target", "fold", "probability"
    )
