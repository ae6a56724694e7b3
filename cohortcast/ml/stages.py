"""Base classes for pipeline stages, providing keyword-argument params and MLlib persistence."""

from __future__ import annotations

from abc import abstractmethod
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import SparkSession


def param(name: str, doc: str, converter=None) -> Param:
    """Declare a class-level param. Each instance gets its own copy."""
    return Param(Params._dummy(), name, doc, converter)


class KeywordParams(Params):
    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self._defaults())
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        unknown = [name for name in params if not self.hasParam(name)]
        if unknown:
            raise TypeError(f"{type(self).__name__} has no param {', '.join(unknown)}.")
        return self._set(**params)

    def _defaults(self) -> dict[str, Any]:
        return {}


class EstimatorStage(
    KeywordParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """An estimator whose only state is its params."""


class ModelStage(KeywordParams, Model, MLReadable, MLWritable):
    """A model with params and ``fitted`` state, which is saved in a subdirectory next to the param metadata."""

    def __init__(self, fitted: Any = None):
        super().__init__()
        self.fitted = fitted

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    @abstractmethod
    def _save_fitted(self, spark: SparkSession, path: str) -> None:
        """Save the ``fitted`` state to ``path``."""

    @abstractmethod
    def _load_fitted(self, spark: SparkSession, path: str) -> Any:
        """Load the state written by :meth:`_save_fitted`. Called after the params have been loaded."""


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance._save_fitted(self.sparkSession, f"{path}/fitted")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> ModelStage:
        model = super().load(path)
        model.fitted = model._load_fitted(self.sparkSession, f"{path}/fitted")
        return model
