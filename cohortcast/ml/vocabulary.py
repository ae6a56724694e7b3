"""A pipeline stage that encodes categorical columns as dense integer codes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.sql import DataFrame, SparkSession

from cohortcast.ml.stages import EstimatorStage, ModelStage, param
from cohortcast.operators.encoding import Vocabulary, fit_first_seen, fit_sorted
from cohortcast.session import run_concurrently

_HANDLE_INVALID_OPTIONS = ("error", "keep", "skip")


def _validate_handle_invalid(value: str) -> str:
    if value not in _HANDLE_INVALID_OPTIONS:
        raise TypeError(f"Choose from {', '.join(_HANDLE_INVALID_OPTIONS)}.")
    return value


class _IndexerParams(HasInputCols, HasOutputCols):
    handleInvalid = param(
        "handleInvalid",
        "an unseen value fails the job ('error'), gets the code after the last ('keep') or loses its row ('skip')",
        _validate_handle_invalid,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(handleInvalid="error")


class VocabularyIndexer(EstimatorStage, _IndexerParams):
    """Learns zero-based codes for the values of each column in ``inputCols``. Null is encoded as -1.

    Unlike MLlib's ``StringIndexer``, it sorts numbers numerically and stores the vocabulary as a table, so it supports
    high-cardinality columns whose values do not fit on one machine.
    """

    orderCol = param(
        "orderCol",
        "if set, values are coded by first appearance in this order",
        TypeConverters.toString,
    )

    def _fit(self, dataset: DataFrame) -> VocabularyIndexerModel:
        fit_fn = (
            partial(fit_first_seen, order=self.getOrDefault("orderCol"))
            if self.isSet("orderCol")
            else fit_sorted
        )
        vocabularies = run_concurrently(
            dataset.sparkSession,
            [partial(fit_fn, dataset, column) for column in self.getInputCols()],
        )
        return self._copyValues(VocabularyIndexerModel(vocabularies))


class VocabularyIndexerModel(ModelStage, _IndexerParams):
    """Encodes each column in ``inputCols`` into the corresponding column in ``outputCols``."""

    fitted: Sequence[Vocabulary]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        policy = self.getOrDefault("handleInvalid")
        for vocabulary, input_col, output_col in zip(
            self.fitted, self.getInputCols(), self.getOutputCols(), strict=True
        ):
            dataset = vocabulary.encode(
                dataset, input_col, output_col, strict=policy == "error"
            )
            dataset = (
                dataset.dropna(subset=output_col)
                if policy == "skip"
                else dataset.fillna(vocabulary.size, output_col)
            )
        return dataset

    def _save_fitted(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            [
                partial(vocabulary.save, f"{path}/{i}")
                for i, vocabulary in enumerate(self.fitted)
            ],
        )

    def _load_fitted(self, spark: SparkSession, path: str) -> list[Vocabulary]:
        return [
            Vocabulary.load(spark, f"{path}/{i}")
            for i in range(len(self.getInputCols()))
        ]
