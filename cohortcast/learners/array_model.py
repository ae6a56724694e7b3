"""Models that store each fit as named NumPy arrays and score rows in Arrow batches."""

from __future__ import annotations

import io
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import storage
from cohortcast.learners.arrays import to_list_array, to_matrix
from cohortcast.learners.base import NO_FOLD, Model
from cohortcast.session import ship_library

Arrays = dict[str, np.ndarray]

# Size limit for a chunk of fits broadcast together. A single fit may exceed it, and is bounded by its hyperparameters.
MAX_BROADCAST_BYTES = 128 << 20


@dataclass(frozen=True, eq=False)
class ArrayModel(Model):
    """A model that broadcasts its fits to score without a shuffle, in chunks if they exceed the broadcast limit."""

    fits: Sequence[Arrays]

    @abstractmethod
    def _inputs(self, rows: DataFrame) -> Column:
        """Assemble the features into the single input column for :meth:`_score`."""

    @abstractmethod
    def _score(self, fit: Arrays, inputs: pa.Array) -> np.ndarray:
        """Return one fit's class probabilities, with shape ``(n_rows, n_classes)``."""

    def _predict(self, rows: DataFrame, fold: Column, output: str) -> DataFrame:
        ship_library(rows.sparkSession)
        max_fit_bytes = max(
            sum(array.nbytes for array in fit.values()) for fit in self.fits
        )
        fits_per_chunk = max(1, MAX_BROADCAST_BYTES // max_fit_bytes)
        partial_scores = F.array_repeat(F.lit(0.0), len(self.classes))
        scratch_table = None
        for start in range(0, len(self.fits), fits_per_chunk):
            chunk = range(start, min(start + fits_per_chunk, len(self.fits)))
            if chunk.stop < len(self.fits):
                require_batch_dataframe(rows)
            broadcast_model = self._broadcast(rows.sparkSession, chunk)
            rows = rows.withColumn(
                output,
                _make_score_accumulator(broadcast_model, self.held_out)(
                    self._inputs(rows), fold, partial_scores
                ),
            )
            partial_scores = F.col(output)
            if chunk.stop < len(self.fits):
                previous_table = scratch_table
                scratch_table = storage.ScratchTable(rows, "scores")
                rows = scratch_table.rows
                broadcast_model.destroy()
                if previous_table:
                    previous_table.drop()
        return rows

    def _broadcast(self, spark: SparkSession, turn: range) -> Broadcast[ArrayModel]:
        """Broadcast a chunk of fits. The last chunk's broadcast outlives the call, so it is cached and reused across batches."""
        if turn in self._lasting:
            return self._lasting[turn]
        fit_slice = slice(turn.start, turn.stop)
        broadcast_model = spark.sparkContext.broadcast(
            replace(
                self,
                fits=self.fits[fit_slice],
                held_out=self.held_out[fit_slice],
                curve=(),
            )
        )
        if turn.stop == len(self.fits):
            self._lasting[turn] = broadcast_model
        return broadcast_model

    @cached_property
    def _lasting(self) -> dict[range, Broadcast[ArrayModel]]:
        return {}

    def _save_fits(self, spark: SparkSession, path: str) -> None:
        for fit_index, fit in enumerate(self.fits):
            buffer = io.BytesIO()
            np.savez_compressed(buffer, **fit)
            storage.write_bytes(spark, f"{path}/fit-{fit_index}.npz", buffer.getvalue())

    @classmethod
    def _load_fits(cls, spark: SparkSession, path: str, n_fits: int) -> list[Arrays]:
        payloads = (
            storage.read_bytes(spark, f"{path}/fit-{fit_index}.npz")
            for fit_index in range(n_fits)
        )
        return [dict(np.load(io.BytesIO(payload))) for payload in payloads]


def require_batch_dataframe(rows: DataFrame) -> None:
    """Reject streaming DataFrames, which cannot be scored in chunks and would need the whole model in memory at once."""
    if rows.isStreaming:
        raise ValueError(
            "This model is too large to broadcast. Score a stream batch by batch, as score_devices does."
        )


def _make_score_accumulator(
    broadcast_model: Broadcast[ArrayModel], all_held_out: Sequence[int]
) -> Callable[..., Column]:
    """Build a UDF that adds the broadcast fits' contribution to the mean over all fits that score a row."""

    @F.arrow_udf("array<double>")
    def class_probabilities(
        inputs: pa.Array, folds: pa.Array, partial_scores: pa.Array
    ) -> pa.Array:
        model = broadcast_model.value
        folds = folds.to_numpy()
        total = to_matrix(partial_scores).T.copy()
        for fit, held_out in zip(model.fits, model.held_out):
            row_mask = (folds == held_out) | (folds == NO_FOLD)
            if row_mask.any():
                n_fits = np.where(
                    folds[row_mask] == NO_FOLD,
                    len(all_held_out),
                    list(all_held_out).count(held_out),
                )
                total[row_mask] += (
                    model._score(fit, inputs.filter(row_mask)) / n_fits[:, None]
                )
        return to_list_array(total.T)

    return class_probabilities
