"""Run one pass of an iterative learner as a Spark job: summarise each partition, merge by key, collect the results."""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from cohortcast.session import prepare_worker, ship_library

Key = tuple
Summaries = Iterable[tuple[Key, Any]]

MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 250_000

# Approximate limit on the summaries that a task merges per key. Above it, a multi-level tree aggregation is used.
FAN_IN = 256

_BATCH_BYTES = 16 << 20
_SUMMARY_SCHEMA = StructType().add("key", StringType()).add("summary", BinaryType())


def choose_task_count(
    spark: SparkSession, n_rows: int, min_rows: int | None = None
) -> int:
    """Choose one task per core, unless tasks would be too small to justify their overhead or too large for memory."""
    preferred_tasks = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / (min_rows or MIN_ROWS_PER_TASK)),
    )
    return max(2, preferred_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK))


class TrainingTable:
    """Training rows that are cached across passes.

    They should be derived deterministically from a stored table, so that partitions lost with an executor can be
    recomputed cheaply and exactly.
    """

    def __init__(self, rows: DataFrame, n_tasks: int):
        ship_library(rows.sparkSession)
        self.rows = rows.persist()
        self.n_tasks = n_tasks
        self._replaced: list[DataFrame] = []

    def __enter__(self) -> TrainingTable:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release_replaced()
        self.rows.unpersist()

    def replace(self, rows: DataFrame) -> None:
        """Switch to ``rows``. They may derive from the current rows, which stay cached until the next pass finishes."""
        self._replaced.append(self.rows)
        self.rows = rows.persist()

    def _release_replaced(self) -> None:
        while self._replaced:
            self._replaced.pop().unpersist()

    def reduce(
        self,
        state: Any,
        summarise: Callable[[Any, Iterator[pa.RecordBatch]], Summaries],
        merge: Callable[[Any, Any], Any] | None,
        finalise: Callable[[Any, Key, Any], Any] | None = None,
        once_per_task: bool = False,
    ) -> dict[Key, Any]:
        """Run one pass and return one small value per key.

        ``summarise(state, batches)`` yields keyed summaries of a partition. ``merge`` combines summaries with the same
        key, first map-side and then after a shuffle; pass ``None`` if keys are unique.
        ``finalise(state, key, total)`` runs on the reduce side, so large totals never reach the driver.
        ``state`` is broadcast. It holds the current model, whose size is bounded by the learner's settings.
        Set ``once_per_task`` if a task yields each key at most once, to stream summaries without a map-side combine.
        """
        broadcast_state = self.rows.sparkSession.sparkContext.broadcast(state)

        def summarise_partition(batches):
            summaries = summarise(broadcast_state.value, batches)
            return _serialise_summaries(
                summaries if once_per_task else _merge_by_key(summaries, merge)
            )

        def merge_partial(batches):
            return _serialise_summaries(
                _merge_by_key(_deserialise_summaries(batches), merge)
            )

        def merge_final(batches):
            totals = _merge_by_key(_deserialise_summaries(batches), merge)
            return _serialise_summaries(
                (
                    key,
                    finalise(broadcast_state.value, key, total) if finalise else total,
                )
                for key, total in totals
            )

        summaries_df = self.rows.mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
        if merge:
            partials_per_key = self.n_tasks
            while partials_per_key > FAN_IN:
                partials_per_key = math.ceil(partials_per_key / FAN_IN)
                salted_df = summaries_df.withColumn(
                    "salt", F.spark_partition_id() % partials_per_key
                )
                summaries_df = salted_df.repartition(
                    self.n_tasks, "key", "salt"
                ).mapInArrow(merge_partial, _SUMMARY_SCHEMA)
            summaries_df = summaries_df.repartition(
                min(self.n_tasks, FAN_IN), "key"
            ).mapInArrow(merge_final, _SUMMARY_SCHEMA)
        try:
            return {
                tuple(json.loads(key)): pickle.loads(value)
                for key, value in summaries_df.collect()
            }
        finally:
            broadcast_state.destroy()
            self._release_replaced()


def _merge_by_key(summaries: Summaries, merge) -> Summaries:
    totals = {}
    for key, summary in summaries:
        totals[key] = merge(totals[key], summary) if key in totals else summary
    return totals.items()


def _serialise_summaries(summaries: Summaries) -> Iterator[pa.RecordBatch]:
    prepare_worker()
    keys, values, n_bytes = [], [], 0
    for key, summary in summaries:
        keys.append(json.dumps(key))
        values.append(pickle.dumps(summary))
        n_bytes += len(values[-1])
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"key": keys, "summary": values})
            keys, values, n_bytes = [], [], 0
    if keys:
        yield pa.record_batch({"key": keys, "summary": values})


def _deserialise_summaries(batches: Iterable[pa.RecordBatch]) -> Summaries:
    for batch in batches:
        for key, value in zip(batch["key"].to_pylist(), batch["summary"].to_pylist()):
            yield tuple(json.loads(key)), pickle.loads(value)
