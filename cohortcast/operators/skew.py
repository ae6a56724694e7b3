"""Data skew handling: non-hot keys are processed within one partition, and hot keys are distributed across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.grouping import group_sizes
from cohortcast.operators.joins import lookup_join
from cohortcast.session import run_concurrently, temporary_settings
from cohortcast.storage import materialize

# A key with more rows than this is a hot key, too large to process in a single task.
MAX_ORDINARY_ROWS = 20_000

# Row limit for broadcasting a table of a few numeric columns (about 100 MB in memory).
MAX_BROADCAST_ROWS = 1_000_000

# Target number of narrow rows per join or aggregation task (a few hundred megabytes).
ROWS_PER_PARTITION = 500_000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# Adaptive query execution (AQE) coalesces and splits partitions by compressed size, about 16 bytes per narrow row.
_SMALL_TASK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 * ROWS_PER_PARTITION),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
        4 * 16 * ROWS_PER_PARTITION
    ),
}


def partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, raised if partitions would exceed ``ROWS_PER_PARTITION`` rows."""
    configured_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return max(int(configured_partitions), math.ceil(n_rows / ROWS_PER_PARTITION))


def scale_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales shuffle partitions to the size of ``rows``, which must be cheap to count.

    Unlike ``repartition``, this still lets AQE split skewed partitions and coalesce small ones. AQE coalesces down
    to one partition per core, so an input can count as large regardless of the session's partition count.

    Scan partitions are scaled to match, since a scan task sorts or aggregates all its rows before the shuffle write.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    n_cores = spark.sparkContext.defaultParallelism
    is_large = n_rows > ROWS_PER_PARTITION * min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_cores
    )
    n_scan_tasks = max(
        int(spark.conf.get(_SCAN_PARTITIONS_KEY) or n_cores),
        math.ceil(n_rows / ROWS_PER_PARTITION),
    )
    overrides = {
        _INITIAL_PARTITIONS_KEY: str(partition_count(spark, n_rows)),
        _SCAN_PARTITIONS_KEY: str(n_scan_tasks),
    } | _SMALL_TASK_CONF
    return temporary_settings(spark, overrides if is_large else {})


def materialise_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` if :func:`scale_shuffle_partitions` detected a large input.

    With lazy evaluation, its shuffles would run after the ``with`` block exits and use the default partition count.
    """
    return (
        materialize(rows, label)
        if rows.sparkSession.conf.get(_INITIAL_PARTITIONS_KEY)
        else rows
    )


def count_join_rows(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> int:
    """Compute the row count of ``lookup_join(rows, table, on)`` from the per-key counts of both sides."""
    key_counts = lookup_join(
        group_sizes(rows, on, "_rows"), group_sizes(table, on, "_matches"), on
    )
    return key_counts.selectExpr(
        "coalesce(sum(_rows * coalesce(_matches, 1)), 0)"
    ).first()[0]


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return a materialised DataFrame of the keys that have more than ``MAX_ORDINARY_ROWS`` rows."""
    return materialize(
        group_sizes(rows, [key]).filter(f"n_rows > {MAX_ORDINARY_ROWS}").select(key),
        "hot-keys",
    )


def deduplicate_within_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` sends every duplicate of a key to the same task. Running this first leaves few
    duplicates to shuffle.
    """
    key_cols = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return rows.mapInArrow(keep_first_per_key, rows.schema)


def keep_latest_within_batches(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Like :func:`deduplicate_within_batches`, but keep a row with the highest ``order`` per key."""
    key_cols = list(keys)

    def keep_last_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_indices = pc.array_sort_indices(
                batch[order], null_placement="at_start"
            )
            indexed_keys = pa.table(
                batch.select(key_cols).take(sort_indices)
            ).append_column("_row", sort_indices)
            last_indices = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "last")]
            )
            yield batch.take(last_indices["_row_last"].combine_chunks())

    return rows.mapInArrow(keep_last_per_key, rows.schema)


def join_and_aggregate(
    rows: DataFrame,
    key: str,
    table: DataFrame,
    on: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``agg_fn(lookup_join(rows, table, on))`` for a fan-out join whose groupings all include ``key``.

    A naive plan would shuffle the joined rows for every grouping. Instead, non-hot keys are repartitioned by ``key``
    once, so their groupings need no further shuffle. This happens before the join if the narrow, numeric ``table`` is
    small enough to broadcast, and otherwise right after it. Hot keys use the naive plan, where partial aggregation
    reduces their rows before each shuffle. ``key`` must not be null.

    A task holds the groups of all its keys, so the partition count scales with the join's output row count.
    """

    def materialize_rows() -> tuple[DataFrame, DataFrame | None]:
        materialized_df = materialize(rows, "rows")
        hot_keys_df = hot_keys(materialized_df, key)
        return materialized_df, None if hot_keys_df.isEmpty() else hot_keys_df

    def materialize_table() -> tuple[DataFrame, int]:
        materialized_df = materialize(table, "table")
        return materialized_df, materialized_df.count()

    (rows, hot_keys_df), (table, n_table_rows) = run_concurrently(
        rows.sparkSession, [materialize_rows, materialize_table]
    )
    non_hot_df = (
        rows
        if hot_keys_df is None
        else lookup_join(rows, hot_keys_df, [key], "left_anti")
    )
    n_partitions = partition_count(
        rows.sparkSession, count_join_rows(non_hot_df, table, on)
    )
    if n_table_rows <= MAX_BROADCAST_ROWS:
        table = F.broadcast(table)
        joined_df = lookup_join(non_hot_df.repartition(n_partitions, key), table, on)
    else:
        joined_df = lookup_join(non_hot_df, table, on).repartition(n_partitions, key)
    if hot_keys_df is None:
        return agg_fn(joined_df)
    return agg_fn(joined_df).unionByName(
        agg_fn(
            lookup_join(lookup_join(rows, hot_keys_df, [key], "left_semi"), table, on)
        )
    )
