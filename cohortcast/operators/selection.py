"""Exact order statistics that never send a whole table or a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.grouping import unpivot_columns, group_sizes
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.skew import hot_keys
from cohortcast.storage import materialize

# Each pass counts rows in about this many equal-width buckets, so 64-bit values take at most six passes.
N_RANGES = 4_096


def nth_smallest(df: DataFrame, column: str, n: int) -> int | None:
    """Return the ``n``-th smallest (1-based) non-null value of an integer column, or None if there is none.

    Each pass builds a histogram, and the next reads only the bucket that contains the target rank. Nothing is sorted,
    and only the counts are shuffled.
    """
    values = df.select(F.col(column).alias("value"))
    stats = F.min("value"), F.max("value"), F.count("value")
    low, high, n_rows = values.agg(*stats).first()
    if not 1 <= n <= n_rows:
        return None
    while low < high:
        bucket_id = F.shiftright(
            F.col("value").cast("bigint"), ((high - low) // N_RANGES).bit_length()
        )
        buckets = (
            values.filter(F.col("value").between(low, high))
            .groupBy(bucket_id)
            .agg(*stats)
            .collect()
        )
        for _, low, high, n_rows in sorted(buckets):
            if n <= n_rows:
                break
            n -= n_rows
    return low


def first_rows(df: DataFrame, order: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest integer ``order``, including ties at the cutoff and excluding nulls.

    ``orderBy(order).limit(n)`` would send them all to one task. This uses a filter that is pushed down to the scan,
    so the rows stay in their partitions however large ``n`` is.
    """
    if n < 1:
        return df.limit(0)
    cutoff = nth_smallest(df, order, n)
    return df.filter(F.isnotnull(order) if cutoff is None else F.col(order) <= cutoff)


def medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the exact median of each double column per key, ignoring nulls. Even counts average the middle two.

    Spark's built-in ``median`` holds all of a key's values in one task, so it is only used for non-hot keys.
    """
    df = materialize(df.select(key, *columns), "values")
    hot_keys_df = hot_keys(df, key)
    non_hot_medians = (
        lookup_join(df, hot_keys_df, [key], "left_anti")
        .groupBy(key)
        .agg(*(F.median(c).alias(c) for c in columns))
    )
    if hot_keys_df.isEmpty():
        return non_hot_medians
    hot_medians = _distributed_medians(
        lookup_join(df, hot_keys_df, [key], "left_semi"), key, columns
    )
    return non_hot_medians.unionByName(lookup_join(hot_keys_df, hot_medians, [key]))


def _distributed_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute medians from range-partitioned value counts, ranking only the partitions that hold a key's median."""
    group_cols = [key, "column_name"]
    counts = group_sizes(
        unpivot_columns(df, columns, keep=[key]).dropna(subset="value"),
        [*group_cols, "value"],
    )
    # Range boundaries are sampled, so materialise the partitions before reading them twice.
    partitioned_df = counts.repartitionByRange(*group_cols, "value")
    materialized_df = materialize(
        partitioned_df.withColumn("part", F.spark_partition_id()), "ranges"
    )

    def contains_median(running_count: Column) -> Column:
        return (running_count > F.expr("(total - 1) div 2")) & (
            running_count - F.col("n_rows") <= F.expr("total div 2")
        )

    group_window = Window.partitionBy(*group_cols)
    partition_counts = (
        materialized_df.groupBy(*group_cols, "part")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumns(
            {
                "total": F.sum("n_rows").over(group_window),
                "through": F.sum("n_rows").over(group_window.orderBy("part")),
            }
        )
    )
    median_partitions = partition_counts.filter(contains_median(F.col("through")))
    median_partitions = median_partitions.selectExpr(
        *group_cols, "part", "total", "through - n_rows AS before"
    )
    running_count = F.col("before") + F.sum("n_rows").over(
        Window.partitionBy(*group_cols, "part").orderBy("value")
    )
    ranked_df = lookup_join(
        materialized_df, median_partitions, [*group_cols, "part"], "inner"
    ).withColumn("through", running_count)
    median_exprs = (
        F.avg(F.when(F.col("column_name") == c, F.col("value"))).alias(c)
        for c in columns
    )
    return (
        ranked_df.filter(contains_median(F.col("through")))
        .groupBy(key)
        .agg(*median_exprs)
    )
