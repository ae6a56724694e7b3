"""Per-key operators implemented as aggregations.

A window would send all rows of a key to one task. Partial aggregation reduces each key within every input partition
before the shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.joins import lookup_join


def keep_first(
    df: DataFrame, keys: Sequence[str], order: str, *aggs: Column
) -> DataFrame:
    """Return the full row with the lowest ``order`` per key, nulls included, plus optional per-key aggregates."""
    return _keep_one_per_key(F.min_by, df, keys, order, aggs)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: str, *aggs: Column
) -> DataFrame:
    """Like :func:`keep_first`, but keep the row with the highest ``order``."""
    return _keep_one_per_key(F.max_by, df, keys, order, aggs)


def _keep_one_per_key(
    agg_fn, df: DataFrame, keys: Sequence[str], order: str, aggs: Sequence[Column]
) -> DataFrame:
    payload = F.struct(*(column for column in df.columns if column not in keys))
    deduped_df = df.groupBy(*keys).agg(agg_fn(payload, order).alias("_kept"), *aggs)
    return deduped_df.select(*keys, "_kept.*", *deduped_df.columns[len(keys) + 1 :])


def group_sizes(
    df: DataFrame, keys: Sequence[str], count_col: str = "n_rows"
) -> DataFrame:
    """Count the rows per key, treating null as a key value."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def attach_group_sizes(
    df: DataFrame, keys: Sequence[str], count_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Add the number of rows that share each row's key, counted in ``among`` if given and otherwise in ``df``."""
    return lookup_join(
        df, group_sizes(df if among is None else among, keys, count_col), keys
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows, so that several columns can share one shuffle."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, n_rows)`` for each distinct non-null value. The columns must share a type."""
    values = unpivot_columns(df, columns).filter("value IS NOT NULL")
    return group_sizes(values, ["column_name", "value"])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
