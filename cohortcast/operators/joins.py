"""Skew-tolerant joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality on the join keys.

    ``df`` may be arbitrarily skewed, but ``lookup_df`` should have few rows per key, so aggregate it first.

    No broadcast is forced. Spark broadcasts ``lookup_df`` if it is under the session's threshold, and otherwise
    shuffles both sides and splits skewed partitions across several tasks. Skew join optimisation only applies when
    no other operator shares the join's shuffles, which rules out the usual ``df.join(df.groupBy(key).count(), key)``.
    A null-safe join is hash-partitioned differently from a ``groupBy`` on the same columns, so it always qualifies.
    """
    aliases = {column: f"_lookup_{index}" for index, column in enumerate(on)}
    join_condition = F.expr(
        " AND ".join(f"`{column}` <=> {alias}" for column, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, which may contain any number of duplicate keys."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, which may contain any number of duplicate keys."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_anti")


def flag_matching(
    df: DataFrame, other: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's key exists in ``other``."""
    distinct_keys = other.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, distinct_keys, on).withColumn(
        flag_col, F.isnotnull(flag_col)
    )
