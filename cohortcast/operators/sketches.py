"""Approximate profiles from fixed-size sketches. Each takes one scan and does not shuffle the raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error under 1%. Small sets take only a few bytes per element.
_DISTINCT_PRECISION = 14

# The relative rank error of a quantile is at most the reciprocal of this value.
_QUANTILE_SKETCH_ACCURACY = 2_000

# With this many counters, the error in a frequent item's count is below 0.03% of all rows.
_MAX_TRACKED_ITEMS = 10_000


def distinct_sketch(column: str) -> Column:
    """Return an aggregate expression that builds a mergeable HyperLogLog sketch of the non-null values.

    Values are hashed first, because the sketch supports few types and would skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _DISTINCT_PRECISION
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact non-null count ``n_values`` and the estimate ``approx_distinct`` per ``column_name``."""
    profiles = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("n_values"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        )
        for column in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def quantile_cuts(column: str, n_bins: int) -> Column:
    """Return an aggregate expression for the ``n_bins - 1`` ascending boundaries of roughly equal-frequency bins."""
    quantiles = ", ".join(f"{i / n_bins!r}D" for i in range(1, n_bins))
    return F.expr(
        f"percentile_approx(`{column}`, array({quantiles}), {_QUANTILE_SKETCH_ACCURACY})"
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each ``item`` whose ``approx_rows`` is at least ``min_share`` of the ``n_total`` non-null values."""
    if min_share < 10 / _MAX_TRACKED_ITEMS:
        raise ValueError(
            f"The sketch cannot tell shares below {10 / _MAX_TRACKED_ITEMS} apart; count exactly instead."
        )
    max_items = math.ceil(1 / min_share)
    top_k = F.expr(f"approx_top_k(`{column}`, {max_items}, {_MAX_TRACKED_ITEMS})")
    top_k_df = df.filter(F.isnotnull(column)).agg(
        top_k.alias("top"), F.count("*").alias("n_total")
    )
    items = top_k_df.select(F.inline("top").alias("item", "approx_rows"), "n_total")
    return items.filter(F.col("approx_rows") >= min_share * F.col("n_total"))
