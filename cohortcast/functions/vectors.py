"""Sparse feature vectors as plain ``struct<size, indices, values>`` columns.

Unlike MLlib's vector type, a struct can be built and read by built-in functions and is natively supported by Arrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector of length ``size`` from ascending ``indices`` and their ``values``."""
    return F.struct(
        F.lit(size).cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double(`{column}`)' for column in columns)})"
    ).cast("array<double>")


def is_vector(df: DataFrame, feature_cols: Sequence[str]) -> bool:
    """Check whether ``feature_cols`` names a single vector column rather than numeric columns."""
    return len(feature_cols) == 1 and isinstance(
        df.schema[feature_cols[0]].dataType, StructType
    )


def as_vector(df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Return a vector column unchanged, or assemble numeric columns into a vector with every index populated."""
    if is_vector(df, feature_cols):
        return F.col(feature_cols[0])
    return sparse_vector(
        len(feature_cols),
        F.sequence(F.lit(0), F.lit(len(feature_cols) - 1)),
        to_double_array(feature_cols),
    )
