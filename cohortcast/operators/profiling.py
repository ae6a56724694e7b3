"""Exact column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null``, ``n_distinct`` and, for strings, ``n_chars`` (code points) per column."""
    profiles = []
    for field in df.schema:
        is_string = isinstance(field.dataType, StringType)
        n_chars = (
            F.coalesce(F.sum(F.length(field.name)), F.lit(0))
            if is_string
            else F.lit(None)
        )
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull(field.name)).alias("n_null"),
                F.count_distinct(field.name).alias("n_distinct"),
                n_chars.cast("bigint").alias("n_chars"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
