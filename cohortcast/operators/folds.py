"""Stratified cross-validation folds.

Within each class every fold gets ``n div k`` rows, and the first ``n mod k`` folds get one extra row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.ranking import number_rows, map_group_to_value


def assign_ordered_folds(
    df: DataFrame, label: str, order_by: Sequence[str], n_folds: int
) -> DataFrame:
    """Add ``fold`` by splitting each class into consecutive blocks. ``order_by`` must uniquely identify a row."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    numbered = number_rows(
        df.withColumn("_class", F.col(label).cast("string")), "_class", order_by
    )
    base_size = f"(_n div {n_folds})"
    remainder = f"(_n % {n_folds})"
    fold = F.expr(f"""
        CASE WHEN position < {remainder} * ({base_size} + 1) THEN position div ({base_size} + 1)
             ELSE (position - {remainder}) div {base_size} END
    """)
    with_class_size = numbered.rows.withColumn(
        "_n", map_group_to_value(numbered.sizes, "_class")
    )
    return with_class_size.select(*df.columns, fold.cast("int").alias("fold"))


def assign_shuffled_folds(
    df: DataFrame, label: str, key: str, n_folds: int, seed: int
) -> DataFrame:
    """Add a random ``fold`` based on a hash of the seed and key, independent of row order and partitioning."""
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed).cast("bigint"), key))
    return assign_ordered_folds(hashed_df, label, ["_draw", key], n_folds).drop("_draw")


def split_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and held-out rows. Partition pruning applies if the table is partitioned by ``fold``."""
    return df.filter(F.col("fold") != fold), df.filter(F.col("fold") == fold)


def expand_fold_roles(df: DataFrame, n_folds: int) -> DataFrame:
    """Split all folds in one scan, emitting each row once per ``fold`` with ``role`` 'fit' or 'held_out'."""
    exploded_df = df.withColumn(
        "_fit", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))
    )
    return exploded_df.withColumns(
        {"role": F.expr("if(fold = _fit, 'held_out', 'fit')"), "fold": F.col("_fit")}
    ).drop("_fit")
