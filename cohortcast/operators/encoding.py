"""Encode categorical columns as dense integer codes.

A vocabulary is a table rather than an in-memory dictionary. It is ranked by Spark and applied with a join, so its
cardinality can be as high as the row count of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import storage
from cohortcast.domain import MISSING
from cohortcast.operators.grouping import unpivot_columns, group_sizes
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.ranking import number_rows

# Class names become literals in query plans and columns in submissions, so their number is capped.
MAX_CLASSES = 1_000

# Nulls are ranked in a separate group, whose name cannot collide with a column name.
_NULL_GROUP = ""


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table from categorical values to integer codes.

    ``levels`` has one row per ``value``, with its ``code`` and its frequency in the fitted data (``n_rows``). Codes
    range from 0 to ``size - 1``. If the fitted data contained nulls, they form a separate level with code -1.
    """

    levels: DataFrame
    size: int

    def encode(
        self,
        rows: DataFrame,
        column: str,
        output_col: str,
        *,
        count: str | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Write the code of ``column`` to ``output_col`` and, optionally, its frequency at fit time to ``count``.

        Null is encoded as -1. Unseen values are encoded as null, or fail the job if ``strict`` is set.
        """
        lookup_df = self.levels.select(
            F.col("value").alias(column),
            F.col("code").alias("_code"),
            F.col("n_rows").alias("_n"),
        )
        code = F.when(F.isnull(column), MISSING).otherwise(F.col("_code"))
        if strict:
            message = F.concat(
                F.lit(f"Unseen value in column {column}: "),
                F.col(column).cast("string"),
            )
            code = F.coalesce(code, F.raise_error(message))
        new_columns = {output_col: code} | ({count: F.col("_n")} if count else {})
        return (
            lookup_join(rows, lookup_df, [column])
            .withColumns(new_columns)
            .drop("_code", "_n")
        )

    def decode(self, rows: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the original value for each code in ``column``."""
        return lookup_join(
            rows,
            self.levels.select(
                F.col("code").alias(column), F.col("value").alias(output_col)
            ),
            [column],
        )

    def save(self, path: str) -> None:
        """Save the vocabulary as a new version under ``path``."""
        spark = self.levels.sparkSession
        with storage.new_version(spark, path) as version:
            storage.create_table(self.levels, f"{version.path}/levels")
            storage.write_json(
                spark, f"{version.path}/vocabulary.json", {"size": self.size}
            )

    @staticmethod
    def load(spark: SparkSession, path: str) -> Vocabulary:
        path = storage.current_version(spark, path)
        size = storage.read_json(spark, f"{path}/vocabulary.json")["size"]
        return Vocabulary(spark.read.parquet(f"{path}/levels"), size)


def fit_sorted(rows: DataFrame, column: str) -> Vocabulary:
    """Assign codes in ascending order, sorting numbers numerically and strings by code point."""
    return fit_sorted_vocabularies(rows, [column])[column]


def fit_sorted_vocabularies(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, Vocabulary]:
    """Apply :func:`fit_sorted` to several columns of the same type, using a single scan and sort."""
    levels = group_sizes(unpivot_columns(rows, columns), ["column_name", "value"])
    return _rank_levels(levels, columns, "value")


def fit_first_seen(rows: DataFrame, column: str, order: str) -> Vocabulary:
    """Assign codes in order of first appearance, so that appending rows never changes an existing code."""
    values = unpivot_columns(rows, [column], keep=[order])
    levels = values.groupBy("column_name", "value").agg(
        F.count("*").alias("n_rows"), F.min(order).alias("first_seen")
    )
    return _rank_levels(levels, [column], "first_seen", "value")[column]


def _rank_levels(
    levels: DataFrame, columns: Sequence[str], *order: str
) -> dict[str, Vocabulary]:
    group = F.when(F.isnull("value"), _NULL_GROUP).otherwise(F.col("column_name"))
    ranked = number_rows(levels.withColumn("_group", group), "_group", order)
    encoded_df = ranked.rows.withColumn(
        "code", F.expr(f"int(nvl2(value, position, {MISSING}))")
    )
    return {
        column: Vocabulary(
            encoded_df.filter(F.col("column_name") == column).select(
                "value", "code", "n_rows"
            ),
            ranked.sizes.get(column, 0),
        )
        for column in columns
    }


def get_class_names(rows: DataFrame, column: str) -> tuple[str, ...]:
    """Return the distinct non-null labels, sorted by code point. A class's code is its index in the result."""
    label_rows = (
        rows.select(column)
        .filter(F.isnotnull(column))
        .distinct()
        .orderBy(column)
        .take(MAX_CLASSES + 1)
    )
    if len(label_rows) > MAX_CLASSES:
        raise ValueError(f"Column {column} has more than {MAX_CLASSES} classes.")
    return tuple(row[0] for row in label_rows)
