"""Sparse design matrices with one feature vector per keyed row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.vectors import to_double_array, sparse_vector
from cohortcast.operators.encoding import Vocabulary, fit_sorted_vocabularies
from cohortcast.operators.joins import flag_matching, lookup_join
from cohortcast.session import run_concurrently
from cohortcast.storage import create_table, materialize

FEATURES_COL = "features"
COLUMNS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class DesignMatrix:
    """A sparse matrix, stored as vectors of size ``width`` in the ``features`` column of ``rows``."""

    rows: DataFrame
    width: int

    def save(self, path: str, partition_by: Sequence[str] = ()) -> DesignMatrix:
        return DesignMatrix(create_table(self.rows, path, partition_by), self.width)

    def entries(self) -> DataFrame:
        """Explode to one row per stored entry, with its array index (``slot``), matrix ``position`` and ``value``."""
        exploded_df = self.rows.select(
            "*", F.posexplode(f"{FEATURES_COL}.indices").alias("slot", "position")
        )
        return exploded_df.withColumns(
            {
                "value": F.get(f"{FEATURES_COL}.values", "slot"),
                "width": F.col(f"{FEATURES_COL}.size"),
            }
        ).drop(FEATURES_COL)

    def beside(self, other: DesignMatrix, keys: Sequence[str]) -> DesignMatrix:
        """Append the columns of ``other``, which must have the same keys."""
        width = self.width + other.width
        indices = F.concat(
            f"{FEATURES_COL}.indices", _offset_indices("_other.indices", self.width)
        )
        vector = sparse_vector(
            width, indices, F.concat(f"{FEATURES_COL}.values", "_other.values")
        )
        joined_df = self.rows.join(
            other.rows.select(*keys, F.col(FEATURES_COL).alias("_other")), list(keys)
        )
        return DesignMatrix(
            joined_df.withColumn(FEATURES_COL, vector).drop("_other"), width
        )


@dataclass(frozen=True)
class BlockedMatrix:
    """A matrix whose few oversized rows are split into column blocks.

    ``head`` has a vector for every row. The remaining entries of a wide ``key`` are stored in ``blocks``, with one
    vector per non-empty column ``block``.
    """

    head: DesignMatrix
    blocks: DataFrame
    key: str

    def after(self, other: DesignMatrix, keys: Sequence[str]) -> BlockedMatrix:
        """Prepend the columns of ``other``, which must have the same keys."""
        head = other.beside(self.head, keys)
        shifted = sparse_vector(
            head.width,
            _offset_indices(f"{FEATURES_COL}.indices", other.width),
            F.col(f"{FEATURES_COL}.values"),
        )
        return BlockedMatrix(
            head, self.blocks.withColumn(FEATURES_COL, shifted), self.key
        )

    def whole(self) -> DesignMatrix:
        """Assemble one vector per row. A wide key's blocks are combined only here, after deduplication."""
        sorted_blocks = F.sort_array(
            F.collect_list(
                F.struct("block", f"{FEATURES_COL}.indices", f"{FEATURES_COL}.values")
            )
        )
        rows = lookup_join(
            self.head.rows,
            self.blocks.groupBy(self.key).agg(sorted_blocks.alias("_blocks")),
            [self.key],
        )
        indices, values = (
            F.concat(
                f"{FEATURES_COL}.{field}",
                F.coalesce(F.flatten(f"_blocks.{field}"), F.array()),
            )
            for field in ("indices", "values")
        )
        vector = sparse_vector(self.head.width, indices, values)
        return DesignMatrix(
            rows.withColumn(FEATURES_COL, vector).drop("_blocks"), self.head.width
        )


@dataclass(frozen=True)
class OneHotLayout:
    """A feature vector layout with a one-hot block per categorical column, followed by the ``numeric`` columns.

    Each block has one position per category seen during fitting, in ascending order, with none dropped. Unseen values
    encode as all zeros. The columns must not contain nulls: fill them first, and the fill value becomes a regular
    category.
    """

    vocabularies: Mapping[str, Vocabulary]
    numeric: Sequence[str] = ()

    @staticmethod
    def fit(
        rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str] = ()
    ) -> OneHotLayout:
        return OneHotLayout(fit_sorted_vocabularies(rows, categorical), numeric)

    @staticmethod
    def load(
        spark: SparkSession,
        path: str,
        categorical: Sequence[str],
        numeric: Sequence[str] = (),
    ) -> OneHotLayout:
        return OneHotLayout(
            {
                column: Vocabulary.load(spark, f"{path}/levels/{column}")
                for column in categorical
            },
            numeric,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            [
                partial(vocabulary.save, f"{path}/levels/{column}")
                for column, vocabulary in self.vocabularies.items()
            ],
        )

    @property
    def width(self) -> int:
        return sum(vocabulary.size for vocabulary in self.vocabularies.values()) + len(
            self.numeric
        )

    def transform(self, rows: DataFrame) -> DesignMatrix:
        """Replace the categorical and numeric columns with a single sparse feature vector."""
        *offsets, n_indicators = accumulate(
            (vocabulary.size for vocabulary in self.vocabularies.values()), initial=0
        )
        for column, vocabulary in self.vocabularies.items():
            rows = vocabulary.encode(rows, column, column)
        one_hot_indices = (
            F.when(F.col(column) < 0, F.raise_error(f"Column {column} holds a null"))
            .when(F.isnull(column), F.array())
            .otherwise(F.array(F.col(column) + offset))
            for column, offset in zip(self.vocabularies, offsets)
        )
        rows = rows.withColumn(FEATURES_COL, F.concat(*one_hot_indices))
        indices = F.concat(
            FEATURES_COL,
            F.lit(list(range(n_indicators, self.width))).cast("array<int>"),
        )
        values = F.concat(
            F.array_repeat(F.lit(1.0), F.size(FEATURES_COL)),
            to_double_array(self.numeric),
        )
        rows = rows.withColumn(FEATURES_COL, sparse_vector(self.width, indices, values))
        return DesignMatrix(rows.drop(*self.vocabularies, *self.numeric), self.width)


def one_hot_matrix(
    rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str] = ()
) -> DesignMatrix:
    """Fit a :class:`OneHotLayout` on ``rows`` and encode them with it."""
    return OneHotLayout.fit(rows, categorical, numeric).transform(rows)


def multi_hot_matrix(
    rows: DataFrame, positions_df: DataFrame, key: str, width: int, wide_keys: DataFrame
) -> BlockedMatrix:
    """Build a multi-hot vector per row, with 1 at each ``position`` listed for its key in ``positions_df``, if any.

    Positions are deduplicated before the shuffle. For ``wide_keys``, they are aggregated per column block.
    """
    block = F.when(
        F.col("is_wide"), F.expr(f"int(position div {COLUMNS_PER_BLOCK})")
    ).alias("block")
    grouped = flag_matching(positions_df, wide_keys, [key], "is_wide").groupBy(
        key, block
    )
    indices_df = materialize(
        grouped.agg(F.sort_array(F.collect_set("position")).alias("_indices")), "marks"
    )
    indices = F.coalesce("_indices", F.array())
    vector = sparse_vector(
        width, indices, F.array_repeat(F.lit(1.0), F.size(indices))
    ).alias(FEATURES_COL)
    head = rows.join(
        indices_df.filter("block IS NULL").drop("block"), key, "left"
    ).select(*rows.columns, vector)
    return BlockedMatrix(
        DesignMatrix(head, width),
        indices_df.filter("block IS NOT NULL").select(key, "block", vector),
        key,
    )


def _offset_indices(indices: str, offset: int) -> Column:
    return F.transform(indices, lambda index: index + offset)
