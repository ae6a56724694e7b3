"""Schemas and helpers for the tables in a corpus folder and the intermediate tables that operators derive from them."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.session import SHUFFLE_CLEANUP_SETTINGS, temporary_settings
from cohortcast.storage import ScratchTable

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "int"},
}

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

_LARGE_TABLE_SETTINGS = SHUFFLE_CLEANUP_SETTINGS | {
    "spark.sql.parquet.compression.codec": "zstd"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` and cast it to its declared schema. A missing column raises an error."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return df.select(
        *(F.col(column).cast(data_type) for column, data_type in COLUMNS[name].items())
    )


def tokenise_lowercase(column: str = "text") -> Column:
    """Split text on non-alphanumeric ASCII characters and lowercase A to Z only. Null yields an empty array."""
    normalised = F.translate(
        F.coalesce(F.col(column).cast("string"), F.lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalised, " "), "")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given fold, based on a hash of its id. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labels(labels_df: DataFrame, column: str, max_labels: int) -> DataFrame:
    """Return ``(doc_id, label)`` for at most ``max_labels`` documents, sampled deterministically by id hash.

    The limit keeps the labels small enough to broadcast, so joining them does not shuffle the text. Labels other than
    0 and 1 are ignored, and documents with conflicting labels are dropped.
    """
    valid_df = labels_df.filter(F.col(column).isin(0, 1) & F.isnotnull("doc_id"))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg(column).alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_df = consistent_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    return sampled_df.withColumn("label", F.col("label").cast("int"))


def create_large_scratch_table(df: DataFrame, label: str) -> ScratchTable:
    """Create a scratch table for corpus-sized data, with zstd compression and eager shuffle file cleanup."""
    with temporary_settings(df.sparkSession, _LARGE_TABLE_SETTINGS):
        return ScratchTable(df, label)
