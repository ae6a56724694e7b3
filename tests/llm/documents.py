"""Synthetic test documents, including edge cases."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.storage import materialize, create_small_df

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = """
    row key words window position shingle width count score predicted spans ids size digest component kept n_words label
    features weight tie part start number text_hash redacted strength lang_pred
""".split()


def prose(seed: int, n_words: int) -> str:
    """Generate nonsense sentences with a few stop words. Texts with different seeds share no word 5-grams."""
    rng = Random(seed)

    def generate_word(position: int) -> str:
        if position % 3 == 1:
            return rng.choice(["the", "of", "and", "to", "a"])
        stem = "".join(
            rng.choices(
                ["ba", "ker", "mi", "son", "ta", "ru", "vel", "po", "ni", "gar"], k=3
            )
        )
        return (
            stem.capitalize()
            if position % 9 == 0
            else f"{stem}." if position % 9 == 8 else stem
        )

    return " ".join(map(generate_word, range(n_words)))


LONG_TEXT = prose(0, 60_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "Ünï çode 漢字 😀 a\0b İ  x <|endoftext|>\n\n<|endoftext|> it's 12,5%"),
    (None, prose(1, 80)),
    (None, None),
    (6, prose(2, 70)),
    (6, prose(2, 70)),
    (6, prose(3, 70)),
    (7, prose(2, 70)),
    (-(2**63), prose(4, 60)),
    (2**63 - 1, LONG_TEXT),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Materialize ``(doc_id, text)`` rows, adding a nullable ``lang`` column and columns with conflicting names."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").selectExpr(
        "*", "if(doc_id = 7, NULL, 'xx') AS lang"
    )
    return materialize(
        df.withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
        ).repartition(3)
    )


def collect_texts(df: DataFrame) -> list[tuple]:
    return sort_rows((row.doc_id, row.text) for row in df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows into a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def write_corpus(folder, **tables: DataFrame) -> str:
    """Write the tables to a corpus folder as Parquet, adding ``source`` and ``n_chars`` to ``documents``."""
    for name, df in tables.items():
        if name == "documents":
            df = df.withColumns(
                {"source": F.lit(None).cast("string"), "n_chars": F.length("text")}
            )
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
