"""Filter, deduplicate, redact and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage reads the full output of the
previous one. Outputs are materialized in the shared folder, so losing an executor recomputes only part of a stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.corpus import create_large_scratch_table, read_table
from cohortcast.llm.decontamination import drop_contaminated
from cohortcast.llm.jaccard_join import drop_near_duplicates
from cohortcast.llm.packing import assemble_sequences
from cohortcast.llm.pii import redact_pii
from cohortcast.llm.queries import pack_for_training, train_toxicity_model
from cohortcast.llm.toxicity import drop_toxic
from cohortcast.session import build_session
from cohortcast.storage import create_table, require_path_absent, short_lived_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the grammar-based toxicity model on the labelled documents, then drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    n_chars = F.coalesce(F.length("text"), "n_chars").cast(
        docs.schema["n_chars"].dataType
    )
    return redact_pii(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token IDs into segments that pack into 2,048-token sequences."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments with their token IDs.

    Null or empty text passes every filter and is packed as a single end-of-text token. Nulls in other columns pass
    through. Long texts are not truncated. Duplicate rows that contain words are reduced to one. Empty input produces
    no segments. Every stage except the last returns exactly its input columns, regardless of their names.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        with short_lived_scratch() as scratch_tables:
            stage_table = create_large_scratch_table(stage(spark, docs, sf_dir), name)
            scratch_tables.remove(stage_table)
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the table of sequences")
    args = parser.parse_args()
    spark = build_session()
    require_path_absent(spark, args.output)
    create_table(assemble_sequences(run(spark, args.data), pad_id=0), args.output)


if __name__ == "__main__":
    main()
