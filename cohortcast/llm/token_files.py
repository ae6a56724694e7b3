"""Read and write a corpus as range-coded token ids in ascending ``doc_id`` order.

A token folder contains::

    segments/part-*.parquet   one row per segment: consecutive whole documents totalling a few million tokens
    manifest.json             format, tokenizer digest, end id and the number of tokens in each part; written last

A segment stores its document ids and lengths, its alphabet, and its blocks (see ``range_coder``). Parquet is only a
container: it lets Spark commit the output of retried tasks exactly once on any store, and makes the files splittable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortcast import storage
from cohortcast.llm import range_coder
from cohortcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    split_batches,
    sanitise_text,
)
from cohortcast.llm.tokenizing import load_encoder, broadcast_tokenizer
from cohortcast.session import ship_library

FORMAT = "mixed-order-range-coded-ids/1"
SEGMENT_TOKENS = 8 << 20

_BLOCK_TYPE = pa.struct(
    {"n_tokens": pa.int32(), "crc32": pa.int64(), "payload": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "alphabet": pa.binary(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)
# Each row is several megabytes, so check the row group size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}

_DocumentBatch = tuple[list[int | None], np.ndarray, np.ndarray]


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = range_coder.BLOCK_TOKENS,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize every text, append ``end_id`` to it, and write the ids to a new token folder.

    A null or empty text encodes to just ``end_id``. A long text spans as many blocks as needed. Duplicate rows are
    kept, rows with the same id are ordered by a hash of their text, and null ids sort first. An empty input produces
    a valid folder with no documents. Columns other than ``doc_id`` and ``text`` are ignored. Existing segments are
    never overwritten.
    """
    spark = docs_df.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_broadcast.value)
        doc_batches = (
            (batch["doc_id"].to_pylist(), *encoder.encode(batch["text"], end_id))
            for batch in split_batches(batches)
        )
        start = 0
        for doc_ids, ids, offsets in _coalesce_batches(doc_batches, segment_tokens):
            alphabet, blocks = range_coder.encode(ids, block_tokens)
            row = [
                start,
                len(ids),
                doc_ids,
                np.diff(offsets),
                alphabet.tobytes(),
                list(map(vars, blocks)),
            ]
            yield pa.record_batch([[value] for value in row], _SEGMENT_SCHEMA)
            start += len(ids)

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), sanitise_text(), F.xxhash64("text").alias("tie")
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    encoded_df = sorted_df.mapInArrow(
        encode_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    segments_df = encoded_df.withColumn("part", F.spark_partition_id())
    segments_df.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/segments")
    manifest = {
        "format": FORMAT,
        "tokenizer_sha256": hashlib.sha256(
            tokenizer_broadcast.value.encode()
        ).hexdigest(),
        "end_id": end_id,
        "part_tokens": _count_tokens_per_part(spark.read.parquet(f"{folder}/segments")),
    }
    storage.write_json(spark, f"{folder}/manifest.json", manifest)
    tokenizer_broadcast.destroy()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder into one row per document, decoding without a shuffle.

    The columns are ``doc_id``, ``start`` (the number of ids before the document), ``n_tokens`` and ``ids``, which holds
    little-endian unsigned 32-bit integers. A missing file or a corrupt block raises an error.
    """
    ship_library(spark)
    manifest = storage.read_json(spark, f"{folder}/manifest.json")
    if manifest["format"] != FORMAT:
        raise ValueError(f"{folder} has the unknown format {manifest['format']}.")
    segments_df = spark.read.parquet(f"{folder}/segments")
    part_tokens = manifest["part_tokens"]
    if _count_tokens_per_part(segments_df) != part_tokens:
        raise ValueError(f"The files in {folder} do not match its manifest.")
    part_starts = dict(
        zip(map(int, part_tokens), accumulate(part_tokens.values(), initial=0))
    )

    def decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        return split_batches(
            (_decode_segment(row, part_starts[row["part"]]) for row in rows), by="ids"
        )

    return segments_df.mapInArrow(
        decode_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _coalesce_batches(
    doc_batches: Iterable[_DocumentBatch], min_tokens: int
) -> Iterator[_DocumentBatch]:
    """Concatenate consecutive document batches until they contain at least ``min_tokens`` tokens."""
    doc_ids, ids, lengths = [], [], []
    for batch_doc_ids, batch_token_ids, batch_offsets in doc_batches:
        doc_ids += batch_doc_ids
        ids.append(batch_token_ids)
        lengths.append(np.diff(batch_offsets))
        if sum(map(len, ids)) >= min_tokens:
            yield doc_ids, np.concatenate(ids), lengths_to_offsets(
                np.concatenate(lengths)
            )
            doc_ids, ids, lengths = [], [], []
    if doc_ids:
        yield doc_ids, np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def _decode_segment(segment: dict, part_start: int) -> pa.RecordBatch:
    blocks = [range_coder.Block(**block) for block in segment["blocks"]]
    ids = range_coder.decode(np.frombuffer(segment["alphabet"], "<u4"), blocks)
    offsets = lengths_to_offsets(segment["doc_tokens"])
    if offsets[-1] != len(ids):
        raise range_coder.CorruptBlockError(
            "The blocks of a segment do not add up to its documents."
        )
    return pa.record_batch(
        {
            "doc_id": pa.array(segment["doc_ids"], pa.int64()),
            "start": part_start + segment["start_in_part"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
    )


def _count_tokens_per_part(segments_df: DataFrame) -> dict[str, int]:
    """Return the token count of each part, sorted by part. There is one part for each task that wrote a file."""
    return {
        str(part): n_tokens
        for part, n_tokens in sorted(
            segments_df.groupBy("part").sum("n_tokens").collect()
        )
    }
