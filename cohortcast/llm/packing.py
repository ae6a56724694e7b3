"""Pack documents into training sequences along a space-filling curve, so that related documents share a sequence.

Each document's hashed token counts are projected to a low-dimensional space, and its Hilbert curve index in that space
is used as the sort key. Documents are concatenated in key order and split into fixed-length sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    get_byte_buffers,
    split_batches,
    sanitise_text,
)
from cohortcast.llm.corpus import create_large_scratch_table
from cohortcast.llm.hilbert import hilbert_keys
from cohortcast.llm.tokenizing import load_encoder, broadcast_tokenizer
from cohortcast.storage import materialize, create_small_df

# ``row`` only breaks ties between identical rows, so the result does not depend on input partitioning.
_SORT_COLUMNS = ("curve_key", "doc_id", "tie", "row")
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class CurveConfig:
    """Settings for the Hilbert sort key, computed by feature hashing of token ids followed by a random projection."""

    dimensions: int = 4
    bits: int = 15
    n_buckets: int = 256
    seed: int = 0

    def keys(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's Hilbert key, given the concatenated token ids and the document offsets."""
        lengths = np.diff(offsets)
        buckets = (token_ids * np.uint32(0x9E3779B1) >> 16) * np.uint32(
            self.n_buckets
        ) >> 16
        flat_indices = (
            np.repeat(np.arange(len(lengths)) * self.n_buckets, lengths) + buckets
        )
        counts = np.bincount(
            flat_indices, minlength=len(lengths) * self.n_buckets
        ).reshape(-1, self.n_buckets)
        # The square roots of the relative frequencies form a unit vector, so its projections are standard normal.
        # The logistic function then maps them roughly uniformly onto the grid.
        projection_matrix = np.random.RandomState(self.seed).standard_normal(
            (self.n_buckets, self.dimensions)
        )
        projected = np.einsum(
            "db,bk->dk", np.sqrt(counts / lengths[:, None]), projection_matrix
        )
        return hilbert_keys(
            (((1 << self.bits) - 1) / (1 + np.exp(-1.7 * projected))).astype(np.int64),
            self.bits,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    curve: CurveConfig = CurveConfig(),
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Only the last sequence can be partial.

    ``start`` is the piece's token offset within its document, and ``offset`` is its token offset within the sequence.
    ``doc_tokens`` includes the ``end_id`` appended to every document. ``ids`` holds little-endian uint32 values.

    A null or empty text is encoded as just ``end_id``, and a long text spans consecutive sequences. Duplicate rows are
    kept. Documents with equal keys are ordered by id, nulls first, and may be spread across any number of tasks. Empty
    input gives empty output. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    storage_dtype = (
        "<u2"
        if max(load_encoder(tokenizer_broadcast.value).n_ids - 1, end_id) < 1 << 16
        else "<u4"
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_broadcast.value)
        for batch in split_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            columns = {
                "doc_id": batch["doc_id"],
                "curve_key": curve.keys(token_ids, offsets),
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                columns
                | {"ids": to_binary_array(token_ids.astype(storage_dtype), offsets)}
            )

    def split_into_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pieces(batch, storage_dtype, sequence_length)
            for batch in split_batches(batches, by="ids")
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitise_text())
    encoded = texts.mapInArrow(
        tokenize, "doc_id bigint, curve_key bigint, n_tokens bigint, ids binary"
    )
    encoded = encoded.withColumns(
        {"tie": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    )
    encoded = create_large_scratch_table(encoded, "token-ids").rows
    tokenizer_broadcast.destroy()
    return (
        encoded.select("row", "doc_id", "ids")
        .join(_compute_token_offsets(encoded), "row")
        .mapInArrow(split_into_pieces, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    The output has ``sequence_id``, ``n_tokens``, the pieces' ``doc_ids`` and ``lengths``, and ``ids``. A partial
    sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )


def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Compute the global token offset of each ``row`` in curve order, using a distributed prefix sum.

    Only keys and lengths are sorted. Each range partition computes a local running total, shifted by the totals of the
    preceding partitions (one value per task). The partitions are materialized because Spark resamples the range
    boundaries on every evaluation.
    """
    partitioned = encoded.select(*_SORT_COLUMNS, "n_tokens").repartitionByRange(
        *_SORT_COLUMNS
    )
    partitioned = materialize(
        partitioned.withColumn("part", F.spark_partition_id()), "curve"
    )
    partition_totals = dict(
        sorted(partitioned.groupBy("part").sum("n_tokens").collect())
    )
    offset_rows = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0)
    )
    partition_offsets = create_small_df(
        encoded.sparkSession, offset_rows, "part int, base bigint"
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy(*_SORT_COLUMNS)
    )
    local_offsets = partitioned.select(
        "row", "part", (running_total - F.col("n_tokens")).alias("before")
    )
    return local_offsets.join(F.broadcast(partition_offsets), "part").select(
        "row", F.expr("base + before AS position")
    )


def _pieces(
    docs: pa.RecordBatch, storage_dtype: str, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at multiples of ``sequence_length``, using each document's global token ``position``."""
    data, byte_offsets = get_byte_buffers(docs["ids"])
    token_ids = data.view(storage_dtype)
    doc_tokens = np.diff(byte_offsets) // token_ids.itemsize
    doc_starts = docs["position"].to_numpy()
    doc_ends = doc_starts + doc_tokens
    first_sequence_ids = doc_starts // sequence_length
    n_pieces = (doc_ends - 1) // sequence_length - first_sequence_ids + 1

    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    sequence_ids = ranges(first_sequence_ids, n_pieces)
    piece_starts = np.maximum(sequence_ids * sequence_length, doc_starts[doc_indices])
    lengths = (
        np.minimum((sequence_ids + 1) * sequence_length, doc_ends[doc_indices])
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": to_binary_array(
                token_ids.astype("<u4"), lengths_to_offsets(lengths)
            ),
        }
    )
