"""Word shingle sets, and prefix filtering to find candidate groups of similar texts.

Two sets with a Jaccard similarity of at least t share a shingle in their prefixes, the first (1 - t) of each set, under
any ordering common to both. Shingles are ordered here by document frequency over the whole corpus. The prefix of most
texts then contains only shingles unique to that text, so those texts need no comparison. Every other text joins one
candidate group per *pivot* in its prefix, where a shingle's pivot is the first text that contains it. Similar texts
therefore always share a group, and are paired a few times rather than once per shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    Tokens,
    lengths_to_offsets,
    hash_values,
    ranges,
    find_run_offsets,
    split_batches,
)
from cohortcast.llm.corpus import create_large_scratch_table
from cohortcast.llm.relay import Relay
from cohortcast.operators.grouping import union_all
from cohortcast.session import ship_library
from cohortcast.storage import ScratchTable

# Shingles are counted in hash buckets. Each bucket receives the shingles of about this many bytes of text.
TEXT_BYTES_PER_BUCKET = 4 << 20
# Approximate limit on the shuffle rows emitted per chunk or bucket. More destinations take additional shuffle stages.
MAX_FAN_OUT = 1_024

# A chunk is a slice of texts. A text id is the chunk id followed by this many bits for the position in the chunk.
_POSITION_BITS = 16
_COUNT_DTYPES = {
    "bucket": np.uint32,
    "token": np.uint32,
    "count": np.uint16,
    "chunk": np.int64,
    "first_place": np.uint16,
}
_SHARED_TOKEN_DTYPES = {
    "bucket": np.uint32,
    "token": np.uint32,
    "count": np.uint32,
    "chunk": np.int64,
    "pivot": np.int64,
}
_PROFILES_SCHEMA = (
    "text_id bigint, doc_id bigint, digest binary, size bigint, shingles binary,"
    " pivots array<bigint>, max_overlaps array<bigint>"
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A to Z, split the texts on ASCII whitespace and apply :func:`hash_shingles`."""
    return hash_shingles(Tokens.words(pc.ascii_lower(texts)), width)


def hash_shingles(words: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of ``width``-word shingles, as a flat array and offsets.

    A shorter text has a single shingle made of all its words, and a text without words has none.
    """
    pad_offsets = (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(len(words.codes) + pad_offsets[-1] + width, np.uint64)
    starts = words.bounds[:-1] + pad_offsets[:-1]
    padded[ranges(starts, words.counts)] = hash_values(words.distinct)[words.codes]

    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift - width]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hashes[ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def profile_texts(
    texts_df: DataFrame, width: int, threshold_percent: int
) -> ScratchTable:
    """Build a shingle profile for each of the distinct texts ``(doc_id, digest, text)``.

    A profile adds a ``text_id`` and the ``size`` of the shingle set. If the text can be similar to another, it also
    has the ``shingles``, the ``pivots`` of its candidate groups and ``max_overlaps``: per group, an upper bound on the
    overlap with any text for which that is the first shared group.

    Counts are pre-aggregated per chunk and shuffled as packed rows (see ``relay``), so even a shingle that occurs in a
    third of all texts costs only one entry per chunk.

    The counts dominate disk usage, and every shuffle stage writes them again. Shingles are therefore counted in as many
    parts as there are stages, and each part's shuffle files are released before the next shuffle starts.
    """
    spark = texts_df.sparkSession
    ship_library(spark)
    chunked_df = texts_df.select("doc_id", "digest", "text").mapInArrow(
        _chunk_texts,
        "doc_id bigint, digest binary, text string, text_id bigint, chunk bigint",
    )
    texts_table = create_large_scratch_table(
        chunked_df.withColumn("n_bytes", F.octet_length("text")), "distinct-texts"
    )
    is_chunk_start = F.col("text_id") % (1 << _POSITION_BITS) == 0
    n_bytes, n_chunks = texts_table.rows.agg(
        F.sum("n_bytes"), F.count_if(is_chunk_start)
    ).first()
    n_buckets = max(
        spark.sparkContext.defaultParallelism, (n_bytes or 0) // TEXT_BYTES_PER_BUCKET
    )
    to_buckets = Relay(_COUNT_DTYPES, "bucket", n_buckets, MAX_FAN_OUT)
    to_chunks = Relay(_SHARED_TOKEN_DTYPES, "chunk", n_chunks, MAX_FAN_OUT)
    counter = _ShingleCounter(width, threshold_percent, to_buckets, to_chunks)

    def find_shared_shingles(part: int) -> ScratchTable:
        chunks_df = texts_table.rows.select("text_id", "chunk", "text")
        counts_by_bucket = to_buckets.deliver(
            chunks_df.mapInArrow(partial(counter.count, part=part), to_buckets.schema)
        )
        return create_large_scratch_table(
            counts_by_bucket.applyInArrow(
                lambda bucket: counter.add_up(bucket), to_chunks.schema
            ),
            "shared-shingles",
        )

    shared_tables = [find_shared_shingles(part) for part in range(counter.n_parts)]
    by_chunk = texts_table.rows.groupBy("chunk").cogroup(
        to_chunks.deliver(union_all(table.rows for table in shared_tables))
    )
    profiles_df = by_chunk.applyInArrow(
        lambda chunk, packed_rows: counter.profile(chunk, packed_rows), _PROFILES_SCHEMA
    )
    profiles_table = create_large_scratch_table(profiles_df, "profiles")
    for table in (texts_table, *shared_tables):
        table.drop()
    return profiles_table


def _chunk_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    max_texts = 1 << _POSITION_BITS
    chunks = (
        batch[row : row + max_texts]
        for batch in split_batches(batches)
        for row in range(0, len(batch), max_texts)
    )
    for chunk_id, texts in enumerate(chunks, TaskContext.get().partitionId() << 20):
        texts_with_ids = texts.append_column(
            "text_id", pa.array((chunk_id << _POSITION_BITS) + np.arange(len(texts)))
        )
        yield texts_with_ids.append_column(
            "chunk", pa.array(np.full(len(texts), chunk_id))
        )


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles by a shortened key made of a bucket and a 32-bit token.

    Key collisions overestimate shingle frequencies. This affects the ordering and the runtime, but not the results.
    """

    width: int
    percent: int
    to_buckets: Relay
    to_chunks: Relay

    @property
    def n_parts(self) -> int:
        return len(self.to_buckets.spans)

    def count(
        self, batches: Iterable[pa.RecordBatch], part: int
    ) -> Iterator[pa.RecordBatch]:
        """For each chunk, emit the tokens in ``part`` with their document frequency and first containing text."""
        for batch in batches:
            for start, stop in pairwise(find_run_offsets(batch["chunk"].to_numpy())):
                chunk = batch[start:stop]
                hashes, offsets = shingle_sets(chunk["text"], self.width)
                keys = self._keys(hashes)
                part_indices = np.flatnonzero(keys % self.n_parts == part)
                order = part_indices[np.argsort(keys[part_indices])]
                run_offsets = find_run_offsets(keys[order])
                positions = np.repeat(
                    chunk["text_id"].to_numpy().astype(np.uint16), np.diff(offsets)
                )[order]
                keys = keys[order[run_offsets[:-1]]]
                chunk_id = chunk["chunk"][0].as_py()
                entries = {
                    "bucket": keys >> 32,
                    "token": keys & 0xFFFFFFFF,
                    "count": np.diff(run_offsets).clip(max=0xFFFF),
                    "chunk": np.full(len(keys), chunk_id),
                    "first_place": np.minimum.reduceat(positions, run_offsets[:-1]),
                }
                yield from self.to_buckets.pack(entries, chunk_id).to_batches()

    def add_up(self, bucket: pa.Table) -> pa.Table:
        """Aggregate a bucket and emit, per chunk, the total count and pivot of its tokens found in multiple texts."""
        partial_counts = self.to_buckets.unpack(bucket)
        order = np.argsort(partial_counts["token"])
        run_offsets = find_run_offsets(partial_counts["token"][order])
        totals = np.add.reduceat(
            partial_counts["count"][order], run_offsets[:-1], dtype=np.int64
        )

        n_chunks = np.diff(run_offsets)[totals > 1]
        shared_indices = order[np.repeat(totals > 1, np.diff(run_offsets))]
        shared = {
            name: column[shared_indices] for name, column in partial_counts.items()
        }
        first_text_ids = (shared["chunk"] << _POSITION_BITS) + shared["first_place"]
        shared["pivot"] = np.repeat(
            np.minimum.reduceat(first_text_ids, lengths_to_offsets(n_chunks)[:-1]),
            n_chunks,
        )
        shared["count"] = np.repeat(totals[totals > 1].clip(max=0xFFFFFFFF), n_chunks)

        # Sort by pivot to improve compression.
        pivot_order = np.argsort(shared["pivot"])
        return self.to_chunks.pack(
            {name: column[pivot_order] for name, column in shared.items()},
            bucket["route"][0].as_py(),
        )

    def profile(self, chunk: pa.Table, packed_rows: pa.Table) -> pa.Table:
        """Sort each text's shingles by count and pivot, and derive its candidate groups from the prefix."""
        hashes, offsets = shingle_sets(chunk["text"].combine_chunks(), self.width)
        shared = self.to_chunks.unpack(packed_rows)
        frequency_order = np.lexsort((shared["pivot"], shared["count"]))
        keys = shared["bucket"].astype(np.int64) << 32 | shared["token"]
        ranks = (
            pc.index_in(self._keys(hashes), pa.array(keys[frequency_order]))
            .fill_null(-1)
            .to_numpy()
        )
        pivots = shared["pivot"][frequency_order]

        sizes = np.diff(offsets)
        n_shared = np.diff(lengths_to_offsets(ranks >= 0)[offsets])
        min_overlaps = np.maximum(-(-sizes * self.percent // 100), 1)
        shingles, text_pivots, max_overlaps = ([None] * len(chunk) for _ in range(3))
        for row in np.flatnonzero(n_shared >= min_overlaps):
            text_slice = slice(offsets[row], offsets[row + 1])
            prefix = np.sort(ranks[text_slice])[-n_shared[row] :][
                : n_shared[row] - min_overlaps[row] + 1
            ]
            text_pivots[row], first_indices = np.unique(
                pivots[prefix], return_index=True
            )
            shingles[row], max_overlaps[row] = (
                hashes[text_slice].tobytes(),
                n_shared[row] - first_indices,
            )
        return pa.table(
            {
                **{name: chunk[name] for name in ("text_id", "doc_id", "digest")},
                "size": sizes,
                "shingles": pa.array(shingles, pa.binary()),
                "pivots": pa.array(text_pivots, pa.list_(pa.int64())),
                "max_overlaps": pa.array(max_overlaps, pa.list_(pa.int64())),
            }
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> 32) * np.uint64(self.to_buckets.n_keys) >> 32
        return (buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)
