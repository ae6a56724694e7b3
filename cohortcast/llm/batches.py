"""Helpers for processing text as Arrow and NumPy arrays within a task, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast.session import prepare_worker, ship_library

# Intermediate arrays take tens of bytes per byte of text, so limit how much text a task processes at a time.
SLICE_BYTES = 2 << 20


def sanitise_text(column: str = "text") -> Column:
    """Return an Arrow-safe text column: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def annotate(
    df: DataFrame,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    source: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of texts, without a shuffle.

    Only the text column is sent to the Python workers. Other columns are unchanged unless a new one has the same name.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def annotate_batch(texts):
        prepare_worker()
        results = [pa.array([], pa.struct(fields))]
        for row_slice in iter_slices(texts):
            columns = [
                pa.array(column, field.type)
                for column, field in zip(compute(texts[row_slice]), fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(results)

    result = F.arrow_udf(annotate_batch, return_type)(sanitise_text(source))
    return df.withColumns({name: result[name] for name in return_type.names})


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each about ``max_bytes``. Larger values are never split."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(offsets))


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split Spark's record batches into smaller ones based on the byte size of column ``by``."""
    prepare_worker()
    return (
        batch[row_slice] for batch in batches for row_slice in iter_slices(batch[by])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of a numeric array into one binary value, which Spark transfers much faster than an array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value that is stable across machines."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts, so that each distinct token is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, token_lists: pa.Array) -> Tokens:
        """Build from one list of strings per text, dropping empty strings."""
        flat_tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(flat_tokens).to_numpy() > 0
        encoded = pc.dictionary_encode(flat_tokens)
        offsets = lengths_to_offsets(is_nonempty)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets)

    @classmethod
    def words(cls, texts: pa.Array) -> Tokens:
        """Split texts into tokens on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens per text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one row per distinct token, over the tokens of each text."""
        sums = np.zeros((len(self.counts), values.shape[1]))
        has_tokens = self.counts > 0
        for col_idx, col_values in enumerate(np.ascontiguousarray(values.T)):
            sums[has_tokens, col_idx] = np.add.reduceat(
                col_values.take(self.codes),
                self.bounds[:-1][has_tokens],
                dtype=np.float64,
            )
        return sums

    def refined(self, split: Callable[[pa.Array], pa.Array]) -> Tokens:
        """Replace every token with the subtokens that ``split`` returns for it."""
        subtokens = Tokens.from_lists(split(self.distinct))
        return Tokens(
            subtokens.distinct, *self.expand(subtokens.codes, subtokens.bounds)
        )

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given a segment of values per distinct token, return the concatenated values per text and their offsets."""
        lengths = np.diff(offsets)[self.codes]
        return (
            values[ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.bounds],
        )
