"""Multi-stage shuffle that groups many small entries by key using a few large packed rows.

Packing one row per key in every sender would produce senders times keys rows, and both factors grow with the corpus.
Instead, each sender emits only about ``fan_out`` packed rows, one per ``route`` (a group of keys). The rows of a route
are salted by ``lane`` into groups about the size of one key's entries, and then repartitioned into narrower routes. In
the final stage, each route is a single key. Every stage is one shuffle whose row count is linear in the senders.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from cohortcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_byte_buffers,
    find_run_offsets,
)

# One array per column, all of the same length.
Entries = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Relay:
    """Shuffles entries with integer ``columns`` by ``key``, which has about ``n_keys`` values of similar frequency."""

    columns: Mapping[str, type]
    key: str
    n_keys: int
    fan_out: int

    @property
    def schema(self) -> str:
        """The DDL schema of the packed rows."""
        return ", ".join(
            [
                "route bigint, lane bigint, n_entries bigint",
                *(f"{name} binary" for name in self.columns),
            ]
        )

    @property
    def spans(self) -> list[int]:
        """The number of keys per route at each stage, which is also the number of lanes per route."""
        n_stages = next(
            stages for stages in count(1) if self.fan_out**stages >= self.n_keys
        )
        radix = min(ceil(self.n_keys ** (1 / n_stages)), self.fan_out)
        return [
            radix**remaining_stages for remaining_stages in reversed(range(n_stages))
        ]

    def pack(self, entries: Entries, sender_id: int) -> pa.Table:
        """Pack one sender's entries into one row per route."""
        return self._deal(
            entries, int(_non_negative_hash(np.array([sender_id]))[0]), self.spans[0]
        )

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Run the packed rows through all shuffle stages and return them grouped by key."""
        for span in self.spans[1:]:
            packed_df = packed_df.groupBy("route", "lane").applyInArrow(
                self._forwarding(span), self.schema
            )
        return packed_df.groupBy("route")

    def unpack(self, packed_rows: pa.Table) -> Entries:
        """Unpack rows and concatenate their entries."""
        sizes = packed_rows["n_entries"].to_numpy()
        return {
            name: _unpack_column(packed_rows[name], dtype, sizes)
            for name, dtype in self.columns.items()
        }

    def _forwarding(self, span: int) -> Callable[[pa.Table], pa.Table]:
        return lambda lane_rows: self._deal(
            self.unpack(lane_rows), lane_rows["lane"][0].as_py(), span
        )

    def _deal(self, entries: Entries, lane: int, span: int) -> pa.Table:
        keys = entries[self.key].astype(np.int64)
        routes = keys if span == 1 else _non_negative_hash(keys) % self.n_keys // span
        order = np.argsort(routes, kind="stable")
        offsets = find_run_offsets(routes[order])
        routing_columns = {
            "route": routes[order[offsets[:-1]]],
            "lane": np.full(len(offsets) - 1, lane % span),
        }
        packed_columns = {
            name: _packed(entries[name].astype(dtype)[order], offsets)
            for name, dtype in self.columns.items()
        }
        return pa.table(
            routing_columns | {"n_entries": np.diff(offsets)} | packed_columns
        )


def _non_negative_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to non-negative 64-bit values."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> 32) * np.uint64(0x9E3779B97F4A7C15) >> 16).astype(
        np.int64
    )


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a column into one binary per row. A value that is constant in a row, such as the sender, is stored once."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    is_varying = np.minimum.reduceat(values, starts) < np.maximum.reduceat(
        values, starts
    )
    write_mask = np.repeat(is_varying, sizes)
    write_mask[starts] = True
    return to_binary_array(
        values[write_mask], lengths_to_offsets(np.where(is_varying, sizes, 1))
    )


def _unpack_column(
    packed_column: pa.ChunkedArray, dtype: type, sizes: np.ndarray
) -> np.ndarray:
    data, offsets = get_byte_buffers(packed_column.combine_chunks())
    values = data.view(dtype)
    lengths = np.diff(offsets) // np.dtype(dtype).itemsize
    return (
        values
        if len(values) == sizes.sum()
        else np.repeat(values, np.repeat(sizes // lengths, lengths))
    )
