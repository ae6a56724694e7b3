"""Table storage for neural net weights, so that neither input width nor the number of fits is limited by one machine.

A fit is stored as *lines*: vectors with one value per unit of the first hidden layer. Line ``i`` holds the first-layer
weights of input column ``i``, and the negative lines hold the flattened, concatenated dense layers. A table row has
``fit``, ``line`` and ``state``: the line's weights as float32, followed during training by Adam's first moment and the
square root of its second moment.

Values that are summed across tasks are first quantised to a fixed step. Such values add exactly in float64, so results
do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from cohortcast.learners.net_layers import Weights, dense_layer_shapes

# Far below the storage precision of a weight, and below the epsilon in Adam's denominator.
_QUANTISATION_STEP = 2.0**-32


@dataclass(frozen=True)
class WeightLayout:
    """Line layout of a net with the given layer ``sizes`` (two hidden and the output) and ``width`` input columns."""

    sizes: tuple[int, int, int]
    width: int

    @property
    def n_units(self) -> int:
        return self.sizes[0]

    @property
    def n_later_lines(self) -> int:
        return math.ceil(
            sum(map(math.prod, dense_layer_shapes(self.sizes).values())) / self.n_units
        )

    @property
    def line_bytes(self) -> int:
        """Size in bytes of one line's weights, excluding moments."""
        return 4 * self.n_units

    @property
    def fit_bytes(self) -> int:
        return (self.n_later_lines + self.width) * self.line_bytes

    def view(self, lines: np.ndarray) -> Weights:
        """Return named views into a matrix that holds the negative lines and then any others, in ascending order."""
        shapes = dense_layer_shapes(self.sizes)
        dense_weights = lines[: self.n_later_lines].reshape(-1)
        parts = np.split(
            dense_weights, list(accumulate(map(math.prod, shapes.values())))
        )
        views = {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }
        return views | {"kernel1": lines[self.n_later_lines :]}


def quantise_in_place(values: np.ndarray) -> np.ndarray:
    """Round ``values`` in place to the nearest quantisation step and return the array."""
    values /= _QUANTISATION_STEP
    np.rint(values, out=values)
    values *= _QUANTISATION_STEP
    return values


def split_to_float32_pair(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split quantised float64 values into high and low float32 parts. Lossless for magnitudes up to 2 ** 16."""
    high = sums.astype(np.float32)
    return high, (sums - high).astype(np.float32)


def split_into_unique_groups(targets: np.ndarray) -> list[np.ndarray]:
    """Split the indices of ``targets`` into groups with no duplicate target, so ``sums[targets[group]] += ...`` is safe."""
    order = targets.argsort(kind="stable")
    ranks = np.arange(len(order)) - targets[order].searchsorted(targets[order])
    return np.split(
        order[ranks.argsort(kind="stable")], np.bincount(ranks).cumsum()[:-1]
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches by the integer column ``key``, which they must be sorted by. Holds only one batch in memory."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            values = batch[key].to_numpy()
            boundaries = [
                0,
                *(1 + np.flatnonzero(values[1:] != values[:-1])),
                len(batch),
            ]
            yield from (
                (int(values[start]), batch[start:stop])
                for start, stop in pairwise(boundaries)
            )

    return (
        (value, map(itemgetter(1), runs))
        for value, runs in groupby(iter_runs(), itemgetter(0))
    )


def deserialise_states(states: pa.Array) -> np.ndarray:
    """Decode equal-length binary states into a read-only matrix with one row per state."""
    states = states.cast(pa.large_binary())
    _, offsets, data = states.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [states.offset, states.offset + len(states)]
    ]
    return np.frombuffer(data[start:stop], np.float32).reshape(len(states), -1)


def serialise_states(values: np.ndarray) -> pa.Array:
    """Encode each entry along the first axis as one binary state."""
    contiguous = np.ascontiguousarray(values, np.float32)
    fixed_size = pa.Array.from_buffers(
        pa.binary(contiguous[0].nbytes),
        len(contiguous),
        [None, pa.py_buffer(contiguous)],
    )
    return fixed_size.cast(pa.binary())


def serialise_rows(rows: pa.RecordBatch) -> bytes:
    """Serialise a batch to one compressed value, which Spark transfers far more cheaply than individual rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def deserialise_rows(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()
