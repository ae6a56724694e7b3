"""The forward pass of bagged nets as a lazy plan. All fits of a row are summed inside one task.

Nets that are small enough are broadcast and score rows where they are, also on a stream. Larger ones stay a table:
distinct inputs are packed into *tiles*, and each fit's lines stream past a tile's first-layer sums, so a task never
holds more than one fit's dense layers and a batch of lines. Both ways give the same numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.learners import net_tables
from cohortcast.learners.arrays import to_list_array
from cohortcast.learners.base import NO_FOLD
from cohortcast.learners.net_layers import predict_from_preactivations
from cohortcast.learners.net_tables import (
    WeightLayout,
    iter_sorted_groups,
    deserialise_states,
    serialise_states,
)
from cohortcast.operators.joins import lookup_join
from cohortcast.session import prepare_worker

# A tile is closed once its first-layer sums or its vector entries reach these sizes. Neither changes a probability.
MAX_TILE_BYTES = 128 << 20
MAX_TILE_ENTRIES = 2_000_000
# The blocks of wide rows need no dense layers, so their tiles can be far smaller.
MAX_BLOCK_TILE_ENTRIES = 50_000

_MAX_TERMS_PER_CHUNK = 1 << 16
_INPUT_KEY = ["input_hash", "second_hash"]
# Lines that no input column has: those that carry a tile's rows, and those that hold partial sums.
_FIRST_TILE_LINE = -(1 << 62)
_FIRST_PARTIAL_LINE = 1 << 62


class _SparseEntries(NamedTuple):
    """The entries of some sparse vectors, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(indices: pa.ListArray, values: pa.ListArray) -> _SparseEntries:
        rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
        columns = indices.flatten().to_numpy()
        order = columns.argsort(kind="stable")
        return _SparseEntries(
            rows[order], columns[order], values.flatten().to_numpy()[order]
        )

    def add_to(self, sums: np.ndarray, lines: np.ndarray, kernel: np.ndarray) -> None:
        """Add what some ascending ``lines`` contribute to each row's first-layer sums. Other columns add nothing."""
        if not len(lines):
            return
        within = np.arange(
            self.columns.searchsorted(lines[0]),
            self.columns.searchsorted(lines[-1], "right"),
        )
        within = within[
            lines[lines.searchsorted(self.columns[within])] == self.columns[within]
        ]
        by_row = within[self.rows[within].argsort(kind="stable")]
        step = _MAX_TERMS_PER_CHUNK // sums.shape[1] + 1
        for own in (
            by_row[first : first + step] for first in range(0, len(by_row), step)
        ):
            terms = net_tables.quantise_in_place(
                self.values[own, None] * kernel[lines.searchsorted(self.columns[own])]
            )
            rows, starts = np.unique(self.rows[own], return_index=True)
            sums[rows] += np.add.reduceat(terms, starts)


def score_with_broadcast(
    shared: Sequence[Broadcast[np.ndarray]],
    layout: WeightLayout,
    held_out: Sequence[int],
    inputs: Column,
    fold: Column,
) -> Column:
    """The mean probabilities of each row's fits. The parts of ``shared`` hold one matrix of all lines per fit."""

    @F.arrow_udf("array<double>")
    def class_probabilities(
        vectors: pa.Array, folds: pa.Array, hashes: pa.Array
    ) -> pa.Array:
        prepare_worker()
        _, firsts, originals = np.unique(
            hashes.to_numpy(), return_index=True, return_inverse=True
        )
        folds = folds.to_numpy()[firsts]
        means = np.zeros((len(firsts), layout.sizes[-1]))
        all_fits = [lines for part in shared for lines in part.value]
        for own_fold in np.unique(folds):
            own = vectors.take(firsts[folds == own_fold])
            entries = _SparseEntries.of(own.field("indices"), own.field("values"))
            fits = [
                lines
                for lines, left_out in zip(all_fits, held_out)
                if own_fold in (left_out, NO_FOLD)
            ]
            total = 0
            for lines in fits:
                sums = np.zeros((len(own), layout.n_units))
                entries.add_to(
                    sums, np.arange(layout.width), lines[layout.n_later_lines :]
                )
                total += _apply_dense_layers(
                    layout, lines[: layout.n_later_lines], sums
                )
            means[folds == own_fold] = total / len(fits)
        return to_list_array(means[originals].T)

    return class_probabilities(inputs, fold, F.xxhash64(inputs, fold))


@dataclass(frozen=True)
class TableScorer:
    """Scores with the ``state`` of each ``fit`` and ``line`` in ``weights``. Fit ``i`` left out ``held_out[i]``."""

    weights: DataFrame
    layout: WeightLayout
    held_out: Sequence[int]

    def score(
        self,
        rows: DataFrame,
        indices: Column,
        values: Column,
        fold: Column,
        output: str,
    ) -> DataFrame:
        """Each distinct input is scored once, and its mean probabilities are joined back as ``output``."""
        layout = self.layout
        hashes = F.xxhash64(indices, values, fold), F.xxhash64(fold, values, indices)
        key = [value.alias(name) for value, name in zip(hashes, _INPUT_KEY)]
        inputs = rows.select(
            *key, fold.alias("fold"), indices.alias("indices"), values.alias("values")
        ).distinct()

        def score_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile, fits in _compute_first_layers(batches, layout):
                total = n_fits = 0
                for _, later, sums in fits:
                    total = total + _apply_dense_layers(layout, later, sums)
                    n_fits = n_fits + 1
                yield tile.select(_INPUT_KEY).append_column(
                    "mean", to_list_array(total.T / n_fits)
                )

        ordered = inputs.sortWithinPartitions("fold", *_INPUT_KEY)
        tiles = self._tiles_with_lines(ordered, layout.n_later_lines, MAX_TILE_ENTRIES)
        means = tiles.mapInArrow(
            score_tiles, "input_hash bigint, second_hash bigint, mean array<double>"
        )
        found = lookup_join(
            rows.select(F.struct("*").alias("row"), *key), means, _INPUT_KEY
        )
        return found.select(
            F.col("row").withField(output, F.col("mean")).alias("row")
        ).select("row.*")

    def score_blocked(
        self,
        rows: DataFrame,
        vector: str,
        blocks: DataFrame,
        key: str,
        fold: Column,
        output: str,
    ) -> DataFrame:
        """Like :meth:`score`, for rows whose ``vector`` goes on in the ``blocks`` of their ``key``.

        The blocks meet their lines in tasks of their own. A block's first-layer sums then become a pair of new lines,
        which the row uses in place of all the block's columns.
        """
        layout = self.layout
        even_line = (
            F.shiftleft(F.shiftrightunsigned(F.xxhash64(key, "block"), 3), 1)
            + _FIRST_PARTIAL_LINE
        )
        blocks = blocks.select(
            key, even_line.alias("partial"), f"{vector}.indices", f"{vector}.values"
        )

        def partial_lines(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile, fits in _compute_first_layers(batches, layout):
                for fit, _, sums in fits:
                    for shift, half in enumerate(
                        net_tables.split_to_float32_pair(sums)
                    ):
                        numbers = {
                            "fit": np.full(len(tile), fit, np.int32),
                            "line": tile["partial"].to_numpy() + shift,
                        }
                        yield pa.record_batch(
                            numbers | {"state": serialise_states(half)}
                        )

        spread = (
            blocks.drop(key).withColumn("fold", F.lit(NO_FOLD)).repartition("partial")
        )
        tiles = self._tiles_with_lines(
            spread.sortWithinPartitions("partial"), 0, MAX_BLOCK_TILE_ENTRIES
        )
        weights = self.weights.unionByName(
            tiles.mapInArrow(partial_lines, "fit int, line bigint, state binary")
        )

        pairs = F.expr(
            "flatten(sort_array(collect_list(array(partial, partial + 1))))"
        ).alias("_partials")
        listed = lookup_join(rows, blocks.groupBy(key).agg(pairs), [key])
        partials = F.coalesce("_partials", F.array())
        indices = F.concat(F.col(f"{vector}.indices").cast("array<bigint>"), partials)
        values = F.concat(
            f"{vector}.values", F.array_repeat(F.lit(1.0), F.size(partials))
        )
        return (
            replace(self, weights=weights)
            .score(listed, indices, values, fold, output)
            .drop("_partials")
        )

    def _tiles_with_lines(
        self, inputs: DataFrame, n_later_lines: int, max_entries: int
    ) -> DataFrame:
        """Per tile its packed ``rows``, and then fit by fit the lines that it needs. ``inputs`` come sorted by fold."""
        max_rows = max(1, MAX_TILE_BYTES // (2 * self.layout.line_bytes))

        def ask_for_lines(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            prepare_worker()
            first_tile = TaskContext.get().partitionId() << 30
            for number, tile in enumerate(
                _split_into_tiles(batches, max_rows, max_entries), first_tile
            ):
                used = np.unique(tile["indices"].flatten().to_numpy())
                lines = np.concatenate(
                    [[_FIRST_TILE_LINE + number], np.arange(-n_later_lines, 0), used]
                )
                packed = pa.array(
                    [net_tables.serialise_rows(tile)] + [None] * (len(lines) - 1)
                )
                same = {
                    "tile": np.full(len(lines), number),
                    "fold": pa.repeat(tile["fold"][0], len(lines)),
                }
                yield pa.record_batch(same | {"line": lines, "rows": packed})

        typed = inputs.withColumn("fold", F.col("fold").cast("int"))
        requests = typed.mapInArrow(
            ask_for_lines, "tile bigint, fold int, line bigint, rows binary"
        )
        is_used = F.col("fold").isin(
            F.get(F.lit(list(self.held_out)), "fit"), NO_FOLD
        ) & F.isnotnull("state")
        found = (
            requests.join(self.weights, "line", "left")
            .filter(F.isnotnull("rows") | is_used)
            .fillna(-1, ["fit"])
        )
        return found.repartition("tile").sortWithinPartitions("tile", "fit", "line")


def _split_into_tiles(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_entries: int
) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of one fold. A row fills a share of a tile by its entries, but at least one in ``max_rows``."""

    def numbered(own: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = 0.0
        for batch in own:
            shares = np.maximum(
                batch["indices"].value_lengths().to_numpy() / max_entries, 1 / max_rows
            )
            yield batch.append_column(
                "tile", pa.array((filled + shares.cumsum() - shares).astype(np.int64))
            )
            filled += shares.sum()

    for _, own in iter_sorted_groups(batches, "fold"):
        yield from (
            pa.concat_batches(list(pieces))
            for _, pieces in iter_sorted_groups(numbered(own), "tile")
        )


def _compute_first_layers(
    batches: Iterable[pa.RecordBatch], layout: WeightLayout
) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[int, np.ndarray, np.ndarray]]]]:
    """Each tile's rows, with the number, the dense layers and the rows' first-layer sums of one fit after another."""
    prepare_worker()

    def add_up(
        tile: pa.RecordBatch, fits: Iterable
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        entries = _SparseEntries.of(tile["indices"], tile["values"])
        for fit, pieces in fits:
            later = []
            sums = np.zeros((len(tile), layout.n_units))
            for piece in pieces:
                lines = piece["line"].to_numpy()
                kernel = deserialise_states(piece["state"])
                later.append(kernel[lines < 0])
                entries.add_to(sums, lines, kernel)
            yield fit, np.concatenate(later), sums

    for _, own in iter_sorted_groups(batches, "tile"):
        groups = iter_sorted_groups(own, "fit")
        rows = net_tables.deserialise_rows(next(next(groups)[1])["rows"][0])
        yield rows, add_up(rows, groups)


def _apply_dense_layers(
    layout: WeightLayout, later_lines: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    return predict_from_preactivations(
        layout.view(later_lines.astype(np.float64)), sums
    )
