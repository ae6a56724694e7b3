"""Spark job that trains neural nets for one wave: join shards with their weights, then average the updates.

A *shard* is one table row that packs the examples of a fixed number of mini-batches. A task processes many shards of a
fit, each starting from the same weights. It receives the dense layers and the most frequently used first-layer lines
(the *resident* lines) once, accumulates their updates over all its shards, and emits a single sum. Only less frequent
lines are shuffled with the shards that use them. Shuffle volume for a narrow net therefore scales with the number of
tasks, while a wide net still fits in task memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.learners import net_tables
from cohortcast.learners.net_tables import (
    WeightLayout,
    iter_sorted_groups,
    deserialise_states,
    serialise_states,
)
from cohortcast.operators import skew
from cohortcast.session import prepare_worker, ship_library
from cohortcast.storage import ScratchTable

# These limits control how a wave is partitioned and how much memory a task uses. They do not affect the weights.
MAX_RESIDENT_BYTES = 256 << 20
MAX_SHARDS_PER_TASK = 64
MAX_BATCH_BYTES = 2 << 20

# A line of a full-size net takes 14 kB, so Spark's default batches of thousands of rows would be needlessly large.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# A row holds a line's state, the sum of a line's updates from ``n_shards`` shards, or summed ``scores`` (null line).
LINES_SCHEMA = "fit int, line int, state binary, n_shards int, scores array<bigint>"
_LINES_ARROW_SCHEMA = pa.schema(
    {
        "fit": "int32",
        "line": "int32",
        "state": "binary",
        "n_shards": "int32",
        "scores": pa.list_(pa.int64()),
    }
)

# Sentinel shard ID for resident lines, which stay in task memory across shards.
_RESIDENT = -1
# A task stores a resident line's weights and moments as float32, and their accumulated updates as float64.
_RESIDENT_COPIES = 9
# Scores are summed as integer multiples of this unit.
_SCORE_UNIT = 2.0**-24


class ShardInput(NamedTuple):
    """A shard and the weight lines it uses from one fit. The indices in its ``inputs`` refer only to those lines.

    A row's ``original`` is the index of the first row in the shard with identical inputs.
    ``state[0]`` is the weight matrix for those lines. During training, it is followed by the Adam moments.
    """

    fit: int
    shard: int
    rows: pa.RecordBatch
    state: np.ndarray


class ShardResult(NamedTuple):
    """A shard's contribution to the fit's scores and its state update. Either may be ``None``."""

    scores: np.ndarray | None
    change: np.ndarray | None


@dataclass(frozen=True)
class WaveSchedule:
    """Splits an epoch into ``n_waves`` waves of ``size`` shards each. Updates are averaged after every wave."""

    n_waves: int
    size: int

    def of(self, shard: int) -> int:
        return shard // self.size


class ShardedDataset:
    """The sharded examples of a training run, with a routing table that maps weight lines to shards."""

    def __init__(
        self, examples: DataFrame, schedule: WaveSchedule, layout: WeightLayout
    ):
        """Shard ``examples``, which have sparse ``inputs``. ``row_hash`` is both the shard key and the sort key."""
        ship_library(examples.sparkSession)
        self._spark = examples.sparkSession
        self._waves = schedule
        self._layout = layout
        sharded_df = examples.withColumn(
            "shard", F.expr(f"int(pmod(row_hash, {schedule.n_waves * schedule.size}))")
        )
        by_shard = sharded_df.withColumn("input_hash", F.xxhash64("inputs")).groupBy(
            "shard"
        )
        packed_df = by_shard.applyInArrow(
            lambda group: _pack_shard(group), "shard int, rows binary, lines array<int>"
        )
        packed_df = packed_df.withColumn(
            "wave", F.expr(f"int(shard div {schedule.size})")
        )
        self._tables = [ScratchTable(packed_df, "shards", partition_by=["wave"])]
        self._packed = self._tables[0].rows
        self._routes = self._find_routes()

    def drop(self) -> None:
        for table in self._tables:
            table.drop()

    def visit(
        self,
        lines: DataFrame,
        fits: list[int],
        wave: int | None,
        shard_fn: Callable[[ShardInput], ShardResult],
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard in ``wave`` (all if ``None``) for the given ``fits``; return partial sums."""
        n_parts, n_tasks = self._division(len(fits))
        layout = self._layout
        packed_df = self._packed
        routes_df = self._routes
        if wave is not None:
            packed_df = packed_df.filter(F.col("wave") == wave)
            routes_df = routes_df.filter(
                f"shard = {_RESIDENT} OR shard div {self._waves.size} = {wave}"
            )
        routed_df = (
            lines.filter(F.col("fit").isin(fits))
            .select("fit", "line", "state")
            .join(routes_df, "line")
        )
        shards_df = packed_df.select(
            "shard", "rows", "lines", F.explode(F.lit(fits)).alias("fit")
        )
        part_expr = f"explode(if(shard = {_RESIDENT}, sequence(0, {n_parts - 1}), array(shard % {n_parts}))) AS part"
        partition_id = (
            (F.array_position(F.lit(fits), F.col("fit")) * n_parts + F.col("part"))
            % n_tasks
        ).cast("int")
        partitioned_df = (
            routed_df.unionByName(shards_df, allowMissingColumns=True)
            .selectExpr("*", part_expr)
            .repartitionById(n_tasks, partition_id)
        )

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            prepare_worker()
            for fit, fit_batches in iter_sorted_groups(batches, "fit"):
                yield from _process_shards(fit, fit_batches, layout, shard_fn)

        return partitioned_df.sortWithinPartitions("fit", "shard", "line").mapInArrow(
            process_partition, LINES_SCHEMA
        )

    def average(
        self, lines: DataFrame, fits: list[int], results_df: DataFrame
    ) -> DataFrame:
        """Apply each line's mean update over the shards that updated it, and pass score rows through.

        Averaging over all shards would leave a rare input column almost untrained.
        """
        initial_df = lines.filter(F.col("fit").isin(fits) & F.isnotnull("line"))
        partitioned_df = results_df.unionByName(initial_df).repartition(
            self._division(len(fits))[1], "line", "fit"
        )
        return partitioned_df.sortWithinPartitions(
            "line", "fit", F.isnull("n_shards")
        ).mapInArrow(_apply_updates, LINES_SCHEMA)

    def _division(self, n_fits: int) -> tuple[int, int]:
        """Return the number of parts per fit and the total number of tasks. A task handles one part of its fits."""
        n_cores = self._spark.sparkContext.defaultParallelism
        wave_size = self._waves.size
        n_parts = min(
            wave_size,
            max(2, n_cores // n_fits, math.ceil(wave_size / MAX_SHARDS_PER_TASK)),
        )
        shards_per_part = n_fits * math.ceil(wave_size / n_parts)
        return n_parts, n_parts * min(
            n_fits,
            max(n_cores // n_parts, math.ceil(shards_per_part / MAX_SHARDS_PER_TASK)),
        )

    def _find_routes(self) -> DataFrame:
        """Build the ``(line, shard)`` routing table: one row per resident line, and one per shard for other lines.

        The result carries an explicit join hint. Spark estimates the size of newly initialised lines from the range
        that generates them, so without the hint it would collect and broadcast the weights and moments of every fit.
        """
        layout = self._layout
        max_resident = MAX_RESIDENT_BYTES // (_RESIDENT_COPIES * layout.line_bytes)
        stop = layout.width if layout.width <= max_resident else 0
        always_resident_df = self._spark.range(
            -layout.n_later_lines, stop, numPartitions=1
        ).selectExpr("int(id) AS line")
        if stop == layout.width:
            return F.broadcast(always_resident_df.withColumn("shard", F.lit(_RESIDENT)))
        usage_df = self._packed.select(F.explode("lines").alias("line"), "shard")
        most_used_df = (
            usage_df.groupBy("line")
            .count()
            .orderBy(F.desc("count"), "line")
            .limit(max_resident)
            .select("line")
        )
        resident_df = always_resident_df.union(most_used_df).withColumn(
            "shard", F.lit(_RESIDENT)
        )
        self._tables.append(
            ScratchTable(
                resident_df.union(usage_df.join(most_used_df, "line", "left_anti")),
                "routes",
            )
        )
        routes_df = self._tables[-1].rows
        return routes_df.hint(
            "broadcast" if routes_df.count() <= skew.MAX_BROADCAST_ROWS else "merge"
        )


def collect_fit_scores(results_df: DataFrame) -> dict[int, np.ndarray]:
    """Sum each fit's scores over all shards. Only one small row per fit and task is collected to the driver."""
    totals: dict[int, np.ndarray] = {}
    for fit, scores in (
        results_df.filter("line IS NULL").select("fit", "scores").collect()
    ):
        totals[fit] = totals.get(fit, 0) + np.array(scores, object)
    return {fit: totals[fit].astype(float) * _SCORE_UNIT for fit in sorted(totals)}


def state_to_record_batch(
    fit: int, lines: np.ndarray, state: np.ndarray, n_shards: np.ndarray | None = None
) -> pa.RecordBatch:
    """Convert a state array, shaped as in :class:`ShardInput`, to rows of ``LINES_SCHEMA``."""
    nulls = pa.nulls(len(lines))
    states = serialise_states(state.swapaxes(0, 1))
    columns = (
        np.full(len(lines), fit),
        lines,
        states,
        nulls if n_shards is None else n_shards,
        nulls,
    )
    return pa.record_batch(list(columns), schema=_LINES_ARROW_SCHEMA)


def _pack_shard(group: pa.Table) -> pa.Table:
    [rows] = group.sort_by("row_hash").combine_chunks().to_batches()
    indices = rows["inputs"].field("indices")
    values = rows["inputs"].field("values").cast(pa.list_(pa.float32()))
    lines, local_indices = np.unique(indices.flatten().to_numpy(), return_inverse=True)
    reindexed = pa.ListArray.from_arrays(
        indices.offsets, local_indices.astype(np.int32)
    )
    inputs = pa.StructArray.from_arrays([reindexed, values], ["indices", "values"])
    _, first_indices, inverse = np.unique(
        rows["input_hash"].to_numpy(), return_index=True, return_inverse=True
    )
    selected = rows.select(["class_code", "fold"]).append_column(
        "original", pa.array(first_indices[inverse], pa.int32())
    )
    payload = net_tables.serialise_rows(selected.append_column("inputs", inputs))
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "rows": [payload],
            "lines": pa.array([lines], pa.list_(pa.int32())),
        }
    )


class _ResidentLines:
    """The lines that a task receives once, with their updates accumulated over the task's shards."""

    def __init__(self, batches: Iterable[pa.RecordBatch], layout: WeightLayout):
        batches = list(batches)
        self.numbers = np.concatenate([batch["line"] for batch in batches])
        self.start = np.concatenate(
            [_decode_state(batch, layout) for batch in batches], axis=1
        )
        self.sums = np.zeros(self.start.shape)
        self.n_shards = np.zeros(len(self.numbers), np.int32)

    def add(self, lines: np.ndarray, update: np.ndarray) -> None:
        indices = self.numbers.searchsorted(lines)
        self.sums[:, indices] += update
        self.n_shards[indices] += 1

    def summed_changes(self, fit: int) -> Iterator[pa.RecordBatch]:
        """Yield the accumulated updates. Sums that exceed float32 precision are split into high and low parts."""
        for indices in _iter_index_batches(self.n_shards > 0, self.start):
            high, low = net_tables.split_to_float32_pair(self.sums[:, indices])
            yield state_to_record_batch(
                fit, self.numbers[indices], high, self.n_shards[indices]
            )
            if low.any():
                yield state_to_record_batch(
                    fit, self.numbers[indices], low, np.zeros_like(indices)
                )


def _process_shards(
    fit: int,
    batches: Iterable[pa.RecordBatch],
    layout: WeightLayout,
    shard_fn: Callable[[ShardInput], ShardResult],
) -> Iterator[pa.RecordBatch]:
    """Process a task's shards for one fit. Expects the resident lines first, then each shard and its other lines."""
    groups = iter_sorted_groups(batches, "shard")
    scores = []
    resident = _ResidentLines(next(groups)[1], layout)
    for shard, shard_batches in groups:
        first_batch = next(shard_batches)
        lines = np.append(
            resident.numbers[: layout.n_later_lines], first_batch["lines"][0].values
        )
        state = resident.start.take(
            resident.numbers.searchsorted(lines), axis=1, mode="clip"
        )
        for batch in filter(len, chain([first_batch[1:]], shard_batches)):
            state[:, lines.searchsorted(batch["line"])] = _decode_state(batch, layout)

        result = shard_fn(
            ShardInput(
                fit, shard, net_tables.deserialise_rows(first_batch["rows"][0]), state
            )
        )
        if result.scores is not None:
            scores.append(np.rint(result.scores.ravel() / _SCORE_UNIT).astype(np.int64))
        if result.change is not None:
            update = net_tables.quantise_in_place(result.change)
            is_updated = update.any(axis=(0, 2))
            is_resident = np.isin(lines, resident.numbers)
            for indices in _iter_index_batches(is_updated & is_resident, update):
                resident.add(lines[indices], update[:, indices])
            for indices in _iter_index_batches(is_updated & ~is_resident, update):
                yield state_to_record_batch(
                    fit, lines[indices], update[:, indices], np.ones_like(indices)
                )

    yield from resident.summed_changes(fit)
    if scores:
        yield pa.RecordBatch.from_pylist(
            [{"fit": fit, "scores": sum(scores)}], _LINES_ARROW_SCHEMA
        )


def _iter_index_batches(mask: np.ndarray, state: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the indices of the lines selected by ``mask``, in batches of bounded byte size."""
    indices = np.flatnonzero(mask)
    batch_size = max(1, MAX_BATCH_BYTES // state[:, 0].nbytes)
    return (
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    )


def _decode_state(lines: pa.RecordBatch, layout: WeightLayout) -> np.ndarray:
    return (
        deserialise_states(lines["state"])
        .reshape(len(lines), -1, layout.n_units)
        .swapaxes(0, 1)
    )


def _apply_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the mean update to each line.

    Score rows must sort first, and each line must follow its updates. Partial sums carry over batch boundaries.
    """
    prepare_worker()
    carry_sum, carry_count = 0.0, 0
    for batch in batches:
        n_scores = batch["line"].null_count
        if n_scores:
            yield batch[:n_scores]
        batch = batch[n_scores:]
        if not len(batch):
            continue
        states = deserialise_states(batch["state"])
        is_line = batch["n_shards"].is_null().to_numpy(zero_copy_only=False)
        line_indices = np.flatnonzero(is_line)
        update_indices = np.flatnonzero(~is_line)
        targets = line_indices.searchsorted(update_indices)
        sums = np.zeros((len(line_indices) + 1, states.shape[1]))
        counts = np.bincount(targets, batch["n_shards"].drop_null(), len(sums))
        sums[0] += carry_sum
        counts[0] += carry_count
        for group in net_tables.split_into_unique_groups(targets):
            sums[targets[group]] += states[update_indices[group]]
        carry_sum = sums[-1].copy()
        carry_count = counts[-1]
        if len(line_indices):
            sums /= np.maximum(counts, 1)[:, None]
            sums[:-1] += states[line_indices]
            yield batch.drop_columns("state").take(line_indices).add_column(
                2, "state", serialise_states(sums[:-1])
            )
