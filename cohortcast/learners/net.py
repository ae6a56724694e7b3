"""A bagged neural network trained by iterative parameter mixing (McDonald, Hall and Mann, 2010).

MLlib's multilayer perceptron lacks dropout, batch normalisation, ReLU and Adam. Here the rows are hash-partitioned into
shards, and the weights are stored in a table (``net_tables``). Each epoch processes the shards in several waves. Every
shard in a wave trains on shuffled mini-batches of its rows, starting from the shared weights and Adam moments, and the
deltas are averaged to produce the next wave's table (``net_shards``). Multiple folds and bags train in the same job,
and every epoch can be checkpointed so that a later run can resume from it (``net_turns``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import storage
from cohortcast.functions.vectors import as_vector
from cohortcast.learners import array_model, net_layers
from cohortcast.learners.arrays import columns_to_numpy
from cohortcast.learners.base import (
    KEEP_ALL,
    Examples,
    Learner,
    Model,
    claim_checkpoint_dir,
)
from cohortcast.learners.net_scoring import TableScorer, score_with_broadcast
from cohortcast.learners.net_shards import (
    LINES_SCHEMA,
    SMALL_BATCH_CONF,
    ShardResult,
    ShardedDataset,
    ShardInput,
    WaveSchedule,
    state_to_record_batch,
    collect_fit_scores,
)
from cohortcast.learners.net_tables import WeightLayout, deserialise_states
from cohortcast.learners.net_turns import FitGroup
from cohortcast.learners.stopping import Progress, compute_metric_sums
from cohortcast.operators.grouping import union_all
from cohortcast.operators.skew import scale_shuffle_partitions
from cohortcast.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    ship_library,
    temporary_settings,
)
from cohortcast.storage import ManagedTable, ScratchTable

# Broadcasting copies the weights several times, so whole fits are collected and broadcast in chunks of about this size.
MAX_COLLECTED_BYTES = 16 << 20

_SCORING_BATCH_SIZE = 800
_LINES_PER_INIT_CHUNK = 1_024


class NetFit(NamedTuple):
    """A reference to one fit's weights: the rows of ``table`` where ``fit`` equals ``number``."""

    table: DataFrame
    number: int
    layout: WeightLayout


@dataclass(frozen=True, eq=False)
class NetModel(Model):
    """An ensemble with one fit per fold and bag. Weights stay in the training tables; save the model to keep them."""

    fits: Sequence[NetFit]

    def weights(self) -> DataFrame:
        """Return the weights of each ``line`` as ``state``, with ``fit`` renumbered to its index in this model."""
        dfs = []
        for table in {id(fit.table): fit.table for fit in self.fits}.values():
            fit_ids = F.lit(
                [fit.number if fit.table is table else -1 for fit in self.fits]
            )
            fit_idx = (
                (F.array_position(fit_ids, F.col("fit")) - 1).cast("int").alias("fit")
            )
            dfs.append(
                table.select(
                    fit_idx,
                    "line",
                    F.substring("state", 1, self._layout.line_bytes).alias("state"),
                )
            )
        return union_all(dfs).filter("fit >= 0 AND line IS NOT NULL")

    def predict_blocked(
        self, rows: DataFrame, blocks: DataFrame, key: str, output: str = "probability"
    ) -> DataFrame:
        """Run :meth:`predict` on the head ``rows`` and the ``blocks`` of a ``BlockedMatrix``.

        A very wide row is split across as many tasks as its blocks need, and its probabilities reflect the full vector.
        """
        [vector_col] = self.features
        return self._table_scorer(rows).score_blocked(
            rows, vector_col, blocks, key, self._fold_of(rows), output
        )

    @property
    def _layout(self) -> WeightLayout:
        return self.fits[0].layout

    def _predict(self, rows: DataFrame, fold: Column, output: str) -> DataFrame:
        inputs = as_vector(rows, self.features)
        if len(self.fits) * self._layout.fit_bytes > array_model.MAX_BROADCAST_BYTES:
            return self._table_scorer(rows).score(
                rows, inputs["indices"], inputs["values"], fold, output
            )
        ship_library(rows.sparkSession)
        return rows.withColumn(
            output,
            score_with_broadcast(
                self._shared, self._layout, self.held_out, inputs, fold
            ),
        )

    def _table_scorer(self, rows: DataFrame) -> TableScorer:
        array_model.require_batch_dataframe(rows)
        ship_library(rows.sparkSession)
        return TableScorer(self.weights(), self._layout, self.held_out)

    @cached_property
    def _shared(self) -> list[Broadcast[np.ndarray]]:
        """The weights of all fits, broadcast once and reused for every table or batch the model scores."""
        step = max(1, MAX_COLLECTED_BYTES // self._layout.fit_bytes)
        chunks = (
            slice(start, start + step) for start in range(0, len(self.fits), step)
        )
        return [
            replace(
                self, fits=self.fits[chunk], held_out=self.held_out[chunk]
            )._broadcast()
            for chunk in chunks
        ]

    def _broadcast(self) -> Broadcast[np.ndarray]:
        weights_df, layout = self.weights(), self._layout
        weights = np.empty(
            (len(self.fits), layout.n_later_lines + layout.width, layout.n_units),
            np.float32,
        )
        for batch in filter(len, weights_df.toArrow().to_batches()):
            fit_ids, line_ids = columns_to_numpy(batch, "fit", "line")
            weights[fit_ids, line_ids + layout.n_later_lines] = deserialise_states(
                batch["state"]
            )
        return weights_df.sparkSession.sparkContext.broadcast(weights)

    def _save_fits(self, spark: SparkSession, path: str) -> None:
        storage.create_table(self.weights(), f"{path}/weights")
        storage.write_json(
            spark,
            f"{path}/layout.json",
            {"sizes": self._layout.sizes, "width": self._layout.width},
        )

    @classmethod
    def _load_fits(cls, spark: SparkSession, path: str, n_fits: int) -> list[NetFit]:
        table = spark.read.parquet(f"{path}/weights")
        metadata = storage.read_json(spark, f"{path}/layout.json")
        layout = WeightLayout(tuple(metadata["sizes"]), metadata["width"])
        if table.count() != n_fits * (layout.n_later_lines + layout.width):
            raise ValueError(f"Some weights are missing from {path}.")
        return [NetFit(table, fit_id, layout) for fit_id in range(n_fits)]


@dataclass(frozen=True)
class NeuralNet(Learner):
    """Trains ``n_bags`` independently initialised fits per fold on the same rows and averages their predictions.

    A fit stops early ``patience`` epochs after its lowest held-out loss. It keeps its final weights, or those of the
    best epoch if ``keep_best`` is set.

    ``steps_per_average`` is the approximate maximum number of Adam steps per shard, which determines the shard size.
    Each epoch averages the shards in ``averages_per_epoch`` waves of at least two shards. By default one wave is added
    each time the row count doubles, so a larger table gets more sequential updates as well as more parallel shards.

    The weights depend only on these settings and the data, not on cluster size or memory. ``fits_per_turn`` only
    controls how many fits are trained in the same job.
    """

    hidden_layers: tuple[int, int] = (1200, 1000)
    dropout: float = 0.4
    rate: float = 0.001
    batch_size: int = 128
    max_epochs: int = 20
    patience: int | None = 5
    keep_best: bool = False
    n_bags: int = 20
    seed: int = 1991
    steps_per_average: int = 500
    averages_per_epoch: int | None = None
    fits_per_turn: int = 20

    def __post_init__(self) -> None:
        counts = (
            self.max_epochs,
            self.n_bags,
            self.batch_size,
            self.steps_per_average,
            self.fits_per_turn,
        )
        if any(
            count is not None and count < 1
            for count in (*counts, self.averages_per_epoch, self.patience)
        ):
            raise ValueError(
                "Epochs, bags, rows, steps, averages, fits and the patience must each be at least 1."
            )

    def fit(
        self, examples: Examples, held_out: Sequence[int] = (KEEP_ALL,)
    ) -> NetModel:
        return self._fit(examples, held_out, None, self.max_epochs)

    def fit_resumably(
        self,
        examples: Examples,
        held_out: Sequence[int],
        checkpoint_dir: str,
        stop_after: int | None = None,
    ) -> NetModel:
        """Fit, checkpointing weights, Adam moments and learning curves every epoch. ``stop_after`` is in epochs."""
        return self._fit(
            examples,
            held_out,
            checkpoint_dir,
            min(self.max_epochs, stop_after or self.max_epochs),
        )

    def has_ended(self, model: Model) -> bool:
        return all(
            fit.has_ended(self.patience, self.max_epochs) for fit in model.summaries()
        )

    def waves(self, n_rows: int) -> WaveSchedule:
        """Return the schedule of waves and shards for an epoch over ``n_rows`` rows."""
        n_shards = max(
            2, math.ceil(n_rows / (self.steps_per_average * self.batch_size))
        )
        n_waves = self.averages_per_epoch or n_shards.bit_length() - 1
        return WaveSchedule(n_waves, max(2, math.ceil(n_shards / n_waves)))

    def _fit(
        self,
        examples: Examples,
        held_out: Sequence[int],
        checkpoint_dir: str | None,
        last_epoch: int,
    ) -> NetModel:
        labelled_df = examples.labelled()
        spark = examples.rows.sparkSession
        inputs = as_vector(labelled_df, examples.features).alias("inputs")
        row_hash = F.xxhash64(*examples.key).alias("row_hash")
        staged = ScratchTable(
            labelled_df.select(inputs, "class_code", "fold", row_hash), "examples"
        )
        checksum_expr = F.bit_xor(
            F.xxhash64("row_hash", "class_code", "fold", "inputs.indices")
        )
        n_rows, width, checksum = staged.rows.agg(
            F.count("*"), F.max("inputs.size"), checksum_expr
        ).first()
        if not n_rows:
            raise ValueError("There are no labelled rows to train on.")
        layout = WeightLayout((*self.hidden_layers, len(examples.classes)), width)
        schedule = self.waves(n_rows)
        if checkpoint_dir:
            claim_checkpoint_dir(
                spark, checkpoint_dir, self, list(held_out), layout, n_rows, checksum
            )
        with scale_shuffle_partitions(staged.rows):
            shards = ShardedDataset(staged.rows, schedule, layout)
        staged.drop()

        fit_specs = [(fold, bag) for fold in held_out for bag in range(self.n_bags)]
        trackers = [
            Progress(examples.name, fold, self.patience, bag) for fold, bag in fit_specs
        ]
        trainer = _NetTrainer(self, layout, schedule, fit_specs)
        fits = []
        with temporary_settings(spark, SHUFFLE_CLEANUP_SETTINGS | SMALL_BATCH_CONF):
            for start in range(0, len(fit_specs), self.fits_per_turn):
                group_trackers = dict(
                    enumerate(trackers[start : start + self.fits_per_turn], start)
                )
                fit_group = FitGroup(
                    spark,
                    group_trackers,
                    checkpoint_dir and f"{checkpoint_dir}/fits-from-{start}",
                )
                trainer.run(spark, shards, fit_group, last_epoch)
                fits += [
                    NetFit(table, fit_id, layout)
                    for fit_id, table in fit_group.kept_tables().items()
                ]
        shards.drop()
        curve = [point for tracker in trackers for point in tracker.curve]
        return NetModel(
            examples.features,
            examples.classes,
            tuple(fold for fold, _ in fit_specs),
            fits,
            curve=curve,
        )


@dataclass(frozen=True)
class _NetTrainer:
    """Runs the training loop for the (fold, bag) pairs in ``plans``. Holds no weights, so it can be sent to tasks."""

    settings: NeuralNet
    layout: WeightLayout
    waves: WaveSchedule
    plans: Sequence[tuple[int, int]]

    def run(
        self,
        spark: SparkSession,
        shards: ShardedDataset,
        turn: FitGroup,
        last_epoch: int,
    ) -> None:
        """Train a group of fits up to ``last_epoch``.

        The first job of an epoch also evaluates its starting weights, so only the final evaluation needs an extra job.
        """
        record_scores = partial(
            turn.record,
            keep_best=self.settings.keep_best,
            max_epochs=self.settings.max_epochs,
        )

        def train_wave(
            state_df: DataFrame, wave: int, with_scores: bool = False
        ) -> ManagedTable:
            shard_fn = partial(
                self._visit, epoch=turn.n_epochs, wave=wave, with_scores=with_scores
            )
            results_df = shards.visit(
                state_df, turn.running, None if with_scores else wave, shard_fn
            )
            return turn.write(shards.average(state_df, turn.running, results_df))

        while turn.running and turn.n_epochs < last_epoch:
            if turn.n_epochs:
                table = train_wave(turn.lines(), 0, with_scores=True)
                record_scores(collect_fit_scores(table.rows))
            else:
                table = train_wave(self._initial_lines(spark, turn.running), 0)
            for wave in range(1, self.waves.n_waves) if turn.running else ():
                previous_table = table
                table = train_wave(table.rows, wave)
                previous_table.drop()
            turn.advance(table)
        if turn.running:
            weights_df = turn.lines().withColumn(
                "state", F.substring("state", 1, self.layout.line_bytes)
            )
            results_df = shards.visit(
                weights_df,
                turn.running,
                None,
                lambda task: ShardResult(self._score(task), None),
            )
            record_scores(collect_fit_scores(results_df))
        turn.close(self.layout.line_bytes)

    def _random(self, fit: int, *stream_key: int) -> np.random.Generator:
        fold, bag = self.plans[fit]
        return np.random.default_rng(
            [self.settings.seed, fold - KEEP_ALL, bag, *stream_key]
        )

    def _initial_lines(self, spark: SparkSession, fits: list[int]) -> DataFrame:
        """Return the initial state: He-normal weights and zero Adam moments.

        Chunk 0 of each fit initialises the dense layers; the remaining chunks initialise the first kernel.
        """
        layout = self.layout
        n_chunks = 1 + math.ceil(layout.width / _LINES_PER_INIT_CHUNK)

        def initialise_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fit_idx, chunk in (
                divmod(task, n_chunks)
                for batch in batches
                for task in batch["id"].to_pylist()
            ):
                start = (
                    (chunk - 1) * _LINES_PER_INIT_CHUNK
                    if chunk
                    else -layout.n_later_lines
                )
                line_ids = np.arange(
                    start, min(chunk * _LINES_PER_INIT_CHUNK, layout.width)
                )
                state = np.zeros((3, len(line_ids), layout.n_units), np.float32)
                rng = self._random(fits[fit_idx], 0, chunk)
                if chunk:
                    state[0] = net_layers.he_normal(layout.width, state[0].shape, rng)
                else:
                    net_layers.initialise_dense_layers(layout.view(state[0]), rng)
                yield state_to_record_batch(fits[fit_idx], line_ids, state)

        n_tasks = min(len(fits) * n_chunks, max(2, len(fits) * layout.fit_bytes >> 23))
        return spark.range(len(fits) * n_chunks, numPartitions=n_tasks).mapInArrow(
            initialise_chunks, LINES_SCHEMA
        )

    def _visit(
        self, task: ShardInput, epoch: int, wave: int, with_scores: bool
    ) -> ShardResult:
        scores = self._score(task) if with_scores else None
        return ShardResult(
            scores,
            self._train(task, epoch) if self.waves.of(task.shard) == wave else None,
        )

    def _score(self, task: ShardInput) -> np.ndarray:
        """Return the shard's metric sums, deduplicating inputs so that identical rows share one forward pass."""
        label, fold, original_idx = columns_to_numpy(
            task.rows, "class_code", "fold", "original"
        )
        unique_idx, inverse = np.unique(original_idx, return_inverse=True)
        inputs = task.rows["inputs"].take(unique_idx)
        probability = net_layers.probabilities(
            self.layout.view(task.state[0]), inputs, _SCORING_BATCH_SIZE
        )[inverse]
        return compute_metric_sums(
            probability, label, np.ones(len(label)), fold == self.plans[task.fit][0]
        )

    def _train(self, task: ShardInput, epoch: int) -> np.ndarray | None:
        """Return the weight and moment deltas from one pass over the shard's training rows, or None if it has none."""
        settings, (label, fold) = self.settings, columns_to_numpy(
            task.rows, "class_code", "fold"
        )
        train_idx = np.flatnonzero(fold != self.plans[task.fit][0])
        if not len(train_idx):
            return None
        rng = self._random(task.fit, 1 + epoch, task.shard)
        state = task.state.copy()
        order = rng.permutation(train_idx)
        n_completed_waves = epoch * self.waves.n_waves + self.waves.of(task.shard)
        n_completed_steps = n_completed_waves * math.ceil(
            len(train_idx) / settings.batch_size
        )
        np.square(state[2], out=state[2])
        optimiser = net_layers.Adam(
            state, self.layout.view, settings.rate, n_completed_steps
        )
        inputs = task.rows["inputs"].take(order)
        net_layers.train(
            optimiser, inputs, label[order], settings.batch_size, settings.dropout, rng
        )
        np.sqrt(state[2], out=state[2])
        state -= task.state
        return state
