"""Multiclass gradient-boosted trees. MLlib's implementation only supports binary classification.

Each boosting round adds one tree per class, fitted to the gradients of the softmax loss with the regularised gain of
Chen and Guestrin (2016). Trees grow level-wise, with one Spark job per level covering all classes and folds:
partitions build gradient histograms, a shuffle merges them per node, and only the best splits are collected.
A single-feature tree needs just one job, because every node's histogram can be derived from the root's.

With at most two features, the data aggregates to a count table whose size is bounded by the number of bins, not the
number of examples. A round on that table costs far less than launching a job, so each fold runs many rounds in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.learners.array_model import ArrayModel, Arrays
from cohortcast.learners.arrays import (
    columns_to_numpy,
    softmax,
    to_list_array,
    to_matrix,
)
from cohortcast.learners.base import (
    KEEP_ALL,
    Examples,
    Learner,
    claim_checkpoint_dir,
    load_model,
)
from cohortcast.learners.binning import (
    build_binned_examples,
    validate_max_bins,
    to_bin_thresholds,
    to_value_thresholds,
)
from cohortcast.learners.passes import Key, Summaries, TrainingTable, choose_task_count
from cohortcast.learners.sampling import draw_subsample_counts
from cohortcast.learners.stopping import Progress, compute_metric_sums
from cohortcast.learners.trees import Trees, repartition_evenly, tree_inputs
from cohortcast.storage import ScratchTable, current_versions

# Every pass re-evaluates the trees added since the margins were cached. The cache is refreshed once a task's cumulative
# recomputation cost exceeds the cost of caching. Both are measured in steps (one row descending one tree level).
STORING_STEPS_PER_TASK = 10_000_000
STORING_STEPS_PER_MARGIN = 4
# Each cache refresh extends the lineage. Writing the margins out at this interval bounds the cost of losing an executor.
ROUNDS_PER_WRITE = 32
# Checkpoint interval for resumable fits. Each checkpoint rewrites all trees, so it also requires a minimum relative growth.
ROUNDS_PER_SAVE = 100
GROWTH_PER_SAVE = 0.25
# Per-task limits when training on a count table: its size (rows times classes) and the number of rounds.
MAX_COUNT_MARGINS = 8_000_000
ROUNDS_PER_TASK = 100

_MIN_GAIN = 1e-6
_SCORES = "scores"


@dataclass(frozen=True, eq=False)
class BoostedModel(ArrayModel):
    """Boosted tree model. Each fit stores all trained rounds and predicts with the first ``n_rounds``."""

    @staticmethod
    def pack(start: np.ndarray, rounds: Sequence[Trees], n_rounds: int) -> Arrays:
        arrays = {
            name: np.stack([getattr(trees, name) for trees in rounds])
            for name in ("feature", "threshold", "leaf")
        }
        return arrays | {"start": start, "n_rounds": np.array(n_rounds)}

    @property
    def rounds_used(self) -> list[int]:
        return [int(fit["n_rounds"]) for fit in self.fits]

    @property
    def rounds_run(self) -> list[int]:
        return [len(fit["leaf"]) for fit in self.fits]

    def first_rounds(self, n_rounds: int) -> BoostedModel:
        """Return a copy that predicts with only the first ``n_rounds`` rounds, without refitting."""
        return replace(
            self,
            fits=[
                fit | {"n_rounds": np.array(min(n_rounds, len(fit["leaf"])))}
                for fit in self.fits
            ],
        )

    def _inputs(self, rows: DataFrame) -> Column:
        return tree_inputs(self.features)

    def _score(self, fit: Arrays, inputs: pa.Array) -> np.ndarray:
        values = to_matrix(inputs)
        margins = np.repeat(
            fit["start"][:, None].astype(np.float64), len(inputs), axis=1
        )
        if id(fit) not in self._steps:
            self._steps[id(fit)] = _build_step_functions(fit, len(values))
        if step_functions := self._steps[id(fit)]:
            for (edges, leaf_sums), feature_values in zip(step_functions, values):
                margins += leaf_sums[:, edges.searchsorted(feature_values)]
        else:
            for trees in _iter_used_rounds(fit):
                margins += trees.leaf_values(values)
        return softmax(margins, axis=0).T

    @cached_property
    def _steps(self) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
        return {}


def _iter_used_rounds(fit: Arrays) -> Iterator[Trees]:
    return map(
        Trees, fit["feature"], fit["threshold"], fit["leaf"][: int(fit["n_rounds"])]
    )


def _build_step_functions(
    fit: Arrays, n_features: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Collapse single-feature trees into one step function per feature, as (upper edges, leaf sums per class).

    This makes scoring cost independent of the number of rounds. Returns an empty list if any tree uses multiple features.
    """
    feature = fit["feature"]
    threshold = fit["threshold"]
    if ((feature != feature[..., :1]) & (threshold < np.inf)).any():
        return []
    step_functions = []
    for feature_index in range(n_features):
        edges = np.union1d(threshold[feature == feature_index], np.inf)
        edge_inputs = np.tile(edges, (n_features, 1))
        leaf_sums = np.zeros((len(fit["start"]), len(edges)))
        for trees in _iter_used_rounds(fit):
            uses_feature = trees.feature[:, 0] == feature_index
            if uses_feature.any():
                leaf_sums[uses_feature] += trees[uses_feature].leaf_values(edge_inputs)
        step_functions.append((edges, leaf_sums))
    return step_functions


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Softmax gradient boosting on quantile-binned features, initialised from the class priors.

    Each fit stops early ``patience`` rounds after its lowest held-out loss and predicts with the rounds up to the best
    one. The same fold is used for early stopping and prediction, so the out-of-fold loss is slightly optimistic. With
    ``patience=None``, exactly ``max_rounds`` rounds are trained and used.
    """

    depth: int = 6
    rate: float = 0.01
    max_rounds: int = 100_000
    patience: int | None = 60
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0
    min_split_gain: float = 0.0
    min_child_weight: float = 1.0
    row_share: float = 0.8
    feature_share: float = 0.5
    max_bins: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_rounds < 1 or (self.patience is not None and self.patience < 1):
            raise ValueError("max_rounds and patience must be at least 1.")
        if not 0 < self.row_share <= 1:
            raise ValueError("row_share must be above 0 and at most 1.")
        validate_max_bins(self.max_bins)

    def fit(
        self, examples: Examples, held_out: Sequence[int] = (KEEP_ALL,)
    ) -> BoostedModel:
        *_, model = self.fit_in_stages(examples, held_out, self.max_rounds)
        return model

    def fit_resumably(
        self,
        examples: Examples,
        held_out: Sequence[int],
        checkpoint_dir: str,
        stop_after: int | None = None,
    ) -> BoostedModel:
        """Fit with checkpoints at least ``ROUNDS_PER_SAVE`` rounds apart and at the end. ``stop_after`` is in rounds.

        Each checkpoint is a new version, so an interruption leaves the previous one intact. A call only deletes older
        checkpoints that it wrote itself.
        """
        spark = examples.rows.sparkSession
        claim_checkpoint_dir(
            spark,
            checkpoint_dir,
            self,
            list(held_out),
            list(examples.features),
            list(examples.classes),
        )
        model_path = f"{checkpoint_dir}/rounds"
        latest_checkpoint = None
        model = (
            load_model(spark, model_path)
            if current_versions(spark, model_path)
            else None
        )
        if model and self.has_ended(model):
            return model
        capped_learner = replace(
            self, max_rounds=min(self.max_rounds, stop_after or self.max_rounds)
        )
        for model in capped_learner.fit_in_stages(
            examples, held_out, ROUNDS_PER_SAVE, model, GROWTH_PER_SAVE
        ):
            previous_checkpoint = latest_checkpoint
            latest_checkpoint = model.save(spark, model_path)
            if previous_checkpoint:
                previous_checkpoint.drop()
        return model

    def has_ended(self, model: BoostedModel) -> bool:
        summaries = model.summaries()
        return bool(summaries) and all(
            summary.has_ended(self.patience, self.max_rounds) for summary in summaries
        )

    def fit_in_stages(
        self,
        examples: Examples,
        held_out: Sequence[int],
        rounds_per_stage: int,
        resume_from: BoostedModel | None = None,
        min_growth: float = 0.0,
    ) -> Iterator[BoostedModel]:
        """Yield an intermediate model every ``rounds_per_stage`` rounds, followed by the final model.

        Passing any of them as ``resume_from`` with the same examples and settings gives the same final model. A stage is
        skipped unless the round count has grown by at least the fraction ``min_growth`` since the last yielded model.
        """
        weighted_df, cuts = build_binned_examples(
            examples.labelled(), examples.features, held_out, self.max_bins
        )
        class_totals = (
            weighted_df.groupBy("fold", "class_code")
            .agg(F.sum("weight"), F.count("*"))
            .collect()
        )
        n_rows = sum(row[3] for row in class_totals)
        fits = [
            _FitState(
                Progress(examples.name, fold, self.patience),
                _log_class_priors(class_totals, fold, len(examples.classes)),
            )
            for fold in held_out
        ]
        for fit, saved_fit in (
            zip(fits, resume_from.fits, strict=True) if resume_from else ()
        ):
            rounds = map(
                Trees, saved_fit["feature"], saved_fit["threshold"], saved_fit["leaf"]
            )
            fit.rounds = [to_bin_thresholds(trees, cuts) for trees in rounds]
            fit.progress.restore(
                [
                    point
                    for point in resume_from.curve
                    if point.fold == fit.progress.fold
                ],
                len(fit.rounds),
            )

        def build_model() -> BoostedModel:
            packed_fits = []
            for fit in fits:
                n_rounds = (
                    fit.progress.best_step + 1 if self.patience else len(fit.rounds)
                )
                rounds = [to_value_thresholds(trees, cuts) for trees in fit.rounds]
                packed_fits.append(BoostedModel.pack(fit.start, rounds, n_rounds))
            curve = [point for fit in fits for point in fit.progress.curve]
            return BoostedModel(
                examples.features,
                examples.classes,
                tuple(held_out),
                packed_fits,
                curve=curve,
            )

        is_count_table = (
            len(cuts) <= 2 and 0 < n_rows * len(examples.classes) <= MAX_COUNT_MARGINS
        )
        if is_count_table and self._n_columns(len(cuts)) == 1:
            replicated_df = weighted_df.withColumn(
                "slot", F.explode(F.lit(list(range(len(fits)))))
            )
            table = TrainingTable(
                replicated_df.repartitionById(len(fits), "slot"), len(fits)
            )
            training_loop = _boost_on_counts(
                self, table, fits, cuts.shape[1], rounds_per_stage
            )
        else:
            n_tasks = choose_task_count(weighted_df.sparkSession, n_rows)
            table = TrainingTable(repartition_evenly(weighted_df, n_tasks), n_tasks)
            training_loop = _BoostingTrainer(
                self, table, fits, cuts, n_rows / n_tasks
            ).run()
        with table:
            next_stage_min_rounds = 0.0
            for n_completed in training_loop:
                if (
                    n_completed % rounds_per_stage == 0
                    and next_stage_min_rounds <= n_completed < self.max_rounds
                ):
                    next_stage_min_rounds = n_completed * (1 + min_growth)
                    yield build_model()
        yield build_model()

    def _n_columns(self, n_features: int) -> int:
        return max(1, int(self.feature_share * n_features))

    def _draw(
        self, fold: int, number: int, n_classes: int, n_features: int
    ) -> tuple[Trees, np.ndarray, np.ndarray]:
        """Return the unsplit trees for round ``number``, with each tree's sampled features and row-sampling seed."""
        rng = np.random.default_rng([self.seed, fold - KEEP_ALL, number])
        columns = np.sort(
            rng.random((n_classes, n_features)).argsort()[
                :, : self._n_columns(n_features)
            ]
        )
        row_seeds = rng.integers(0, 2**64, n_classes, dtype=np.uint64)
        return (
            Trees.unsplit(n_classes, self.depth, dtype=np.float32),
            columns,
            row_seeds,
        )


@dataclass
class _FitState:
    progress: Progress
    start: np.ndarray
    rounds: list[Trees] = field(default_factory=list)


class _FitWorkItem(NamedTuple):
    """Per-fit state sent to tasks for one boosting round."""

    fold: int
    start: np.ndarray
    unstored: Sequence[Trees]
    growing: Trees
    columns: np.ndarray
    row_seeds: np.ndarray


class _PassState(NamedTuple):
    settings: BoostedTrees
    n_bins: int
    work: dict[int, _FitWorkItem]
    level: int | None
    with_scores: bool


class _Split(NamedTuple):
    """A node split: the index into the tree's sampled features, the left child's last bin, and both child values."""

    level: int
    node: int
    column: int
    last_bin: float
    leaves: list[float]


class _BoostingTrainer:
    """Driver-side training loop that broadcasts the current trees and applies the collected splits."""

    def __init__(
        self,
        settings: BoostedTrees,
        table: TrainingTable,
        fits: list[_FitState],
        cuts: np.ndarray,
        rows_per_task: float,
    ):
        self.settings = settings
        self.table = table
        self.fits = fits
        self.n_features, self.n_bins = cuts.shape
        self.n_columns = settings._n_columns(self.n_features)
        self.margins_per_task = rows_per_task * len(fits) * len(fits[0].start)
        self.stored_rounds = self.written_rounds = 0
        self.written: ScratchTable | None = None

    def run(self) -> Iterator[int]:
        """Train, yielding the round count after each round. A round's first pass also evaluates the previous round."""
        settings = self.settings
        n_passes = settings.depth if self.n_columns > 1 else 1
        recomputed_steps = 0
        for round_index in range(
            max(len(fit.rounds) for fit in self.fits), settings.max_rounds
        ):
            if all(fit.progress.stalled for fit in self.fits):
                break
            recomputed_steps += (
                n_passes
                * (round_index - self.stored_rounds)
                * settings.depth
                * self.margins_per_task
            )
            if (
                recomputed_steps
                > STORING_STEPS_PER_TASK
                + STORING_STEPS_PER_MARGIN * self.margins_per_task
            ):
                self._store_margins(round_index)
                recomputed_steps = 0
            work_items = self._plan(round_index)
            for level in range(n_passes):
                self._pass(
                    work_items, level, with_scores=level == 0 and round_index > 0
                )
                work_items = {
                    slot: item
                    for slot, item in work_items.items()
                    if not self.fits[slot].progress.stalled
                }
            for slot, item in work_items.items():
                self.fits[slot].rounds.append(item.growing)
            yield round_index + 1
        self._pass(self._plan(settings.max_rounds), None, with_scores=True)
        if self.written:
            self.written.drop()

    def _plan(self, number: int) -> dict[int, _FitWorkItem]:
        """Build a work item for each active fit, sampling the features and row seeds for round ``number``."""
        work_items = {}
        for slot, fit in enumerate(self.fits):
            if not fit.progress.stalled:
                round_setup = self.settings._draw(
                    fit.progress.fold, number, len(fit.start), self.n_features
                )
                work_items[slot] = _FitWorkItem(
                    fit.progress.fold,
                    fit.start,
                    fit.rounds[self.stored_rounds :],
                    *round_setup,
                )
        return work_items

    def _pass(
        self, work_items: dict[int, _FitWorkItem], level: int | None, with_scores: bool
    ) -> None:
        if not work_items:
            return
        state = _PassState(self.settings, self.n_bins, work_items, level, with_scores)
        for (slot, tree, *_), result in self.table.reduce(
            state, _summarise_partition, np.add, _finalise_summary
        ).items():
            if tree == _SCORES:
                self.fits[slot].progress.record(result)
            else:
                _apply_splits(
                    work_items[slot].growing,
                    tree,
                    work_items[slot].columns[tree],
                    result,
                )

    def _store_margins(self, n_rounds: int) -> None:
        """Cache the table with each row's current margins. Periodically write it out and drop the previous copy."""
        work_items = self._plan(n_rounds)
        shape = len(self.fits), len(self.fits[0].start)
        schema = self.table.rows.withColumn(
            "margins", F.lit(None).cast("array<float>")
        ).schema

        def with_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                margins = np.zeros((*shape, len(batch)), np.float32)
                for slot, fit_margins in _compute_margins(
                    work_items, batch, to_matrix(batch["inputs"])
                ):
                    margins[slot] = fit_margins
                without_margins = batch.select(
                    [name for name in batch.schema.names if name != "margins"]
                )
                yield without_margins.append_column(
                    "margins", to_list_array(margins.reshape(-1, len(batch)))
                )

        margins_df, self.stored_rounds = (
            self.table.rows.mapInArrow(with_margins, schema),
            n_rounds,
        )
        if self.written and n_rounds - self.written_rounds < ROUNDS_PER_WRITE:
            self.table.replace(margins_df)
            return
        previous_table, self.written, self.written_rounds = (
            self.written,
            ScratchTable(margins_df, "margins"),
            n_rounds,
        )
        self.table.replace(self.written.rows)
        if previous_table:
            previous_table.drop()


class _MultiRoundState(NamedTuple):
    """Task state for a range of rounds on a count table. A fit's ``rounds`` are those not yet in its ``margins``."""

    settings: BoostedTrees
    n_bins: int
    numbers: range
    fits: dict[int, _FitState]
    margins: dict[int, np.ndarray]


def _boost_on_counts(
    settings: BoostedTrees,
    table: TrainingTable,
    fits: list[_FitState],
    n_bins: int,
    rounds_per_stage: int,
) -> Iterator[int]:
    """Like :meth:`_BoostingTrainer.run`, with many rounds per job. Round ``max_rounds`` only evaluates the previous one."""
    start_round = min(max(len(fit.rounds) for fit in fits), settings.max_rounds)
    margins = {}
    while start_round <= settings.max_rounds and not all(
        fit.progress.stalled for fit in fits
    ):
        end_round = min(
            start_round + ROUNDS_PER_TASK,
            (start_round // rounds_per_stage + 1) * rounds_per_stage,
        )
        if end_round >= settings.max_rounds:
            end_round = settings.max_rounds + 1
        active_fits = {
            slot: replace(fit, rounds=[]) if slot in margins else fit
            for slot, fit in enumerate(fits)
            if not fit.progress.stalled
        }
        state = _MultiRoundState(
            settings, n_bins, range(start_round, end_round), active_fits, margins
        )
        for (slot,), (metrics, rounds, updated_margins) in table.reduce(
            state, _run_rounds, None
        ).items():
            for metric_sums in metrics:
                fits[slot].progress.record(metric_sums)
            fits[slot].rounds += rounds
            margins[slot] = updated_margins
        yield end_round
        start_round = end_round


def _run_rounds(
    state: _MultiRoundState, batches: Iterator[pa.RecordBatch]
) -> Summaries:
    """Train one fit and yield its metrics, new trees and updated margins. Rows with identical bins share a margin *cell*."""
    counts = pa.concat_batches(list(batches)).sort_by(
        [("weight", "ascending"), ("row_hash", "ascending")]
    )
    label, fold, weight, row_hash = columns_to_numpy(
        counts, "class_code", "fold", "weight", "row_hash"
    )
    row_bins = to_matrix(counts["inputs"])
    slot = counts["slot"][0].as_py()
    settings = state.settings
    if slot not in state.fits:
        return
    shape = (state.n_bins,) * len(row_bins)
    unique_cells, cell_index = np.unique(
        np.ravel_multi_index(row_bins, shape), return_inverse=True
    )
    cell_bins = np.array(np.unravel_index(unique_cells, shape))
    fit = state.fits[slot]
    margins = (
        state.margins[slot].copy()
        if slot in state.margins
        else np.repeat(fit.start[:, None], len(unique_cells), 1)
    )
    for trees in fit.rounds:
        margins += _single_feature_leaf_values(trees, cell_bins, state.n_bins)

    tracker = Progress(fit.progress.name, fit.progress.fold, settings.patience)
    tracker.replay(fit.progress.curve)
    is_held_out = fold == tracker.fold
    metrics = []
    rounds = []
    train_weight = weight[~is_held_out]
    train_hash = row_hash[~is_held_out]
    # For each class, map every training row to its cell's negative or positive bucket (one-vs-rest).
    bucket_index = (
        2 * cell_index + (label == np.arange(len(margins))[:, None])
    ).compress(~is_held_out, axis=1)
    for round_index in state.numbers:
        probability = softmax(margins, axis=0)
        if round_index:
            metrics.append(
                compute_metric_sums(
                    probability.T.take(cell_index, axis=0), label, weight, is_held_out
                )
            )
            tracker.record(metrics[-1])
        if tracker.stalled or round_index == settings.max_rounds:
            break
        trees, columns, row_seeds = settings._draw(
            tracker.fold, round_index, len(margins), len(cell_bins)
        )
        sample_counts = draw_subsample_counts(
            train_weight, train_hash, row_seeds, settings.row_share
        )
        for tree, p in enumerate(probability):
            negatives, positives = (
                np.bincount(bucket_index[tree], sample_counts[tree], 2 * len(p))
                .reshape(-1, 2)
                .T
            )
            grad_hess = negatives * p + positives * (p - 1), (negatives + positives) * (
                2 * p * (1 - p)
            )
            histogram = np.array(
                [
                    [np.bincount(cell_bins[columns[tree, 0]], term, state.n_bins)]
                    for term in grad_hess
                ]
            )
            if histogram[1].any():
                _apply_splits(
                    trees, tree, columns[tree], _find_splits(settings, histogram, 0, 0)
                )
        margins += _single_feature_leaf_values(trees, cell_bins, state.n_bins)
        rounds.append(trees)
    yield (slot,), (metrics, rounds, margins)


def _single_feature_leaf_values(
    trees: Trees, bins: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute :meth:`Trees.leaf_values` for single-feature trees, traversing them once per bin instead of once per row."""
    values_by_bin = trees.leaf_values(np.tile(np.arange(n_bins), (len(bins), 1)))
    return np.take_along_axis(values_by_bin, bins[trees.feature[:, 0]], axis=1)


def _apply_splits(
    trees: Trees, tree: int, columns: np.ndarray, splits: Iterable[_Split]
) -> None:
    for split in splits:
        node_index = tree, 2**split.level - 1 + split.node
        trees.feature[node_index], trees.threshold[node_index] = (
            columns[split.column],
            split.last_bin,
        )
        if 2 ** (split.level + 1) == trees.leaf.shape[1]:
            trees.leaf[tree, 2 * split.node : 2 * split.node + 2] = split.leaves


def _log_class_priors(
    class_totals: Sequence, held_out: int, n_classes: int
) -> np.ndarray:
    counts = np.ones(n_classes)
    for fold, label, weight, _ in class_totals:
        if fold != held_out:
            counts[label] += weight
    return np.log(counts / counts.sum()).astype(np.float32)


def _compute_margins(
    work_items: dict[int, _FitWorkItem], batch: pa.RecordBatch, bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each fit's margins by class and row: the cached margins plus the output of the trees added since."""
    cached_margins = (
        to_matrix(batch["margins"]) if "margins" in batch.schema.names else None
    )
    for slot, item in work_items.items():
        if cached_margins is None:
            margins = np.repeat(item.start[:, None], len(batch), axis=1)
        else:
            margins = cached_margins.reshape(-1, len(item.start), len(batch))[
                slot
            ].copy()
        for trees in item.unstored:
            margins += trees.leaf_values(bins)
        yield slot, margins


def _summarise_partition(
    state: _PassState, batches: Iterator[pa.RecordBatch]
) -> Summaries:
    for batch in batches:
        bins = to_matrix(batch["inputs"])
        label, fold, weight, row_hash = columns_to_numpy(
            batch, "class_code", "fold", "weight", "row_hash"
        )
        for slot, margins in _compute_margins(state.work, batch, bins):
            item = state.work[slot]
            probability = softmax(margins, axis=0)
            if state.with_scores:
                yield (slot, _SCORES), compute_metric_sums(
                    probability.T, label, weight, fold == item.fold
                )
            if state.level is None:
                continue
            train_indices = np.flatnonzero(fold != item.fold)
            p = probability.take(train_indices, axis=1)
            sample_counts = draw_subsample_counts(
                weight[train_indices],
                row_hash[train_indices],
                item.row_seeds,
                state.settings.row_share,
            )
            gradient = sample_counts * (
                p - (label[train_indices] == np.arange(len(p))[:, None])
            )
            hessian = sample_counts * (2 * p * (1 - p))
            for (tree, node), histogram in _build_histograms(
                state, item, bins.take(train_indices, axis=1), gradient, hessian
            ):
                yield (slot, tree, node), histogram


def _build_histograms(
    state: _PassState,
    item: _FitWorkItem,
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> Summaries:
    """Yield gradient and hessian sums by sampled feature and bin, for each tree and non-empty node.

    The two are packed into the real and imaginary parts of a complex number, so one scatter-add accumulates both.
    """
    n_nodes = 2**state.level
    node_offset = item.growing.nodes_at(state.level, bins) * state.n_bins
    for tree, columns in enumerate(item.columns):
        sums = np.zeros((len(columns), n_nodes * state.n_bins), complex)
        grad_hess = gradient[tree] + 1j * hessian[tree]
        for feature_sums, column in zip(sums, columns):
            np.add.at(
                feature_sums,
                node_offset[tree] + bins[column] if state.level else bins[column],
                grad_hess,
            )
        histograms = np.stack([sums.real, sums.imag]).reshape(
            2, len(columns), n_nodes, state.n_bins
        )
        for node in np.flatnonzero(histograms[1, 0].any(axis=1)).tolist():
            yield (tree, node), histograms[:, :, node]


def _finalise_summary(
    state: _PassState, key: Key, total: np.ndarray
) -> np.ndarray | list[_Split]:
    return (
        total
        if key[1] == _SCORES
        else list(_find_splits(state.settings, total, state.level, key[2]))
    )


def _find_splits(
    settings: BoostedTrees, histogram: np.ndarray, level: int, node: int
) -> Iterator[_Split]:
    """Yield the node's best split and, for a single-feature tree, the splits of all its descendants."""
    split = _Split(level, node, *_find_best_split(settings, histogram))
    yield split
    if histogram.shape[1] == 1 and level + 1 < settings.depth:
        goes_right = np.arange(histogram.shape[2]) > split.last_bin
        for side in np.unique(goes_right).tolist():
            yield from _find_splits(
                settings, histogram * (goes_right == side), level + 1, 2 * node + side
            )


def _find_best_split(
    settings: BoostedTrees, histogram: np.ndarray
) -> tuple[int, float, list[float]]:
    left_sums = histogram.cumsum(axis=2)
    gradient, hessian = np.stack([left_sums, left_sums[:, :, -1:] - left_sums], axis=1)
    thresholded_gradient = np.sign(gradient) * np.maximum(
        np.abs(gradient) - settings.l1_penalty, 0
    )
    newton_step = thresholded_gradient / np.maximum(
        hessian + settings.l2_penalty, 1e-12
    )
    score = (thresholded_gradient * newton_step).sum(axis=0)
    # Splitting at the last bin sends every row left, so its score equals that of the unsplit node.
    gain = np.where(
        hessian.min(axis=0) >= settings.min_child_weight, score - score[:, -1:], -np.inf
    )
    column, last_bin = np.unravel_index(gain.argmax(), gain.shape)
    if gain[column, last_bin] <= max(settings.min_split_gain, _MIN_GAIN):
        return 0, np.inf, (-settings.rate * newton_step[:, 0, -1]).tolist()
    return (
        int(column),
        float(last_bin),
        (-settings.rate * newton_step[:, column, last_bin]).tolist(),
    )
