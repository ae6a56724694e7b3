"""Mine training triplets for a retrieval model: an anchor, a same-label positive and a different-label hard negative.

A negative is useful if it scores almost as high as the positive, but one that scores higher is likely to be
mislabelled. Negatives are therefore selected from a score window below each positive's score.

The search is exact. Anchors are hash-partitioned into blocks and all rows into stripes, with one task per block-stripe
pair. Each task runs a tiled matrix multiplication (``strassen``) and keeps the top-k candidates in heaps
(``window_heaps``), which are then merged across stripes. The first pass finds the positives, and the second finds the
negatives in their score windows. Nothing is broadcast or collected, and nothing is grouped by label or vector, so
neither can become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm import strassen
from cohortcast.llm.window_heaps import MASKED_SCORE, SCORE_LIMIT, WindowHeaps
from cohortcast.session import prepare_worker, ship_library
from cohortcast.storage import materialize

# Approximate numbers of anchor and candidate vector components per task, followed by the numbers of anchors and
# candidates per multiplication tile. None of these affects the result.
BLOCK_COMPONENTS = 1 << 20
STRIPE_COMPONENTS = 1 << 23
TILE_ANCHORS, TILE_CANDIDATES = 128, 1_024

# Minimum stripe size when adding stripes only to use idle cores.
_MIN_STRIPE_ROWS = 1_000
_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(["row", "window", "candidate", "score"], pa.int64())
)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Return the hardest negatives for each anchor-positive pair, searching all rows of ``vectors``.

    ``vectors`` must have an integer ``vec_id``, an ``embedding`` and a ``label``. ``is_anchor`` is a predicate that
    selects the anchor rows. Components are multiplied by ``scale`` and floored, and a row's score is its integer inner
    product with the anchor. The positives are the top ``n_positives`` rows with the anchor's label and a different id.
    A positive's negatives are the top ``n_negatives`` rows with a different label that score within ``percent_range``
    (inclusive) of the positive's score. A positive that scores below zero has no negatives.

    The output columns are ``anchor_id``, ``positive_id``, ``rank`` (of the negative, 1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties are broken by lowest id.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Shorter vectors,
    including empty ones, are zero-padded. Duplicate rows are retained, both as anchors and as candidates. An empty
    input returns no rows, and other columns are ignored. A vector whose scores could overflow 64 bits raises an error.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= percent_range[0] < percent_range[1] <= 100
    ):
        raise ValueError(
            "Ask for at least one positive and negative, and for a rising range within 0 to 100 percent."
        )
    ship_library(vectors.sparkSession)
    rows = materialize(_quantise_vectors(vectors, is_anchor, scale), "vectors")
    grid = _TaskGrid.over(rows)
    anchors = rows.filter("is_anchor")

    positives = grid.search(
        anchors, partial(_find_positives, size=n_positives), n_positives
    )
    positives = materialize(
        positives.selectExpr("row", "rank - 1 AS window", "candidate", "score"),
        "positives",
    )
    positive_scores = F.sort_array(F.collect_list("score"), asc=False).alias(
        "positive_scores"
    )
    find_negatives = partial(
        _find_negatives, size=n_negatives, percent_range=percent_range
    )
    negatives = grid.search(
        anchors.join(positives.groupBy("row").agg(positive_scores), "row"),
        find_negatives,
        n_negatives,
    )

    triplets = (
        negatives.alias("negative")
        .join(positives.alias("positive"), ["row", "window"])
        .join(anchors, "row")
    )
    return triplets.selectExpr(
        "vec_id AS anchor_id",
        "positive.candidate AS positive_id",
        "rank",
        "negative.candidate AS negative_id",
        "positive.score AS positive_score",
        "negative.score AS negative_score",
    )


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return the valid rows, each with a unique ``row`` id and its embedding quantised to an integer ``vector``."""
    is_finite = "forall(embedding, x -> abs(double(x)) < double('infinity'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    ).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint"),
        "label",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
            "vector"
        ),
        is_anchor.alias("is_anchor"),
    )


@dataclass(frozen=True)
class _VectorBatch:
    """A batch of anchors or candidates within a task. Both share one label encoding and one score ``bound``."""

    table: pa.Table
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    bound: int

    def __getitem__(self, indices: np.ndarray) -> _VectorBatch:
        return _VectorBatch(
            self.table.take(indices),
            self.ids[indices],
            self.labels[indices],
            self.matrix[indices],
            self.bound,
        )

    def scores(
        self, candidates: _VectorBatch, indices: np.ndarray | slice
    ) -> np.ndarray:
        return strassen.multiply_bounded(
            self.matrix, np.ascontiguousarray(candidates.matrix[indices].T), self.bound
        )


_SearchFn = Callable[[_VectorBatch, _VectorBatch], WindowHeaps]


@dataclass(frozen=True)
class _TaskGrid:
    """A partitioning with one task for each pair of an anchor block and a stripe of ``candidates``."""

    candidates: DataFrame
    n_blocks: int
    n_stripes: int

    @staticmethod
    def over(rows: DataFrame) -> _TaskGrid:
        n_rows, n_anchors, n_dims = rows.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(vector))"
        ).first()
        n_blocks = max(1, math.ceil(n_anchors * (n_dims or 1) / BLOCK_COMPONENTS))
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        stripes_for_parallelism = min(
            math.ceil(n_cores / n_blocks), n_rows // _MIN_STRIPE_ROWS
        )
        n_stripes = max(
            2,
            stripes_for_parallelism,
            math.ceil(n_rows * (n_dims or 1) / STRIPE_COMPONENTS),
        )
        return _TaskGrid(rows.drop("is_anchor"), n_blocks, n_stripes)

    def search(self, anchors: DataFrame, search_fn: _SearchFn, size: int) -> DataFrame:
        """Return the top ``size`` results per anchor ``row`` and ``window`` as ``candidate``, ``score`` and ``rank``."""
        n_stripes = self.n_stripes
        n_tasks = self.n_blocks * self.n_stripes
        first_task = f"pmod(hash(row), {self.n_blocks}) * {n_stripes}"
        block_tasks = f"sequence({first_task}, {first_task} + {n_stripes - 1})"
        stripe_tasks = (
            f"sequence(pmod(hash(row), {n_stripes}), {n_tasks - 1}, {n_stripes})"
        )
        blocks, stripes = (
            # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
            rows.toDF(*rows.columns)
            .selectExpr("*", f"explode({tasks}) AS task")
            .repartitionById(n_tasks, "task")
            for rows, tasks in ((anchors, block_tasks), (self.candidates, stripe_tasks))
        )
        schema = ", ".join(f"{name} bigint" for name in _ENTRY_SCHEMA.names)
        cogrouped = blocks.groupBy("task").cogroup(stripes.groupBy("task"))
        entries = cogrouped.applyInArrow(
            lambda block, stripe: _run_task(block, stripe, search_fn), schema
        )
        by_score = Window.partitionBy("row", "window").orderBy(
            F.desc("score"), "candidate"
        )
        return entries.withColumn("rank", F.row_number().over(by_score)).filter(
            F.col("rank") <= size
        )


def _run_task(block: pa.Table, stripe: pa.Table, search_fn: _SearchFn) -> pa.Table:
    """Search one block-stripe pair. Sort anchors by label so tiles have few labels, and candidates by id to break ties."""
    prepare_worker()
    results = [_ENTRY_SCHEMA.empty_table()]
    if not (len(block) and len(stripe)):
        return results[0]
    combined = pa.concat_tables(
        [block.sort_by("label"), stripe.sort_by("vec_id")], promote_options="default"
    )
    matrix = _pad_to_matrix(combined["vector"], 0)
    if np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64).max() >= SCORE_LIMIT / 2:
        raise ValueError(
            "A vector is too long for exact 64-bit scores. Normalise the vectors or lower the scale."
        )
    labels = combined["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    # By Cauchy-Schwarz, the largest squared norm bounds the absolute value of every inner product.
    bound = int(np.einsum("ij,ij->i", matrix, matrix).max())
    batch = _VectorBatch(
        combined.drop_columns("vector"),
        combined["vec_id"].to_numpy(),
        labels,
        matrix,
        bound,
    )
    candidates = batch[np.arange(len(block), len(combined))]
    for start in range(0, len(block), TILE_ANCHORS):
        anchors = batch[np.arange(start, min(start + TILE_ANCHORS, len(block)))]
        anchor_indices, *entry_columns = search_fn(anchors, candidates).entries()
        results.append(
            pa.table(
                [anchors.table["row"].take(anchor_indices), *entry_columns],
                _ENTRY_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _find_positives(
    anchors: _VectorBatch, candidates: _VectorBatch, size: int
) -> WindowHeaps:
    score_limits = np.full((len(anchors.ids), 1), SCORE_LIMIT)
    heaps = WindowHeaps(-score_limits, score_limits, size)
    same_label_indices = np.flatnonzero(np.isin(candidates.labels, anchors.labels))
    for start in range(0, len(same_label_indices), TILE_CANDIDATES):
        tile = same_label_indices[start : start + TILE_CANDIDATES]
        has_different_id = anchors.ids[:, None] != candidates.ids[tile]
        is_eligible = has_different_id & (
            anchors.labels[:, None] == candidates.labels[tile]
        )
        heaps.offer(
            np.where(is_eligible, anchors.scores(candidates, tile), MASKED_SCORE),
            candidates.ids[tile],
        )
    return heaps


def _find_negatives(
    anchors: _VectorBatch,
    candidates: _VectorBatch,
    size: int,
    percent_range: tuple[int, int],
) -> WindowHeaps:
    """Find the top negatives per score window. Missing positives are padded with a score that gives an empty window."""
    positive_scores = _pad_to_matrix(anchors.table["positive_scores"], -SCORE_LIMIT)
    lower_bounds = -_percent_of(-positive_scores, percent_range[0])
    upper_bounds = _percent_of(positive_scores, percent_range[1])
    heaps = WindowHeaps(lower_bounds, upper_bounds, size)
    for start in range(0, len(candidates.ids), TILE_CANDIDATES):
        tile = slice(start, start + TILE_CANDIDATES)
        is_eligible = anchors.labels[:, None] != candidates.labels[tile]
        heaps.offer(
            np.where(is_eligible, anchors.scores(candidates, tile), MASKED_SCORE),
            candidates.ids[tile],
        )
    return heaps


def _percent_of(values: np.ndarray, percent: int) -> np.ndarray:
    """Compute ``values * percent // 100`` without overflowing the intermediate product."""
    return values // 100 * percent + values % 100 * percent // 100


def _pad_to_matrix(lists: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    """Convert integer lists to matrix rows, padding shorter lists with ``fill_value``."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), lengths.max()), fill_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix
