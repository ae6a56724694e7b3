"""Detect and collapse periodic runs of repeated words in text.

A *run* is a span in which words equal those one period earlier, for several consecutive periods. Examples include
looping generated text, repeated menus and keyword stuffing. Each period is probed only on a grid whose spacing grows
with the period, so a text of ``n`` words needs about ``n log n`` probes in total. A matching probe is extended in both
directions with constant-time longest common extension (LCE) queries (see ``common_extensions``). Runs of every period
are found, and words are compared exactly rather than by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import Tokens, annotate, lengths_to_offsets, ranges
from cohortcast.llm.common_extensions import LceIndex

# Approximate number of probes per chunk when processing very long texts. Does not affect results.
PROBES_PER_PART = 1 << 19

_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class PeriodicRuns(NamedTuple):
    """Runs in a batch of concatenated texts, sorted by ``start`` and then ``period``."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns, without a shuffle.

    Words are split on ASCII whitespace and indexed from 0. Each run is maximal and has a ``start``, a ``length`` of at
    least ``min_words`` words and ``min_repeats`` periods, and its smallest ``period``. Runs may overlap or be nested,
    and are sorted by start and then period. ``collapsed`` drops the words after the first period of each run and joins
    the rest with single spaces.

    A null or empty text has no words or runs and collapses to an empty string. Long texts are not truncated. Rows are
    processed independently, so duplicates get identical results, nulls in other columns pass through, and empty input
    gives empty output. Existing columns with these names are overwritten.
    """
    if min_repeats < 2:
        raise ValueError("A run must hold its period at least twice.")

    def compute_run_columns(texts: pa.Array) -> list:
        words = Tokens.words(texts)
        runs = detect_runs(words, min_words, min_repeats)
        run_offsets = runs.start.searchsorted(words.bounds)
        relative_runs = runs._replace(
            start=runs.start - np.repeat(words.bounds[:-1], np.diff(run_offsets))
        )
        runs_per_text = pa.ListArray.from_arrays(
            run_offsets, pa.StructArray.from_arrays(relative_runs, PeriodicRuns._fields)
        )
        return [words.counts, runs_per_text, _collapse(words, runs)]

    return annotate(docs, _SCHEMA, compute_run_columns)


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Replace ``text`` with its collapsed form in rows that contain a run. All other rows and columns are unchanged."""
    annotated = find_periodic_runs(
        docs.select(F.struct("*").alias("row"), "text"), min_words, min_repeats
    )
    text = F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("text"))
    return annotated.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def summarise_runs(annotated: DataFrame) -> DataFrame:
    """Summarise each row of :func:`find_periodic_runs` output, for monitoring a corpus or comparing two versions of it.

    Reports ``n_runs`` and the longest run, with its repeat count in thousandths as ``exponent_milli``. Ties are broken
    by lowest start and then period, and the longest-run columns are null if there are no runs. The SHA-256 digests
    cover the runs, formatted as one ``start,length,period`` line each, and the collapsed text.
    """
    longest_run_sql = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", *(run[name] for name in PeriodicRuns._fields)
        ),
    )
    return annotated.withColumn("longest", F.expr(longest_run_sql)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def detect_runs(words: Tokens, min_words: int, min_repeats: int) -> PeriodicRuns:
    """Detect runs in a batch of texts by indexing their concatenation. A unique sentinel terminates each text."""
    n_texts = len(words.counts)
    symbols = np.insert(
        words.codes, words.bounds[1:], len(words.distinct) + np.arange(n_texts)
    )
    forward_lce = LceIndex(symbols)
    backward_lce = LceIndex(symbols[::-1])
    last_idx = len(symbols) - 1

    candidates = [np.empty((3, 0), np.int64)]
    for text_idx, period, spacing, word_idx in _generate_probes(
        words.counts, min_words, min_repeats
    ):
        position = words.bounds[text_idx] + text_idx + word_idx
        is_match = symbols[position] == symbols[position + period]
        text_idx = text_idx[is_match]
        period = period[is_match]
        spacing = spacing[is_match]
        position = position[is_match]
        n_before = (
            backward_lce.lengths(last_idx - position, last_idx - position - period) - 1
        )
        n_matching = n_before + forward_lce.lengths(position, position + period)
        # A long run spans several probes. Only the first reports it, to avoid duplicates.
        is_run = (n_matching >= spacing) & (n_before < spacing)
        candidates.append(
            np.array([position - n_before - text_idx, n_matching + period, period])[
                :, is_run
            ]
        )

    # A run is also detected at multiples of its period. Deduplicate on (start, length), keeping the smallest period.
    candidates = np.concatenate(candidates, axis=1)
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    start, length, period = candidates[
        :, np.diff(candidates[:2], prepend=-1).any(axis=0)
    ]
    order = np.lexsort([period, start])
    return PeriodicRuns(start[order], length[order], period[order])


def _generate_probes(
    n_words: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield probes in chunks, as arrays of text index, period, grid spacing and word index.

    Even the shortest run for a period has ``spacing`` consecutive words that equal those one period later, so one of
    them always falls on the grid.
    """
    n_periods = n_words // min_repeats
    text_idx = np.repeat(np.arange(len(n_words)), n_periods)
    period = ranges(np.ones_like(n_periods), n_periods)
    spacing = np.maximum(min_words, min_repeats * period) - period
    n_probes = (n_words[text_idx] - period) // spacing
    chunk_ids = lengths_to_offsets(n_probes)[:-1] // PROBES_PER_PART
    for grids in np.split(
        np.arange(len(period)), 1 + np.flatnonzero(np.diff(chunk_ids))
    ):
        grid_idx = np.repeat(grids, n_probes[grids])
        yield text_idx[grid_idx], period[grid_idx], spacing[grid_idx], ranges(
            np.ones_like(grids), n_probes[grids]
        ) * spacing[grid_idx] - 1


def _collapse(words: Tokens, runs: PeriodicRuns) -> pa.Array:
    drop_bounds = runs.start + runs.period, runs.start + runs.length
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.codes) + 1)
        for positions in drop_bounds
    )
    keep_mask = (start_counts - end_counts).cumsum()[:-1] == 0
    remaining_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[words.bounds],
        words.distinct.take(words.codes[keep_mask]),
    )
    return pc.binary_join(remaining_words, pa.scalar(" ", words.distinct.type))
