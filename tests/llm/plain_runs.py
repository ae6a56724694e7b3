"""Brute-force reference implementation of periodic run detection, which checks every period at every word."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import groupby

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def reference_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each periodic run, sorted by start and then period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.flatnonzero(word_ids[period:] == word_ids[:-period])
        min_len = max(min_words, min_repeats * period)
        if len(matches) < min_len - period:
            continue
        for _, group in groupby(
            enumerate(matches.tolist()), lambda pair: pair[1] - pair[0]
        ):
            positions = [position for _, position in group]
            span = words[positions[0] : positions[-1] + period + 1]
            if len(span) >= min_len and not any(
                span[shift:] == span[:-shift] for shift in range(1, period)
            ):
                runs.append((positions[0], len(span), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped
    )


def reference_run_summary(words: list[str]) -> tuple:
    runs = reference_runs(words)
    start, length, period = min(
        runs, key=lambda run: (-run[1], run[0], run[2]), default=[None] * 3
    )
    hash_inputs = "".join(
        "{},{},{}\n".format(*run) for run in runs
    ), reference_collapse_runs(words, runs)
    exponent = 1000 * length // period if runs else None
    return (
        len(runs),
        start,
        length,
        period,
        exponent,
        *(sha256(text.encode()).hexdigest() for text in hash_inputs),
    )
