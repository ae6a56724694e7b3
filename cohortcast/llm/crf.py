"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Each token has a few categorical attributes, and a label is scored from the attribute values in a context window.
Sequences are stored concatenated, along with their lengths. Each time step is vectorised across all sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cohortcast.llm.batches import lengths_to_offsets, ranges

WINDOW = (-3, -2, -1, 0, 1, 2)


@dataclass(frozen=True)
class Sequences:
    """A batch of sequences. ``tokens`` indexes into ``kinds``, which has a row of attribute value ids per token type."""

    kinds: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    def neighbours(self) -> Iterator[np.ndarray]:
        """Yield every token's neighbour at each window offset, padding outside its sequence with ``len(kinds)``."""
        pad_width = max(map(abs, WINDOW))
        positions = ranges(
            lengths_to_offsets(self.lengths + pad_width)[:-1] + pad_width, self.lengths
        )
        padded = np.full(
            len(self.tokens) + pad_width * (len(self.lengths) + 1), len(self.kinds)
        )
        padded[positions] = self.tokens
        return (padded[positions + offset] for offset in WINDOW)

    def steps(self) -> tuple[np.ndarray, list[slice]]:
        """Return the token indices in time-major order, longest sequence first, and the slice of each time step.

        The sequences that continue past a step therefore form a prefix of its slice.
        """
        longest_first = np.argsort(-self.lengths, kind="stable")
        n_active = (
            len(self.lengths) - np.cumsum(np.bincount(self.lengths, minlength=1))[:-1]
        )
        sequence_ids = longest_first[ranges(np.zeros_like(n_active), n_active)]
        order = lengths_to_offsets(self.lengths)[sequence_ids] + np.repeat(
            np.arange(len(n_active)), n_active
        )
        return order, [
            slice(*bounds) for bounds in pairwise(lengths_to_offsets(n_active).tolist())
        ]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with ``weights[offset, value, label]`` and ``transitions[from, to]``. The last value index is padding."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, sequences: Sequences) -> np.ndarray:
        """Return the emission score of each label for each token."""
        scores = np.zeros(
            (len(sequences.tokens), len(self.transitions)), self.weights.dtype
        )
        for weights, neighbours in zip(self.weights, sequences.neighbours()):
            scores += np.vstack(
                [weights[sequences.kinds].sum(axis=1), weights[-1]]
            ).take(neighbours, axis=0)
        return scores

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties go to the lower label."""
        order, steps = sequences.steps()
        path_scores = self.emissions(sequences).take(order, axis=0).T.copy()
        for prev_step, step in pairwise(steps):
            path_scores[:, step] += (
                path_scores[:, None, _active_sequence_slice(prev_step, step)]
                + self.transitions[:, :, None]
            ).max(axis=0)
        labels = np.empty(len(order), np.int64)
        next_labels = np.empty(0, np.int64)
        for step in reversed(steps):
            path_scores[:, step][:, : len(next_labels)] += self.transitions[
                :, next_labels
            ]
            labels[order[step]] = next_labels = path_scores[:, step].argmax(axis=0)
        return labels

    def marginals(self, sequences: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token label probabilities and expected transition counts using the forward-backward algorithm."""
        order, steps = sequences.steps()
        scores = self.emissions(sequences)[order]
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = _normalise_rows(exp_emissions)
        backward = np.ones_like(exp_emissions)
        expected = np.zeros_like(exp_transitions)
        for prev_step, step in pairwise(steps):
            forward[step] = _normalise_rows(
                forward[_active_sequence_slice(prev_step, step)]
                @ exp_transitions
                * exp_emissions[step]
            )
        for prev_step, step in reversed(list(pairwise(steps))):
            message = _normalise_rows(exp_emissions[step] * backward[step])
            active = _active_sequence_slice(prev_step, step)
            backward[active] = message @ exp_transitions.T
            expected += (
                forward[active]
                / (forward[active] * backward[active]).sum(axis=1, keepdims=True)
            ).T @ message
        probabilities = np.empty_like(exp_emissions)
        probabilities[order] = _normalise_rows(forward * backward)
        return probabilities, expected * exp_transitions


def fit_crf(
    sequences: Sequences,
    labels: np.ndarray,
    n_values: int,
    n_labels: int,
    penalty: float = 0.05,
    n_steps: int = 80,
) -> ChainCrf:
    """Fit a CRF by maximising the log-likelihood with an L2 ``penalty``, using full-batch Adam."""
    crf = ChainCrf(
        np.zeros((len(WINDOW), n_values + 1, n_labels)), np.zeros((n_labels, n_labels))
    )
    successor_idx = ranges(
        lengths_to_offsets(sequences.lengths)[:-1] + 1,
        np.maximum(sequences.lengths - 1, 0),
    )
    observed = np.zeros_like(crf.transitions)
    np.add.at(observed, (labels[successor_idx - 1], labels[successor_idx]), 1)
    neighbours = list(sequences.neighbours())

    moments = [
        np.zeros((2, *parameter.shape)) for parameter in (crf.weights, crf.transitions)
    ]
    for step in range(1, n_steps + 1):
        errors, expected = crf.marginals(sequences)
        errors[np.arange(len(labels)), labels] -= 1
        weight_gradient = np.zeros_like(crf.weights)
        for offset_gradient, type_ids in zip(weight_gradient, neighbours):
            errors_by_type = np.column_stack(
                [
                    np.bincount(type_ids, column, len(sequences.kinds) + 1)
                    for column in errors.T
                ]
            )
            np.add.at(offset_gradient, sequences.kinds, errors_by_type[:-1, None])
            offset_gradient[-1] = errors_by_type[-1]
        updates = zip(
            (crf.weights, crf.transitions),
            (weight_gradient, expected - observed),
            moments,
        )
        for parameter, gradient, (first_moment, second_moment) in updates:
            gradient += penalty * parameter
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            parameter -= (
                0.5
                * (1 - step / (n_steps + 1))
                * first_moment
                / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-8)
            )
    return ChainCrf(crf.weights.astype(np.float32), crf.transitions.astype(np.float32))


def _active_sequence_slice(prev_step: slice, step: slice) -> slice:
    return slice(prev_step.start, prev_step.start + step.stop - step.start)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
