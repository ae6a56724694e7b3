"""Forward pass, backpropagation and optimiser updates for one mini-batch.

The network has two hidden layers, each followed by batch normalisation and dropout, and a softmax output. The first
hidden layer uses PReLU, whose negative slope is learned; the second uses plain ReLU.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortcast.learners.arrays import softmax

Weights = dict[str, np.ndarray]

_NORMALISATION_EPSILON = 1e-3
_COLUMNS_PER_BLOCK = 256
# A multiple of the tile heights used by BLAS libraries, so that no row is handled by an edge-case kernel.
_ROWS_PER_MATMUL = 192
# Adam makes about a dozen passes over each element. Chunks of this size stay in the CPU cache.
_NUMBERS_PER_UPDATE = 1 << 15

# Adam's decay rates and epsilon, as published by Kingma and Ba (2015).
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.999
_ADAM_EPSILON = 1e-8


class _DenseBlock(NamedTuple):
    """A dense submatrix of a mini-batch: a subset of columns, restricted to the rows with entries in them."""

    rows: np.ndarray | slice
    columns: np.ndarray
    values: np.ndarray


class MiniBatch(NamedTuple):
    """Consecutive sparse rows, stored as dense blocks of their active ``columns``.

    A very wide row does not force the other rows to be padded to its width.
    """

    rows: slice
    columns: np.ndarray
    blocks: list[_DenseBlock]

    def times(self, kernel: np.ndarray) -> np.ndarray:
        product = np.zeros(
            (self.rows.stop - self.rows.start, kernel.shape[1]), kernel.dtype
        )
        for block in self.blocks:
            product[block.rows] += block.values @ kernel.take(block.columns, axis=0)
        return product

    def kernel_gradient(self, delta: np.ndarray) -> np.ndarray:
        """Return the gradient of the first kernel, with one row for each of ``columns``."""
        return np.concatenate(
            [delta[:0], *(block.values.T @ delta[block.rows] for block in self.blocks)]
        )


class _LayerCache(NamedTuple):
    """One hidden layer's values, cached for the backward pass. ``negative`` is set only for the first layer."""

    incoming: np.ndarray | None
    is_positive: np.ndarray
    negative: np.ndarray | None
    mean: np.ndarray
    variance: np.ndarray
    spread: np.ndarray
    normalised: np.ndarray
    kept: np.ndarray


def dense_layer_shapes(sizes: Sequence[int]) -> dict[str, tuple[int, ...]]:
    """Return the shapes of all weights except the first kernel, given the two hidden sizes and the output size."""
    hidden1, hidden2, n_classes = sizes
    shapes = {
        "slope": (hidden1,),
        "kernel2": (hidden1, hidden2),
        "kernel3": (hidden2, n_classes),
        "bias3": (n_classes,),
    }
    per_unit = ("bias", "scale", "shift", "mean", "variance")
    return shapes | {
        f"{name}{layer}": (size,)
        for layer, size in ((1, hidden1), (2, hidden2))
        for name in per_unit
    }


def he_normal(
    fan_in: int, shape: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    return rng.normal(0, math.sqrt(2 / fan_in), shape)


def initialise_dense_layers(weights: Weights, rng: np.random.Generator) -> None:
    """Initialise in place the weights that have non-zero starting values, except for the first kernel."""
    for name in ("kernel2", "kernel3"):
        weights[name][:] = he_normal(len(weights[name]), weights[name].shape, rng)
    for name in ("scale1", "scale2", "variance1", "variance2"):
        weights[name][:] = 1


def iter_mini_batches(
    vectors: pa.StructArray, max_rows: int, dtype: np.dtype
) -> Iterator[MiniBatch]:
    """Split ``vectors`` into mini-batches of nearly equal size."""
    lengths = vectors.field("indices").value_lengths().to_numpy()
    indices, values = (
        vectors.field(name).flatten().to_numpy() for name in ("indices", "values")
    )
    offsets = np.append(0, lengths.cumsum())
    row_idx = np.repeat(np.arange(len(vectors)), lengths)
    bounds = (
        np.linspace(0, len(vectors), math.ceil(len(vectors) / max_rows) + 1)
        .round()
        .astype(int)
    )
    column_positions = np.empty(indices.max(initial=-1) + 1, np.intp)
    for start, stop in pairwise(bounds.tolist()):
        span = slice(offsets[start], offsets[stop])
        ordered = np.sort(indices[span])
        columns = np.concatenate(
            [ordered[:1], ordered[1:].compress(ordered[1:] != ordered[:-1])],
            dtype=np.intp,
        )
        column_positions[columns] = np.arange(len(columns))
        entries = (
            row_idx[span] - start,
            column_positions.take(indices[span]),
            values[span],
        )
        yield MiniBatch(
            slice(start, stop),
            columns,
            list(_blocks(stop - start, columns, entries, dtype)),
        )


def _blocks(
    n_rows: int, columns: np.ndarray, entries: Sequence[np.ndarray], dtype: np.dtype
) -> Iterator[_DenseBlock]:
    """Yield a mini-batch's dense blocks from COO ``entries``: row indices, positions in ``columns`` and values."""
    bounds = [0, len(entries[0])] if len(columns) else []
    if len(columns) > _COLUMNS_PER_BLOCK:
        block_ids = entries[1] // _COLUMNS_PER_BLOCK
        order = block_ids.argsort(kind="stable")
        bounds = [0, *np.bincount(block_ids).cumsum().tolist()]
        entries = [array.take(order) for array in entries]
    for block_id, (start, stop) in enumerate(pairwise(bounds)):
        offset, (row_idx, col_idx, values) = block_id * _COLUMNS_PER_BLOCK, (
            array[start:stop] for array in entries
        )
        block_columns, [rows] = (
            columns[offset : offset + _COLUMNS_PER_BLOCK],
            np.bincount(row_idx).nonzero(),
        )
        dense = np.zeros((len(rows), len(block_columns)), dtype)
        has_all_rows = len(rows) == n_rows
        dense[
            row_idx if has_all_rows else rows.searchsorted(row_idx), col_idx - offset
        ] = values
        yield _DenseBlock(slice(None) if has_all_rows else rows, block_columns, dense)


def dropout_keep_mask(
    n_units: int, dropout: float, rng: np.random.Generator
) -> np.ndarray:
    """Compute ``rng.random(n_units, np.float32) >= dropout`` without converting every sample to a float.

    Each such float comes from the top 24 bits of one half of a 64-bit word. A leftover half-word at either end is
    sampled the usual way.
    """
    n_head = rng.bit_generator.state["has_uint32"]
    n_words, n_tail = divmod(n_units - n_head, 2)
    keep_threshold = math.ceil(float(np.float32(dropout)) * 2**24) << 8
    head = rng.random(n_head, np.float32) >= dropout
    body = rng.bit_generator.random_raw(n_words).view(np.uint32) >= keep_threshold
    return np.concatenate([head, body, rng.random(n_tail, np.float32) >= dropout])


def _column_sums(matrix: np.ndarray, factors: np.ndarray | None = None) -> np.ndarray:
    """Sum each column in a single pass, optionally multiplied element-wise by ``factors``."""
    return (
        np.einsum("ij->j", matrix)
        if factors is None
        else np.einsum("ij,ij->j", matrix, factors)
    )


def _forward(
    weights: Weights,
    preactivations: np.ndarray,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, np.ndarray, list[_LayerCache]]:
    """Run the forward pass. Passing ``rng`` enables training mode: batch statistics, dropout and layer caches."""
    output, caches = None, []
    for layer in (1, 2):
        hidden = preactivations.copy() if layer == 1 else output @ weights["kernel2"]
        hidden += weights[f"bias{layer}"]
        # NumPy compares against a row of zeros several times faster than against a scalar zero.
        zeros = np.zeros(hidden.shape[1], hidden.dtype)
        is_positive = hidden > 0
        negative = np.minimum(hidden, zeros) if layer == 1 else None
        np.maximum(hidden, zeros, out=hidden)
        if layer == 1:
            hidden += weights["slope"] * negative
        mean = _column_sums(hidden) / len(hidden) if rng else weights[f"mean{layer}"]
        hidden -= mean
        variance = (
            _column_sums(hidden, hidden) / len(hidden)
            if rng
            else weights[f"variance{layer}"]
        )
        std = np.sqrt(variance + _NORMALISATION_EPSILON)
        hidden /= std
        layer_input = output
        output = np.multiply(
            hidden, weights[f"scale{layer}"], out=None if rng else hidden
        )
        output += weights[f"shift{layer}"]
        if rng:
            mask = (
                dropout_keep_mask(hidden.size, dropout, rng)
                .view(np.uint8)
                .astype(hidden.dtype)
                .reshape(hidden.shape)
            )
            mask *= hidden.dtype.type(1) / (1 - dropout)
            output *= mask
            caches.append(
                _LayerCache(
                    layer_input,
                    is_positive,
                    negative,
                    mean,
                    variance,
                    std,
                    hidden,
                    mask,
                )
            )
    return (
        softmax(output @ weights["kernel3"] + weights["bias3"], axis=1),
        output,
        caches,
    )


def probabilities(
    weights: Weights, vectors: pa.StructArray, max_rows: int
) -> np.ndarray:
    """Return class probabilities in inference mode (no dropout), one row per vector."""
    kernel = weights["kernel1"]
    probs = [
        _forward(weights, batch.times(kernel))[0]
        for batch in iter_mini_batches(vectors, max_rows, kernel.dtype)
    ]
    return np.concatenate(probs) if probs else np.empty((0, len(weights["bias3"])))


def predict_from_preactivations(
    weights: Weights, preactivations: np.ndarray
) -> np.ndarray:
    """Return :func:`probabilities` for rows that have already been multiplied by the first kernel.

    Batches are padded to a fixed shape, so a row's floating-point rounding does not depend on the rest of its batch.
    """
    probs = np.empty((len(preactivations), len(weights["bias3"])))
    padded = np.zeros((_ROWS_PER_MATMUL, preactivations.shape[1]))
    for start in range(0, len(preactivations), _ROWS_PER_MATMUL):
        chunk = preactivations[start : start + _ROWS_PER_MATMUL]
        padded[: len(chunk)] = chunk
        probs[start : start + len(chunk)] = _forward(weights, padded)[0][: len(chunk)]
    return probs


def gradients(
    weights: Weights,
    batch: MiniBatch,
    label: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
    grads: Weights | None = None,
) -> tuple[float, Weights, Weights]:
    """Return the batch's mean cross-entropy loss, its gradients and its batch normalisation statistics.

    The first kernel's gradient covers only the rows in ``batch.columns``; all other rows are zero. The remaining
    gradients are written in place to the arrays in ``grads``, if provided.
    """
    if grads is None:
        skipped_prefixes = ("kernel1", "mean", "variance")
        grads = {
            name: np.empty_like(param)
            for name, param in weights.items()
            if not name.startswith(skipped_prefixes)
        }
    delta, output, caches = _forward(
        weights, batch.times(weights["kernel1"]), dropout, rng
    )
    label_idx = (np.arange(len(label)), label)
    batch_stats = {}
    label_probs = delta[label_idx]
    loss = -float(
        np.log(np.maximum(label_probs, np.finfo(delta.dtype).tiny)).sum()
    ) / len(label)
    delta[label_idx] = label_probs - 1
    delta /= len(label)
    np.matmul(output.T, delta, out=grads["kernel3"])
    grads["bias3"][:] = _column_sums(delta)
    for layer, cache in ((2, caches[1]), (1, caches[0])):
        delta = np.matmul(delta, weights[f"kernel{layer + 1}"].T, out=output)
        delta *= cache.kept
        shift_grad = grads[f"shift{layer}"]
        scale_grad = grads[f"scale{layer}"]
        shift_grad[:], scale_grad[:] = _column_sums(delta), _column_sums(
            delta, cache.normalised
        )
        correction = np.multiply(cache.normalised, scale_grad, out=cache.normalised)
        correction += shift_grad
        correction /= len(label)
        delta -= correction
        delta *= weights[f"scale{layer}"] / cache.spread
        activation_grad = cache.kept
        activation_grad[:] = cache.is_positive.view(np.uint8)
        if layer == 1:
            grads["slope"][:] = _column_sums(delta, cache.negative)
            activation_grad += (1 - activation_grad) * weights["slope"]
        delta *= activation_grad
        if layer == 1:
            grads["kernel1"] = batch.kernel_gradient(delta)
        else:
            np.matmul(cache.incoming.T, delta, out=grads["kernel2"])
        grads[f"bias{layer}"][:], output = _column_sums(delta), cache.incoming
        batch_stats |= {f"mean{layer}": cache.mean, f"variance{layer}": cache.variance}
    return loss, grads, batch_stats


class Adam:
    """Sparse Adam: updates only the first-kernel rows a batch uses, so step cost does not grow with input width.

    ``state`` stacks the weight, momentum and variance matrices, and ``view`` maps each one to named parameters. The
    dense layers are stored contiguously before the first kernel, as are their ``gradients``, so they are updated as a
    single flat array.
    """

    def __init__(
        self,
        state: np.ndarray,
        view: Callable[[np.ndarray], Weights],
        rate: float,
        steps: int,
    ):
        self.weights = view(state[0])
        self.rate = rate
        self.steps = steps
        dense_state, self._first = np.split(
            state, [state.shape[1] - len(self.weights["kernel1"])], axis=1
        )
        grads = np.zeros_like(dense_state[0])
        self.gradients = view(grads)
        split_points = range(_NUMBERS_PER_UPDATE, grads.size, _NUMBERS_PER_UPDATE)
        self._later = list(
            zip(
                *(
                    np.split(array.reshape(-1), split_points)
                    for array in (*dense_state, grads)
                )
            )
        )

    def step(self, columns: np.ndarray) -> None:
        """Apply one Adam update. The ``gradients`` arrays are overwritten as scratch space."""
        self.steps += 1
        rate = (
            self.rate
            * math.sqrt(1 - _VARIANCE_DECAY**self.steps)
            / (1 - _MOMENTUM_DECAY**self.steps)
        )
        for arrays in self._later:
            _adam_update(*arrays, rate)
        chunk_size = max(1, _NUMBERS_PER_UPDATE // self._first.shape[2])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(columns), chunk_size)
        ):
            gathered = [array.take(columns[chunk], axis=0) for array in self._first]
            _adam_update(*gathered, self.gradients["kernel1"][chunk], rate)
            for array, updated_rows in zip(self._first, gathered):
                array[columns[chunk]] = updated_rows


def _adam_update(
    weights: np.ndarray,
    momentum: np.ndarray,
    variance: np.ndarray,
    gradient: np.ndarray,
    rate: float,
):
    momentum *= _MOMENTUM_DECAY
    momentum += (1 - _MOMENTUM_DECAY) * gradient
    gradient *= gradient
    gradient *= 1 - _VARIANCE_DECAY
    variance *= _VARIANCE_DECAY
    variance += gradient
    denominator = np.sqrt(variance, out=gradient)
    denominator += _ADAM_EPSILON
    update = np.divide(momentum, denominator, out=denominator)
    update *= rate
    weights -= update


def train(
    optimiser: Adam,
    vectors: pa.StructArray,
    label: np.ndarray,
    batch_size: int,
    dropout: float,
    rng: np.random.Generator,
) -> None:
    """Run one optimiser step per mini-batch. The running statistics used for inference favour recent batches."""
    weights = optimiser.weights
    for batch in iter_mini_batches(vectors, batch_size, weights["kernel1"].dtype):
        *_, batch_stats = gradients(
            weights, batch, label[batch.rows], dropout, rng, optimiser.gradients
        )
        optimiser.step(batch.columns)
        for name, value in batch_stats.items():
            weights[name] += (value - weights[name]) * max(
                4 / (optimiser.steps + 3), 0.01
            )
