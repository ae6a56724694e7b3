"""Tests that the optimised training step matches straightforward reference implementations."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.learners import net_layers
from cohortcast.learners.net_tables import WeightLayout

LAYOUT = WeightLayout((5, 7, 3), 700)


def make_initial_state():
    state = np.zeros((3, LAYOUT.n_later_lines + LAYOUT.width, 5), np.float32)
    rng = np.random.default_rng(0)
    net_layers.initialise_dense_layers(LAYOUT.view(state[0]), rng)
    state[0, LAYOUT.n_later_lines :] = rng.normal(size=(LAYOUT.width, 5))
    return state


def make_sparse_rows(lengths):
    rng = np.random.default_rng(1)
    rows = [
        {
            "indices": np.sort(rng.choice(LAYOUT.width, n, False)),
            "values": rng.random(n),
        }
        for n in lengths
    ]
    return pa.array(
        rows,
        pa.struct({"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}),
    )


@pytest.mark.parametrize("dropout", [0, 0.4, 0.999])
def test_dropout_mask_matches_uniform_sampling(dropout):
    rng = np.random.default_rng(2)
    reference_rng = np.random.default_rng(2)
    for n_units in (1, 1, 2, 3, 10_000, 7, 10_000, 5):
        expected = reference_rng.random(n_units, np.float32) >= dropout
        np.testing.assert_array_equal(
            net_layers.dropout_keep_mask(n_units, dropout, rng), expected
        )


@pytest.mark.parametrize("lengths", [[0, 0], [2, 2, 2], [3, 0, 1], [600, 0, 2, 300]])
def test_sparse_mini_batch_matches_dense_matrix_multiplication(lengths):
    vectors = make_sparse_rows(lengths)
    dense = np.zeros((len(lengths), LAYOUT.width))
    for dense_row, sparse_row in zip(dense, vectors.to_pylist()):
        dense_row[sparse_row["indices"]] = sparse_row["values"]
    kernel, error = (np.random.default_rng(3).random((n, 5)) for n in dense.T.shape)
    [batch] = net_layers.iter_mini_batches(vectors, 9, np.float64)
    assert batch.columns.tolist() == np.flatnonzero(dense.any(axis=0)).tolist()
    np.testing.assert_allclose(batch.times(kernel), dense @ kernel)
    np.testing.assert_allclose(
        batch.kernel_gradient(error), (dense.T @ error)[batch.columns]
    )


@pytest.mark.parametrize("numbers_per_update", [16, 1 << 15])
def test_training_matches_per_array_reference_adam(monkeypatch, numbers_per_update):
    monkeypatch.setattr(net_layers, "_NUMBERS_PER_UPDATE", numbers_per_update)
    vectors = make_sparse_rows([400, 0, *[3] * 43])
    labels = np.arange(45) % 3
    actual = make_initial_state()
    expected = make_initial_state()
    rng = np.random.default_rng(4)
    net_layers.train(
        net_layers.Adam(actual, LAYOUT.view, 0.01, 0),
        vectors,
        labels,
        9,
        0.4,
        np.random.default_rng(4),
    )

    weights, momentum, variance = map(LAYOUT.view, expected)
    for step, batch in enumerate(
        net_layers.iter_mini_batches(vectors, 9, np.float32), 1
    ):
        _, gradients, statistics = net_layers.gradients(
            weights, batch, labels[batch.rows], 0.4, rng
        )
        step_size = 0.01 * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for name, gradient in gradients.items():
            index = batch.columns if name == "kernel1" else slice(None)
            momentum[name][index] = 0.9 * momentum[name][index] + (1 - 0.9) * gradient
            variance[name][index] = (
                0.999 * variance[name][index] + (1 - 0.999) * gradient**2
            )
            weights[name][index] -= step_size * (
                momentum[name][index] / (np.sqrt(variance[name][index]) + 1e-8)
            )
        for name, value in statistics.items():
            weights[name] += (value - weights[name]) * (4 / (step + 3))
    np.testing.assert_array_equal(actual, expected)


def test_dense_layers_of_small_net_share_one_adam_update(monkeypatch):
    update_sizes = []
    monkeypatch.setattr(
        net_layers,
        "_adam_update",
        lambda weights, *_: update_sizes.append(weights.size),
    )
    optimiser = net_layers.Adam(make_initial_state(), LAYOUT.view, 0.01, 0)
    net_layers.train(
        optimiser,
        make_sparse_rows([2, 0]),
        np.arange(2),
        9,
        0.4,
        np.random.default_rng(5),
    )
    assert update_sizes == [LAYOUT.n_later_lines * 5, 2 * 5]
