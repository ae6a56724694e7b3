"""A small synthetic classification dataset with two informative features and one noise feature."""

import numpy as np

from cohortcast.learners import Examples, NeuralNet
from cohortcast.storage import materialize, create_small_df

CLASSES = ("a", "b", "c", "never seen")
FEATURES = ("kind", "size", "noise")
N_ROWS, N_LABELLED, N_FOLDS = 900, 800, 2

_random = np.random.default_rng(0)
VALUES = _random.integers([0, -5, 0], [4, 6, 3], (N_ROWS, 3))
LABEL = np.where(
    _random.random(N_ROWS) < 0.2,
    _random.integers(0, 3, N_ROWS),
    np.where(VALUES[:, 0] < 1, 0, 1 + (VALUES[:, 1] > 0)),
)
FOLD = np.where(np.arange(N_ROWS) < N_LABELLED, np.arange(N_ROWS) % N_FOLDS, -1)

NET = NeuralNet(
    hidden_layers=(16, 8),
    rate=0.02,
    batch_size=16,
    max_epochs=3,
    patience=None,
    n_bags=2,
)


def make_toy_examples(spark) -> Examples:
    records = [
        (
            row_id,
            *VALUES[row_id].tolist(),
            *(
                (CLASSES[LABEL[row_id]], int(FOLD[row_id]))
                if row_id < N_LABELLED
                else (None, None)
            ),
        )
        for row_id in range(N_ROWS)
    ]
    df = create_small_df(
        spark,
        records,
        "id bigint, kind int, size int, noise int, target string, fold int",
    )
    return Examples(materialize(df.coalesce(2)), ["id"], FEATURES, CLASSES, N_FOLDS)


def probabilities(predictions_df) -> np.ndarray:
    return np.array(
        predictions_df.select("id", "probability")
        .toArrow()
        .sort_by("id")["probability"]
        .to_pylist()
    )


def compute_log_loss(class_probabilities, row_indices) -> float:
    return -np.log(class_probabilities[row_indices, LABEL[row_indices]]).mean()
