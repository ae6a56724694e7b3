"""Cross-validated comparisons of learners, feature sets and training set sizes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import (
    ACTIVITY_FEATURES,
    DEVICE_KEY,
    HANDSET_CODES,
    HANDSET_POPULARITY,
    HELD_OUT,
    TEST,
)
from cohortcast.learners import Examples, Learner, cross_validate
from cohortcast.operators.design_matrix import FEATURES_COL, BlockedMatrix, DesignMatrix
from cohortcast.operators.encoding import get_class_names
from cohortcast.operators.folds import split_fold
from cohortcast.operators.metrics import log_loss
from cohortcast.operators.ranking import number_rows, map_group_to_value
from cohortcast.operators.skew import materialise_if_large, scale_shuffle_partitions
from cohortcast.plans.devices import attach_folds, assign_device_folds
from cohortcast.plans.features import activity_features, handset_features
from cohortcast.plans.matrices import app_matrix, handset_matrix
from cohortcast.session import run_concurrently
from cohortcast.sources.tables import Tables
from cohortcast.storage import materialize, create_small_df

# Ablation sets: all activity features, then one set with each engineered feature group removed.
FEATURE_SETS = {
    "all": ACTIVITY_FEATURES,
    "no_codes": tuple(
        feature for feature in ACTIVITY_FEATURES if feature not in HANDSET_CODES
    ),
    "no_popularity": tuple(
        feature for feature in ACTIVITY_FEATURES if feature not in HANDSET_POPULARITY
    ),
    "no_activity": HANDSET_CODES + HANDSET_POPULARITY,
}


def build_handset_examples(tables: Tables, n_folds: int) -> Examples:
    return _build_examples(
        tables, lambda: handset_features(tables), HANDSET_CODES, n_folds
    )


def build_activity_examples(tables: Tables, n_folds: int) -> Examples:
    return _build_examples(
        tables,
        lambda: activity_features(tables, exact=False),
        ACTIVITY_FEATURES,
        n_folds,
    )


def build_handset_matrix_examples(tables: Tables, n_folds: int) -> Examples:
    """Build examples with one-hot encoded handset features."""
    return _build_examples(
        tables, lambda: _build_handset_matrix(tables).rows, (FEATURES_COL,), n_folds
    )


def build_app_matrix_examples(
    tables: Tables, n_folds: int
) -> tuple[Examples, BlockedMatrix]:
    """Encode handsets, apps and labels as indicators. Return assembled examples to train and a block matrix to score."""
    handsets, apps = run_concurrently(
        tables.spark,
        [partial(_build_handset_matrix, tables), partial(app_matrix, tables)],
    )
    matrix = apps.matrix.after(handsets, DEVICE_KEY)
    examples = _build_examples(
        tables, lambda: matrix.head.rows, (FEATURES_COL,), n_folds
    )
    matrix = replace(matrix, head=replace(matrix.head, rows=examples.rows))
    return replace(examples, rows=matrix.whole().rows), matrix


def _build_handset_matrix(tables: Tables) -> DesignMatrix:
    return handset_matrix(materialize(handset_features(tables), "features"))


def _build_examples(
    tables: Tables,
    build_features: Callable[[], DataFrame],
    feature_cols: Sequence[str],
    n_folds: int,
) -> Examples:
    """Build examples with folds assigned in source order, so experiments are reproducible without a seed."""
    train_df = tables["gender_age_train"]
    features_df, folds_df, classes = run_concurrently(
        tables.spark,
        [
            lambda: materialize(build_features(), "features"),
            lambda: assign_device_folds(train_df, n_folds),
            lambda: get_class_names(train_df, "target"),
        ],
    )
    with scale_shuffle_partitions(features_df):
        with_folds_df = materialise_if_large(
            attach_folds(features_df, folds_df), "folded"
        )
    return Examples(with_folds_df, DEVICE_KEY, feature_cols, classes, n_folds)


def select_unseen_rows(df: DataFrame, fold: int) -> DataFrame:
    """Return the rows not used for training when ``fold`` is held out: that fold as 'held_out', and the test split."""
    unseen_df = df.filter((F.col("fold") == fold) | (F.col("split") == TEST))
    return unseen_df.withColumn(
        "split", F.when(F.col("split") == TEST, TEST).otherwise(HELD_OUT)
    )


def compare_learners(examples: Examples, learners: Mapping[str, Learner]) -> DataFrame:
    """Return the out-of-fold ``log_loss`` and ``n_devices`` per ``learner`` and ``fold``."""

    def evaluate_learner(name: str, learner: Learner) -> list[tuple]:
        _, predictions_df = cross_validate(learner, examples)
        return [
            (name, *row)
            for row in log_loss(
                predictions_df, "target", examples.classes, by=["fold"]
            ).collect()
        ]

    spark = examples.rows.sparkSession
    scores = run_concurrently(
        spark, [partial(evaluate_learner, *item) for item in learners.items()]
    )
    return create_small_df(
        spark,
        sum(scores, []),
        "learner string, fold int, n_devices bigint, log_loss double",
    )


def ablate_features(
    examples: Examples,
    learner: Learner,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Return the out-of-fold ``log_loss`` per ``feature_set``, and its ``loss_increase`` relative to the first set."""

    def evaluate_feature_set(feature_cols: Sequence[str]) -> tuple[int, float]:
        _, predictions_df = cross_validate(learner, examples.using(feature_cols))
        return log_loss(predictions_df, "target", examples.classes).first()

    spark = examples.rows.sparkSession
    scores = run_concurrently(
        spark,
        [
            partial(evaluate_feature_set, feature_cols)
            for feature_cols in feature_sets.values()
        ],
    )
    records = [
        (name, len(feature_cols), n_devices, loss, loss - scores[0][1])
        for (name, feature_cols), (n_devices, loss) in zip(feature_sets.items(), scores)
    ]
    return create_small_df(
        spark,
        records,
        "feature_set string, n_features int, n_devices bigint, log_loss double, loss_increase double",
    )


def build_nested_samples(
    examples: Examples, fold: int, divisors: Sequence[int], seed: int = 0
) -> dict[int, Examples]:
    """Build a stratified sample per divisor: all of ``fold`` plus 1/divisor of each class's other labelled rows.

    Per-class sample sizes are rounded up. Rows are ordered by a hash of the seed and key, so every sample is a subset
    of the larger ones. The result is empty if all labelled rows are in ``fold``.
    """
    train_df, held_out_df = split_fold(examples.rows.filter("target IS NOT NULL"), fold)
    hashed_df = train_df.withColumn(
        "_draw", F.xxhash64(F.lit(seed).cast("bigint"), *examples.key)
    )
    numbered = number_rows(hashed_df, "target", ["_draw", *examples.key])

    def build_sample(divisor: int) -> Examples:
        sampled_df = numbered.rows.filter(
            F.col("position") * divisor < map_group_to_value(numbered.sizes, "target")
        )
        return replace(
            examples,
            rows=held_out_df.union(sampled_df.select(*held_out_df.columns)),
            name=f"1/{divisor} of the rows",
        )

    return {divisor: build_sample(divisor) for divisor in divisors if numbered.sizes}


def vary_training_size(
    examples: Examples,
    learner: Learner,
    fold: int,
    divisors: Sequence[int] = (64, 16, 4, 1),
    seed: int = 0,
) -> DataFrame:
    """Compute a learning curve for a booster or neural network over the samples from :func:`build_nested_samples`.

    Each sample's ``best_step`` is evaluated on the same held-out fold. If ``valid_loss`` is still decreasing at the
    last ``divisor``, more labelled data is likely to help.
    """

    def evaluate_sample(divisor: int, sample: Examples) -> list[tuple]:
        best_points = (
            summary.best for summary in learner.fit(sample, [fold]).summaries()
        )
        return [
            (divisor, point.n_train, point.n_valid, point.step, point.valid_loss)
            for point in best_points
        ]

    spark = examples.rows.sparkSession
    samples = build_nested_samples(examples, fold, divisors, seed)
    records = sum(
        run_concurrently(
            spark, [partial(evaluate_sample, *item) for item in samples.items()]
        ),
        [],
    )
    return create_small_df(
        spark,
        records,
        "divisor int, n_train bigint, n_valid bigint, best_step int, valid_loss double",
    )
