"""Tests that training queries return valid probabilities and clearly beat the class prior on held-out data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortcast.domain import ACTIVITY_FEATURES, CLASSES, MODELS
from cohortcast.jobs.experiments import build_nested_samples
from cohortcast.queries import folds, learners, predictions, streams
from cohortcast.queries.activity import ACTIVITY_FEATURES_SQL, ACTIVITY_TOTALS_SQL
from tests import brute_force
from tests.comparison import run_sql
from tests.tables import read_table


@pytest.fixture(scope="module")
def train(sample_dir):
    """Return each training device's target and fold, with folds assigned in source order."""
    return (
        run_sql(folds.ORDERED_FOLDS_SQL, sample_dir).to_pandas().set_index("device_id")
    )


@pytest.fixture(scope="module")
def shuffled(spark, sample_dir):
    return folds.folds_shuffled(spark, sample_dir).toPandas().set_index("device_id")


@pytest.fixture(scope="module")
def test_devices(sample_dir):
    return set(read_table(sample_dir, "gender_age_test")["device_id"].to_pylist())


def entropy(targets):
    frequencies = targets.value_counts(normalize=True)
    return -(frequencies * np.log(frequencies)).sum()


def relative_log_loss(pdf, targets, column="probability"):
    """Validate each device's probability distribution and return the labelled rows' log loss divided by class entropy."""
    per_device = pdf.groupby("device_id")[column]
    assert (per_device.size() == len(CLASSES)).all() and (pdf[column] >= 0).all()
    np.testing.assert_allclose(per_device.sum(), 1)
    true_class_rows = pdf[pdf.class_name == pdf.device_id.map(targets)]
    return -np.log(true_class_rows[column].clip(1e-15)).mean() / entropy(targets)


def get_device_ids(pdf, split):
    return set(pdf.device_id[pdf.split == split])


def get_fold_assignments(pdf):
    assert pdf.fold[pdf.split == "test"].isna().all()
    return dict(
        zip(pdf.device_id[pdf.split == "train"], pdf.fold[pdf.split == "train"])
    )


def test_shuffled_folds_are_stratified_and_independent_of_source_order(train, shuffled):
    assert shuffled.value_counts().to_dict() == train.value_counts().to_dict()
    assert 0.1 < (shuffled.fold == train.fold[shuffled.index]).mean() < 0.3


@pytest.mark.parametrize(
    "query",
    [
        learners.boosted_fixed_rounds,
        learners.app_matrix_net,
        learners.neural_net,
        learners.batch_predict,
        streams.stream_scoring,
    ],
)
def test_single_fit_queries_score_held_out_and_test_devices(
    spark, sample_dir, train, test_devices, query
):
    pdf = query(spark, sample_dir).toPandas()
    assert get_device_ids(pdf, "held_out") == set(train.index[train.fold == 0])
    assert get_device_ids(pdf, "test") == test_devices
    assert 0.6 < relative_log_loss(pdf, train.target) < 0.95
    for column in pdf.filter(like="_probability"):
        assert pdf[column].equals(pdf.probability)
    if "is_top" in pdf:
        top_class_indices = (
            pdf.sort_values("class_name").groupby("device_id").probability.idxmax()
        )
        assert set(pdf.index[pdf.is_top]) == set(top_class_indices)


def test_app_net_has_lower_loss_on_devices_with_apps(spark, large_dir):
    pdf = (
        learners.app_matrix_net(spark, large_dir).where("split = 'held_out'").toPandas()
    )
    targets = (
        read_table(large_dir, "gender_age_train")
        .to_pandas()
        .set_index("device_id")
        .target
    )
    has_apps = pdf.device_id.isin(
        run_sql(ACTIVITY_TOTALS_SQL, large_dir)["device_id"].to_pylist()
    )
    assert (
        relative_log_loss(pdf[has_apps], targets)
        < relative_log_loss(pdf[~has_apps], targets)
        < 0.95
    )


def test_best_round_has_lower_loss_than_first_and_last(spark, sample_dir, train):
    stages = dict(
        list(learners.predict_best_round(spark, sample_dir).toPandas().groupby("stage"))
    )
    losses = {
        stage: relative_log_loss(pdf, train.target) for stage, pdf in stages.items()
    }
    assert losses["best"] < min(losses["first"], losses["last"], 0.95)
    assert (
        1
        == stages["first"].n_rounds.max()
        < stages["best"].n_rounds.max()
        < stages["last"].n_rounds.max()
    )


def test_training_samples_are_nested_stratified_and_independent_of_row_order(examples):
    def get_training_ids(df):
        samples = build_nested_samples(
            replace(examples, rows=df), fold=0, divisors=[16, 4, 1]
        )
        return [
            {row.id for row in sample.rows.where("fold = 1").collect()}
            for sample in samples.values()
        ]

    small_ids, medium_ids, all_ids = get_training_ids(examples.rows)
    assert (
        small_ids < medium_ids < all_ids
        and len(all_ids) == 400
        and max(small_ids) > 400
    )
    assert get_training_ids(examples.rows.orderBy("noise").repartition(3)) == [
        small_ids,
        medium_ids,
        all_ids,
    ]
    assert (
        build_nested_samples(
            replace(examples, rows=examples.rows.where("fold = 0")),
            fold=0,
            divisors=[1],
        )
        == {}
    )


def test_net_validation_loss_decreases_with_training_size(spark, large_dir):
    curve = (
        learners.training_size_curve(spark, large_dir)
        .toPandas()
        .set_index("divisor")
        .sort_index()
    )
    train = run_sql(folds.ORDERED_FOLDS_SQL, large_dir).to_pandas()
    class_counts = train.target[train.fold != 0].value_counts()
    assert curve.n_train.to_dict() == {
        divisor: np.ceil(class_counts / divisor).sum() for divisor in (1, 4, 16, 64)
    }
    assert (
        set(curve.n_valid) == {(train.fold == 0).sum()}
        and (curve.valid_loss.diff().dropna() > 0).all()
    )
    assert 0.6 < curve.valid_loss[1] / entropy(train.target) < 0.9


def test_loaded_mllib_pipeline_scores_from_handset_names(
    spark, sample_dir, train, test_devices
):
    pdf = learners.mllib_pipeline(spark, sample_dir).toPandas()
    assert (get_device_ids(pdf, "held_out"), get_device_ids(pdf, "test")) == (
        set(train.index[train.fold == 0]),
        test_devices,
    )
    assert relative_log_loss(pdf, train.target) < min(
        0.95, relative_log_loss(pdf, train.target, "first_round_probability")
    )


def assert_early_stopping(curve, step_col, patience, max_steps):
    curve = curve.sort_values(step_col, ignore_index=True)
    best_step = curve.valid_loss.idxmin()
    assert list(curve[step_col]) == list(
        range(min(best_step + patience + 1, max_steps))
    )
    assert list(curve.index[curve.is_best]) == [best_step]
    assert curve.train_loss.iloc[-1] < curve.train_loss.iloc[0]


def test_boosting_learning_curve_follows_early_stopping(spark, sample_dir, train):
    curves = learners.boosted_early_stopping(spark, sample_dir).toPandas()
    assert set(curves.fold) == set(range(5))
    for _, curve in curves.groupby("fold"):
        assert_early_stopping(curve, "round", curves.patience[0], curves.max_rounds[0])
    assert 0.6 < curves.valid_loss[curves.is_best].mean() / entropy(train.target) < 0.95


def test_net_learning_curve_follows_early_stopping(spark, sample_dir, train):
    curve = learners.net_learning_curve(spark, sample_dir).toPandas()
    assert_early_stopping(curve, "epoch", patience=5, max_steps=20)
    assert set(zip(curve.n_train, curve.n_valid)) == {
        ((train.fold != 0).sum(), (train.fold == 0).sum())
    }
    assert 0.6 < curve.valid_loss.min() / entropy(train.target) < 0.95


def test_both_forests_beat_class_prior_baseline(spark, sample_dir, train):
    scores = (
        learners.pluggable_learner(spark, sample_dir)
        .toPandas()
        .set_index(["learner", "fold"])
        .sort_index()
    )
    for fold, held_out in train.groupby("fold"):
        smoothed_counts = train.target[train.fold != fold].value_counts() + 1
        expected = (
            len(held_out),
            -np.log(
                held_out.target.map(smoothed_counts / smoothed_counts.sum())
            ).mean(),
        )
        assert tuple(scores.loc["class_prior", fold]) == pytest.approx(expected)
    mean_losses = scores.log_loss.groupby("learner").mean()
    assert (
        (mean_losses[["extra_trees", "random_forest"]] / mean_losses["class_prior"])
        .between(0.6, 0.95)
        .all()
    )


def test_feature_ablation(spark, sample_dir, train):
    scores = (
        learners.feature_ablation(spark, sample_dir).toPandas().set_index("feature_set")
    )
    assert scores.n_features.to_dict() == {
        "all": 11,
        "no_codes": 9,
        "no_popularity": 9,
        "no_activity": 4,
    }
    assert set(scores.n_devices) == {len(train)}
    np.testing.assert_allclose(
        scores.loss_increase, scores.log_loss - scores.log_loss["all"]
    )
    assert (scores.log_loss / entropy(train.target)).between(0.6, 0.95).all()


def test_boosted_stumps_match_brute_force(spark, awkward_dir):
    features = (
        run_sql(ACTIVITY_FEATURES_SQL, awkward_dir)
        .to_pandas()
        .sort_values(["split", "device_id"])
    )
    label, classes = pd.factorize(features.target, sort=True)
    expected = brute_force.boosted_stumps(
        features[list(ACTIVITY_FEATURES)].to_numpy(), label, label >= 0, len(classes)
    )
    actual = (
        learners.boosted_stumps(spark, awkward_dir)
        .toPandas()
        .sort_values(["split", "device_id", "class_name"])
    )
    np.testing.assert_allclose(actual.probability, expected.ravel(), rtol=1e-9)


def test_blend_weights_match_numpy_reference(spark, awkward_dir):
    aligned = (
        run_sql(predictions.ALIGNED_PREDICTIONS_SQL, awkward_dir)
        .to_pandas()
        .query("split == 'train'")
    )
    probs = (
        aligned.filter(regex=r"_p\d+$")
        .to_numpy()
        .reshape(len(aligned), len(MODELS), -1)
        .clip(1e-15, 1 - 1e-15)
    )
    true_class_probs = probs[
        np.arange(len(aligned)), :, aligned.target.map(CLASSES.index)
    ] / probs.sum(axis=2)
    actual = (
        predictions.blend_weights(spark, awkward_dir)
        .toPandas()
        .set_index(["iteration", "model"])
    )
    assert len(actual) == 21 * len(MODELS)
    weights = np.full(len(MODELS), 1 / len(MODELS))
    for iteration in range(21):
        blended_probs = true_class_probs @ weights
        np.testing.assert_allclose(
            actual.weight[iteration][list(MODELS)], weights, rtol=1e-9
        )
        np.testing.assert_allclose(
            actual.log_loss[iteration], -np.log(blended_probs).mean(), rtol=1e-9
        )
        weights = (weights * true_class_probs / blended_probs[:, None]).mean(axis=0)
