"""Learner tests on a small synthetic dataset whose label depends on two of its three features."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from cohortcast.learners import (
    BoostedStumps,
    BoostedTrees,
    ClassFrequencies,
    ExtraTrees,
    RandomForest,
    array_model,
    boosting,
    cross_validate,
    extra_trees,
    load_model,
    passes,
)
from cohortcast.learners.mllib import MllibLearner, Perceptron
from cohortcast.learners.stopping import Progress
from cohortcast.operators.metrics import log_loss
from cohortcast.storage import ScratchTable
from tests import brute_force
from tests.toy import (
    CLASSES,
    FEATURES,
    FOLD,
    LABEL,
    N_LABELLED,
    N_ROWS,
    NET,
    VALUES,
    compute_log_loss,
    probabilities,
)

BOOSTER = BoostedTrees(
    depth=2, rate=0.6, max_rounds=3, patience=None, feature_share=0.7
)
LEARNERS = {
    "boosted": BOOSTER,
    "stumps": BoostedStumps(n_rounds=3, rate=0.6),
    "extra_trees": ExtraTrees(n_trees=8, depth=3, feature_share=0.7),
    "random_forest": RandomForest(n_trees=8, depth=3, feature_share=0.7, max_bins=16),
    "net": NET,
    "perceptron": Perceptron(hidden_layers=(6,), max_iterations=15),
    "frequencies": ClassFrequencies(by=["kind", "size"]),
}


@pytest.mark.parametrize("name", [*LEARNERS, "own_estimator"])
def test_cross_validation_learns_without_leakage_and_model_round_trips(
    spark, examples, tmp_path, name
):
    learner = LEARNERS.get(name) or MllibLearner(LogisticRegression(maxIter=8), seed=3)
    model, predictions = cross_validate(learner, examples)
    cv_probs = probabilities(predictions)
    assert cv_probs.shape == (N_ROWS, len(CLASSES)) and cv_probs.min() >= 0
    np.testing.assert_allclose(cv_probs.sum(axis=1), 1)
    assert compute_log_loss(cv_probs, FOLD >= 0) < 0.75 * math.log(3)

    # Relabelling fold 0 and repartitioning must not change the predictions for fold 0.
    relabelled_df = examples.rows.withColumn(
        "target", F.expr("if(fold = 0, 'a', target)")
    ).repartition(5)
    refitted = learner.fit(replace(examples, rows=relabelled_df), [0])
    refitted_probs = probabilities(refitted.predict(examples.rows))
    np.testing.assert_allclose(
        refitted_probs[FOLD == 0], cv_probs[FOLD == 0], atol=1e-4
    )

    unrelated_file = tmp_path / "fits" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("mine")
    model.save(spark, str(tmp_path))
    assert unrelated_file.read_text() == "mine"
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.classes, list(loaded.curve)) == (CLASSES, list(model.curve))
    np.testing.assert_allclose(
        probabilities(loaded.predict(examples.rows.repartition(3))),
        cv_probs,
        rtol=0,
        atol=1e-12,
    )
    with pytest.raises(ValueError, match="lacks these features: size"):
        loaded.predict(examples.rows.drop("size"))


@pytest.mark.parametrize(
    "columns", [slice(None), slice(1, 2)], ids=["all features", "one feature"]
)
def test_boosted_trees_match_brute_force(examples, columns):
    learner = replace(
        BOOSTER,
        depth=3,
        row_share=1,
        feature_share=1,
        l1_penalty=0.5,
        min_split_gain=0.3,
        min_child_weight=3,
    )
    model = learner.fit(examples.using(FEATURES[columns]), [0])
    expected = brute_force.boosted_trees(
        VALUES[:, columns], LABEL, FOLD == 1, len(CLASSES), learner
    )
    np.testing.assert_allclose(
        probabilities(model.predict(examples.rows)), expected, atol=1e-5
    )
    last_point = model.curve[-1]
    assert (last_point.step, last_point.n_train, last_point.n_valid) == (2, 400, 400)
    assert (last_point.train_loss, last_point.valid_loss) == pytest.approx(
        (compute_log_loss(expected, FOLD == 1), compute_log_loss(expected, FOLD == 0))
    )


def test_materializing_margins_does_not_change_predictions(examples, monkeypatch):
    expected = probabilities(cross_validate(BOOSTER, examples)[1])
    monkeypatch.setattr(boosting, "STORING_STEPS_PER_TASK", 0)
    monkeypatch.setattr(boosting, "STORING_STEPS_PER_MARGIN", 0)
    writes = []
    monkeypatch.setattr(
        boosting,
        "ScratchTable",
        lambda *args: writes.append(args) or ScratchTable(*args),
    )
    np.testing.assert_allclose(
        probabilities(cross_validate(BOOSTER, examples)[1]), expected, atol=1e-6
    )
    assert len(writes) == 1


def test_early_stopped_booster_predicts_with_best_round(examples):
    overfitting_learner = replace(
        BOOSTER,
        depth=3,
        rate=1.5,
        max_rounds=50,
        patience=2,
        min_child_weight=0.01,
        feature_share=1,
    )
    model = overfitting_learner.fit(examples, [0])
    [best] = [point for point in model.curve if point.is_best]
    assert (model.rounds_used, model.rounds_run) == ([best.step + 1], [best.step + 3])
    held_out_df = examples.rows.filter("fold = 0")
    for scorer, point in (
        (model, best),
        (model.first_rounds(1), model.curve[0]),
        (model.first_rounds(99), model.curve[-1]),
    ):
        assert log_loss(
            scorer.predict(held_out_df), "target", CLASSES
        ).first().log_loss == pytest.approx(point.valid_loss, rel=1e-5)


@pytest.mark.parametrize(
    ("losses", "patience", "last_step", "best_step"),
    [
        ([0.9, 0.7, 0.8, 0.7, 0.1], 2, 3, 1),
        ([0.9, 0.8, 0.7], 1, 2, 2),
        ([0.1, 0.2, 0.3], None, 2, 0),
    ],
)
def test_only_strictly_lower_loss_resets_patience(
    losses, patience, last_step, best_step
):
    tracker = Progress("model", 0, patience)
    for loss in losses:
        if not tracker.stalled:
            tracker.record(np.array([[1, 1], [0, loss], [0, 0]]))
    assert tracker.curve[-1].step == last_step
    assert [point.step for point in tracker.curve if point.is_best] == [best_step]


@pytest.mark.parametrize("n_rows", [3, N_LABELLED])
def test_stumps_match_brute_force_across_partitions_and_batches(
    examples, spark_settings, monkeypatch, n_rows
):
    monkeypatch.setattr(passes, "MIN_ROWS_PER_TASK", 1)
    # The copied column ties with the original on every split, but differs on the unlabelled rows,
    # so the tie-break must pick the original.
    df = examples.rows.selectExpr("*", f"if(id < {n_rows}, kind, 0) AS copy")
    df = df.withColumn("target", F.expr(f"if(id < {n_rows}, target, NULL)"))
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        model = BoostedStumps(n_rounds=3).fit(
            replace(examples, rows=df, features=[*FEATURES, "copy"])
        )
    expected = brute_force.boosted_stumps(
        VALUES, LABEL, np.arange(N_ROWS) < n_rows, len(CLASSES), n_rounds=3
    )
    np.testing.assert_allclose(probabilities(model.predict(df)), expected, rtol=1e-9)


def test_extra_tree_leaves_store_class_frequencies_and_respect_min_leaf_rows(examples):
    [fit] = ExtraTrees(n_trees=4, depth=4, min_leaf_rows=20).fit(examples, [0]).fits
    for feature, threshold, leaf_probs in zip(
        fit["feature"], fit["threshold"], fit["leaf"]
    ):
        labels_by_leaf = {}
        for values, label in zip(VALUES[FOLD == 1], LABEL[FOLD == 1]):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(values[feature[node]] > threshold[node])
            labels_by_leaf.setdefault(node - len(feature), []).append(label)
        assert len(labels_by_leaf) > 1
        for leaf, labels in labels_by_leaf.items():
            assert len(labels) >= 20
            np.testing.assert_allclose(
                leaf_probs[leaf],
                np.bincount(labels, minlength=len(CLASSES)) / len(labels),
            )


def test_extra_trees_are_unchanged_by_batched_training_and_scoring(
    examples, monkeypatch
):
    learner = replace(LEARNERS["extra_trees"], n_trees=4, depth=2)
    expected = probabilities(cross_validate(learner, examples)[1])
    monkeypatch.setattr(extra_trees, "TREES_PER_GROUP", 6)
    monkeypatch.setattr(array_model, "MAX_BROADCAST_BYTES", 1)
    np.testing.assert_allclose(
        probabilities(cross_validate(learner, examples)[1]), expected, rtol=1e-12
    )


@pytest.mark.parametrize("name", ["boosted", "stumps", "random_forest"])
def test_cache_eviction_between_passes_does_not_change_model(
    spark, examples, monkeypatch, name
):
    monkeypatch.setattr(boosting, "STORING_STEPS_PER_TASK", 0)
    monkeypatch.setattr(boosting, "STORING_STEPS_PER_MARGIN", 0)
    baseline = LEARNERS[name].fit(examples, [0])
    jsc = spark.sparkContext._jsc
    original_reduce = passes.TrainingTable.reduce
    evicted_counts = []

    def evict_cache_and_reduce(*args, **kwargs):
        for rdd_info in jsc.sc().getRDDStorageInfo():
            jsc.sc().env().blockManager().master().removeRdd(rdd_info.id(), True)
            evicted_counts.append(rdd_info.numCachedPartitions())
        return original_reduce(*args, **kwargs)

    monkeypatch.setattr(passes.TrainingTable, "reduce", evict_cache_and_reduce)
    np.testing.assert_equal(LEARNERS[name].fit(examples, [0]).fits, baseline.fits)
    assert sum(evicted_counts) > 0


def test_multilevel_reduce_recovers_from_task_failures(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)

    def sum_by_remainder(divisor, batches):
        for batch in batches:
            yield from (
                ((number % divisor,), number) for number in batch["id"].to_pylist()
            )
        assert (
            TaskContext.get().attemptNumber() > 0 or TaskContext.get().partitionId() % 5
        ), "the executor was lost"

    with passes.TrainingTable(spark.range(100, numPartitions=10), 10) as table:
        totals = table.reduce(
            2, sum_by_remainder, np.add, lambda divisor, key, total: total / divisor
        )
    assert totals == {(0,): 1225, (1,): 1250}


def test_two_feature_booster_batches_rounds_without_changing_trees(
    examples, monkeypatch
):
    learner = BoostedTrees(depth=3, rate=1.0, max_rounds=12, patience=2)
    two_feature_examples = examples.using(FEATURES[:2])
    original_reduce = passes.TrainingTable.reduce
    map_funcs = []
    monkeypatch.setattr(
        passes.TrainingTable,
        "reduce",
        lambda *args: map_funcs.append(args[2]) or original_reduce(*args),
    )
    monkeypatch.setattr(boosting, "ROUNDS_PER_TASK", 5)
    batched_model = learner.fit(two_feature_examples, [0, 1])
    assert (
        sum(func.__module__ == boosting.__name__ for func in map_funcs)
        <= 3
        < max(batched_model.rounds_run)
    )

    monkeypatch.setattr(boosting, "MAX_COUNT_MARGINS", 0)
    per_round_model = learner.fit(two_feature_examples, [0, 1])
    np.testing.assert_allclose(
        np.array(batched_model.curve), np.array(per_round_model.curve), rtol=1e-12
    )
    np.testing.assert_equal(batched_model.fits, per_round_model.fits)


def test_step_function_scoring_matches_tree_scoring(examples):
    model = BoostedTrees(depth=3, rate=0.3, max_rounds=30, patience=None).fit(
        examples.using(FEATURES[:2]), [0]
    )
    [fit] = model.fits
    assert len(boosting._build_step_functions(fit, 2)) == 2
    margins = fit["start"][:, None].astype(float)
    for trees in boosting._iter_used_rounds(fit):
        margins = margins + trees.leaf_values(1.5 * VALUES.T[:2])
    scaled_df = examples.rows.withColumns(
        {name: 1.5 * F.col(name) for name in FEATURES[:2]}
    )
    expected = np.exp(margins) / np.exp(margins).sum(axis=0)
    np.testing.assert_allclose(
        probabilities(model.predict(scaled_df)), expected.T, rtol=1e-12
    )


def test_booster_checkpoint_interval_grows_geometrically(examples):
    learner = BoostedTrees(depth=1, max_rounds=80, patience=None)
    stages = learner.fit_in_stages(examples.using(FEATURES[:2]), [0], 10, min_growth=1)
    assert [model.rounds_run for model in stages] == [[10], [20], [40], [80]]
