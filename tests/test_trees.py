"""Test binning, sampling and tree learners against in-memory reference implementations."""

import math
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier

from cohortcast.learners import (
    BoostedTrees,
    Examples,
    RandomForest,
    binning,
    boosting,
    random_forest,
    sampling,
)
from cohortcast.learners.mllib import MllibLearner
from cohortcast.storage import materialize
from tests.toy import CLASSES, FEATURES, probabilities


def get_finite_cuts(bin_edges):
    return [
        feature_edges[np.isfinite(feature_edges)].tolist()
        for feature_edges in bin_edges
    ]


def test_binning_uses_one_bin_per_distinct_value_up_to_max_bins(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 20000, 7, id % 170) AS brand",
        "if(id < 20000, 90007, 90000 + id % 1100) AS model",
        "1000000000 + id % 200 AS total",
    )
    brand_edges, model_edges, total_edges = get_finite_cuts(
        binning.find_bin_edges(df, df.columns, 256)
    )
    assert brand_edges == list(range(169))
    assert (
        len(model_edges) == 255
        and {90_006, 90_007} <= set(model_edges)
        and np.diff(model_edges).max() <= 6
    )
    assert total_edges == list(range(10**9, 10**9 + 199))


@pytest.mark.parametrize(("max_bins", "split_bits"), [(256, 6), (2, 6), (16, 3)])
def test_bin_edges_match_reference_from_exact_value_counts(
    spark, monkeypatch, max_bins, split_bits
):
    monkeypatch.setattr(binning, "SPLIT_BITS", split_bits)
    rng, n_rows = np.random.default_rng(0), 60_000
    columns = {
        "smooth": rng.normal(size=n_rows),
        "neighbouring_doubles": 1 + rng.integers(0, 40_000, n_rows) * 2.0**-52,
        "squared_counts": np.floor(rng.pareto(0.3, n_rows)) ** 2,
        "a_third_alike": np.where(
            rng.random(n_rows) < 1 / 3, 0.5, rng.normal(0.5, 1e-9, n_rows)
        ),
        "extremes": rng.choice(
            [-np.inf, -1e308, -0.0, 0.0, 5e-324, 1e308, np.inf], n_rows
        ),
        "constant": np.full(n_rows, -1.0),
    }
    bin_edges = binning.find_bin_edges(
        spark.createDataFrame(pa.table(columns)).repartition(4), list(columns), max_bins
    )
    for feature_edges, (name, column) in zip(bin_edges, columns.items()):
        values, counts = np.unique(column, return_counts=True)
        expected = values[binning.find_bin_end_indices(counts, max_bins)]
        assert len(expected) == min(len(values), max_bins) - 1, name
        assert feature_edges.tolist() == [
            *expected,
            *[np.inf] * (len(feature_edges) - len(expected)),
        ], name


def test_find_bin_edges_handles_empty_input_and_rejects_nan(spark):
    assert binning.find_bin_edges(spark.range(0), ["id"], 4).tolist() == [[np.inf]]
    with pytest.raises(Exception, match="holds a null or NaN"):
        binning.find_bin_edges(
            spark.range(1).selectExpr("double('nan') AS id"), ["id"], 4
        )


def make_hashes_for_quantiles(quantiles):
    """Return row hashes and a seed array (seed 1) whose uniform draws equal the given quantiles."""
    return (np.array(quantiles) * 2**53).astype(np.uint64) << np.uint64(11), np.array(
        [1], np.uint64
    )


@pytest.mark.parametrize("copies", [1, 2, 128, 129, 1_500])
def test_subsample_counts_match_binomial_inverse_cdf(copies):
    pmf = (Fraction(math.comb(copies, k) * 4**k, 5**copies) for k in range(copies + 1))
    cdf = np.array(list(accumulate(pmf)), float)
    quantiles = [1e-12, *np.arange(1, 997) / 997, 1 - 1e-9]
    [sample_counts] = sampling.draw_subsample_counts(
        np.full(len(quantiles), float(copies)),
        *make_hashes_for_quantiles(quantiles),
        0.8,
    )
    assert sample_counts.tolist() == cdf.searchsorted(quantiles, "right").tolist()


@pytest.mark.parametrize("copies", [1, 3, 2_000])
def test_bootstrap_counts_match_poisson_inverse_cdf(copies):
    pmf = [
        math.exp(k * math.log(copies) - copies - math.lgamma(k + 1))
        for k in range(2 * copies + 40)
    ]
    quantiles = [1e-12, *np.arange(1, 997) / 997, 1 - 1e-7]
    [sample_counts] = sampling.draw_bootstrap_counts(
        np.full(len(quantiles), float(copies)), *make_hashes_for_quantiles(quantiles)
    )
    assert (
        sample_counts.tolist()
        == np.cumsum(pmf).searchsorted(quantiles, "right").tolist()
    )


def test_trees_subsample_rows_independently_at_requested_rate():
    rng = np.random.default_rng(1)
    hashes = rng.integers(-(2**63), 2**63, 50_000)
    seeds = rng.integers(0, 2**64, 2, dtype=np.uint64)
    sample_counts = sampling.draw_subsample_counts(np.ones(50_000), hashes, seeds, 0.8)
    assert [
        *sample_counts.mean(axis=1),
        sample_counts.prod(axis=0).mean(),
    ] == pytest.approx([0.8, 0.8, 0.64], abs=0.01)


@pytest.mark.parametrize("copies", [5, 1_000, 10**9])
def test_subsample_counts_have_binomial_mean_and_variance_across_trees(copies):
    seeds = np.random.default_rng(1).integers(0, 2**64, 20_000, dtype=np.uint64)
    sample_counts = sampling.draw_subsample_counts(
        np.array([float(copies)]), np.array([0x1234567890ABCDE1]), seeds, 0.8
    )
    assert (sample_counts.mean(), sample_counts.var()) == pytest.approx(
        (0.8 * copies, 0.16 * copies), rel=0.04
    )
    assert (
        sampling.draw_subsample_counts(
            np.array([float(copies)]), np.array([7]), seeds, 1.0
        )
        == copies
    ).all()


def test_forest_splits_minimize_gini_impurity_on_bootstrap_sample(examples):
    learner = RandomForest(n_trees=3, depth=4, min_leaf_rows=15, feature_share=0.7)
    [fit] = learner.fit(examples, [0]).fits
    binned_df, bin_edges = binning.build_binned_examples(
        examples.labelled(), FEATURES, [0], learner.max_bins
    )
    train_pdf = binned_df.where("fold = 1").toPandas()
    values = bin_edges[np.arange(len(FEATURES)), np.stack(train_pdf.inputs)]

    def compute_weighted_gini(*child_weights):
        class_counts = [
            np.bincount(train_pdf.class_code, weights, len(CLASSES))
            for weights in child_weights
        ]
        too_small = min(map(sum, class_counts)) < learner.min_leaf_rows
        return (
            np.inf
            if too_small
            else sum(
                counts.sum() * (1 - ((counts / counts.sum()) ** 2).sum())
                for counts in class_counts
            )
        )

    def split_node(weights, feature, threshold):
        return weights * (values[:, feature] <= threshold), weights * (
            values[:, feature] > threshold
        )

    for tree in range(learner.n_trees):
        seed = learner.sample_seed(0, tree)
        nodes = list(
            sampling.draw_bootstrap_counts(
                train_pdf.weight.values, train_pdf.row_hash.values, seed
            )
        )
        assert 340 < nodes[0].sum() < 460 and (nodes[0] == 0).any()
        for level in range(learner.depth):
            parents = zip(nodes, learner.candidates(0, tree, level, len(FEATURES)))
            nodes = []
            for node_index, (weights, candidates) in enumerate(parents, 2**level - 1):
                min_impurity = min(
                    compute_weighted_gini(*split_node(weights, feature, edge))
                    for feature in candidates
                    for edge in bin_edges[feature]
                )
                nodes += split_node(
                    weights,
                    fit["feature"][tree, node_index],
                    fit["threshold"][tree, node_index],
                )
                assert len(candidates) == 2 and compute_weighted_gini(
                    *nodes[-2:]
                ) == pytest.approx(min_impurity)
        for weights, leaf_probabilities in zip(nodes, fit["leaf"][tree]):
            np.testing.assert_allclose(
                leaf_probabilities * weights.sum(),
                np.bincount(train_pdf.class_code, weights, len(CLASSES)),
            )


@pytest.mark.parametrize("is_mllib", [False, True])
def test_forest_predictions_are_independent_of_parallelism(
    spark, cores, monkeypatch, is_mllib
):
    learner = (
        MllibLearner(RandomForestClassifier(numTrees=5))
        if is_mllib
        else RandomForest(n_trees=5)
    )
    df = spark.range(80_000).selectExpr(
        "id", *(f"pmod(hash(id, {k}), 1000) AS x{k}" for k in range(5)), "0 AS fold"
    )
    df = materialize(
        df.selectExpr("*", "string((x0 + x1 + pmod(hash(id), 500)) div 900) AS target")
    )
    examples = Examples(
        df, ["id"], [f"x{k}" for k in range(5)], ["0", "1", "2"], n_folds=1
    )
    results = []
    for n_cores, trees_per_group in ((2, 100), (7, 3)):
        cores(n_cores)
        monkeypatch.setattr(random_forest, "TREES_PER_GROUP", trees_per_group)
        results.append(
            probabilities(
                learner.fit(replace(examples, rows=df.repartition(n_cores))).predict(df)
            )
        )
    np.testing.assert_array_equal(*results)
    assert results[0].max(axis=1).mean() > 0.6


@pytest.mark.parametrize("level", [0, 1])
def test_boosting_histograms_match_row_by_row_sums(level):
    rng = np.random.default_rng(0)
    settings = BoostedTrees(depth=2)
    bins = rng.integers(0, 5, (4, 200), np.int16)
    grad_hess = rng.random((2, 3, 200)) - [[[0.5]], [[0]]]
    trees, columns, row_seeds = settings._draw(0, 0, 3, 4)
    trees.threshold[:, 0] = 1
    expected = {}
    for tree, row in np.ndindex(3, 200):
        histogram = expected.setdefault(
            (tree, int(level and bins[0, row] > 1)), np.zeros((2, 2, 5))
        )
        histogram[:, [0, 1], bins[columns[tree], row]] += grad_hess[:, tree, row, None]
    work_item = boosting._FitWorkItem(0, np.zeros(3), [], trees, columns, row_seeds)
    actual = boosting._build_histograms(
        boosting._PassState(settings, 5, {0: work_item}, level, False),
        work_item,
        bins,
        *grad_hess,
    )
    np.testing.assert_equal(dict(actual), expected)
