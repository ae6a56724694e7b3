import codecs

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.llm import queries
from cohortcast.llm.corpus import in_fold
from cohortcast.llm.logistic import fit_logistic, sigmoid
from cohortcast.llm.quality_ranking import (
    fit_from_labels,
    fit_from_preferences,
    labels_to_preferences,
    rank_by_labels,
)
from cohortcast.storage import create_small_df
from tests.llm import plain_models
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    write_corpus,
    sort_rows,
    prose,
    make_documents_df,
)

PAIR_SCHEMA = "winner_id bigint, loser_id bigint"


def test_logistic_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    diffs = rng.normal(size=(20_000, 3))
    signed_diffs = (
        diffs * np.where(rng.random(20_000) < sigmoid(diffs @ weights), 1, -1)[:, None]
    )
    assert fit_logistic(
        signed_diffs, np.ones(20_000), np.zeros(3), 0.1
    ) == pytest.approx(weights, abs=0.07)


def test_predicts_held_out_quality_without_label_leakage(
    spark, sample_docs, sample_labels, tmp_path
):
    is_held_out = in_fold(*queries.QUALITY_HOLD_OUT)
    flipped_labels = sample_labels.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    scores = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=sample_docs, labels=flipped_labels)
    )
    actual = scores.join(sample_labels, "doc_id", "left").toPandas()
    assert (
        len(actual) == sample_docs.count()
        and (actual.predicted == (actual.score >= 0.5)).all()
    )
    assert (actual.predicted == actual.quality)[
        actual.held_out & actual.quality.notna()
    ].mean() > 0.97


def test_graded_preferences_rank_documents_and_quantile_sets_threshold(spark):
    # Synthetic low-quality text: each document has n of its 100 words in uppercase.
    texts = [
        f"{prose(1, 100)[: 6 * (100 - n)]} {prose(2, n).upper()}"
        for n in range(0, 100, 5)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    preferences = create_small_df(
        spark, [(n, n + 3) for n in range(17)] + [(None, 1), (1, 999)], PAIR_SCHEMA
    )
    model = fit_from_preferences(docs, preferences, quantile=0.25)
    assert sorted(
        row.doc_id for row in model.apply(docs).collect() if not row.predicted
    ) == list(range(15, 20))
    long_docs = make_documents_df(
        spark, [(0, LONG_TEXT), (1, f"{LONG_TEXT} {LONG_TEXT.upper()}")]
    )
    clean_strength, noisy_strength = (
        row.strength for row in sorted(model.apply(long_docs).collect())
    )
    assert clean_strength > noisy_strength


def test_labels_yield_bounded_number_of_pairs_with_positive_winners(spark):
    pairs = labels_to_preferences(
        spark.range(3_000).selectExpr("id AS doc_id", "int(id % 3 > 0) AS label")
    ).collect()
    assert 2_500 < len(pairs) <= 3_000 and all(
        winner % 3 and not loser % 3 for winner, loser in pairs
    )


def test_scores_edge_case_rows_and_keeps_all_rows_without_preferences(
    spark, odd_docs, no_docs
):
    labels = create_small_df(
        spark,
        [(1, 0), (2, 0), (6, 1), (6, 1), (7, 0), (7, 1), (None, 1), (4, None)],
        "doc_id bigint, quality int",
    )
    scored = fit_from_labels(odd_docs, labels).apply(odd_docs).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.features == "extra" for row in scored
    )
    assert {(row.strength, row.predicted) for row in scored if not row.text} == {(0, 0)}
    assert {row.predicted for row in scored if row.doc_id == 6} == {1}

    untrained_model = fit_from_preferences(
        odd_docs, create_small_df(spark, [], PAIR_SCHEMA), quantile=0.5
    )
    assert {row.predicted for row in untrained_model.apply(odd_docs).collect()} == {1}
    assert fit_from_labels(no_docs, labels).apply(no_docs).collect() == []


def test_weights_threshold_and_scores_match_reference_implementation(spark):
    # Synthetic low-quality text: uppercase words, prices and repeated words, in increasing amounts.
    texts = [
        f"{prose(n, 60 - n)} {prose(-n, n).upper()} {'$9!! buy buy, É ' * (n % 4)}"
        for n in range(40)
    ]
    texts += [None, "", "one", " ü\t漢字 "]
    pairs = [(n, n + gap) for n in range(30) for gap in (4, 9)] + [(12, 3), (0, 41)]
    docs = make_documents_df(spark, enumerate(texts))
    model = fit_from_preferences(
        docs, create_small_df(spark, pairs, PAIR_SCHEMA), quantile=0.25
    )

    features = np.array([plain_models.quality_features(text) for text in texts])
    scrambled_features = np.array(
        [plain_models.quality_features(text, scrambled=True) for text in texts]
    )
    diffs = np.array(
        [
            features[winner] - negative
            for winner, loser in pairs
            for negative in (features[loser], scrambled_features[winner])
        ]
    )
    weights = plain_models.fit_logistic_regression(
        diffs, np.ones(len(diffs)), np.zeros(features.shape[1]), 0.1
    )
    strengths = features @ weights
    threshold = np.sort(strengths)[10:12].mean()
    assert model.weights == pytest.approx(
        weights, abs=1e-4
    ) and model.threshold == pytest.approx(threshold, abs=1e-3)
    scores = [row.score for row in model.apply(docs).orderBy("doc_id").collect()]
    assert scores == pytest.approx(1 / (1 + np.exp(threshold - strengths)), abs=1e-3)


def test_precomputed_feature_scores_match_text_scores_and_gibberish_ranks_lower(
    spark, sample_docs, sample_labels
):
    ranking = rank_by_labels(
        sample_docs, sample_labels.where(~in_fold(*queries.QUALITY_HOLD_OUT))
    )
    text_scores = ranking.model.apply(sample_docs).select(*ranking.scores.columns)
    assert sort_rows(ranking.scores.collect()) == sort_rows(text_scores.collect())

    high_quality_docs = sample_docs.join(
        sample_labels.where("quality = 1").where(in_fold(*queries.QUALITY_HOLD_OUT)),
        "doc_id",
    )
    # Generate synthetic gibberish by applying ROT13 to high-quality documents whose labels were held out.
    rot13_docs = make_documents_df(
        spark,
        [
            (row.doc_id, codecs.encode(row.text, "rot13"))
            for row in high_quality_docs.collect()
        ],
    )
    original_strengths = dict(ranking.scores.select("doc_id", "strength").collect())
    ranks_lower = [
        row.strength < original_strengths[row.doc_id]
        for row in ranking.model.apply(rot13_docs).collect()
    ]
    assert len(ranks_lower) > 50 and np.mean(ranks_lower) > 0.95
