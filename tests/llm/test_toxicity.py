"""Toxicity model tests. All abusive sentences are synthetic test data."""

import math
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortcast.llm import queries
from cohortcast.llm.abuse_grammar import STAGES, Role, Word, clause_automaton
from cohortcast.llm.corpus import in_fold
from cohortcast.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from cohortcast.storage import create_small_df
from tests.llm import plain_models
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    prose,
    make_documents_df,
    collect_texts,
)


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("You are an idiot", 3),
        ("idiot you", 3),
        ("what a stupid rule", 1),
        ("she said you are an idiot", 0.75),
        ('she said "fine" and you are an idiot', 3),
        ("you are not an idiot", 0.3),
        ("not now, idiot", 1),
        ("I told you.\nIdiot", 1),
        ("I’ll hurt you", 4),
        ("I will never hurt you", 0.4),
        ("he wrote I will kill you", 1),
        ("that will hurt", 0),
        ("did I hurt you?", 0),
        ("you are an 1d10t", 3),
        ("you are not stuuupid", 0.3),
        ("I will k1ll you", 4),
        ("you need a looser fit in size 1007", 0),
        ("Take out the trash.", 0),
        ("You are trash", 3),
        ("We will beat you at chess.", 0),
        ("I will kill them all.", 4),
        ("I will\nkill you.", 4),
        ("Thank you\nIdiot", 1),
    ],
)
def test_clause_weight_depends_on_speaker_and_target(text, weight):
    [[_, log_total, _, _]], _, _ = ToxicityModel().measure(pa.array([text]))
    assert log_total == pytest.approx(math.log1p(weight))


def test_compiled_automaton_matches_stages_run_sequentially():
    rng = Random(0)
    for _ in range(500):
        roles = rng.choices(list(Role), k=12)
        words = [Word(role) for role in roles]
        total_weight = 0.0
        for stage in STAGES:
            state = stage.start
            for i, word in enumerate(words):
                state, words[i], weight = stage.arc(state, word)
                total_weight += weight
        assert clause_automaton().weigh(roles) == pytest.approx(total_weight)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, sample_docs, sample_labels
):
    scores = queries.toxicity_scores(spark, sample_dir)
    held_out = scores.where("held_out").join(sample_labels, "doc_id").toPandas()
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.7

    corrupted_labels = sample_labels.withColumn(
        "toxic",
        F.when(in_fold(*queries.TOXICITY_HOLD_OUT), 1).otherwise(F.col("toxic")),
    )
    retrained_scores = queries.train_toxicity_model(
        sample_docs.repartition(3), corrupted_labels
    ).apply(sample_docs)
    expected = dict(scores.select("doc_id", "score").collect())
    assert dict(retrained_scores.select("doc_id", "score").collect()) == pytest.approx(
        expected
    )


def test_learns_new_insults_but_ignores_other_words_in_near_duplicates(spark):
    toxic_texts = [
        f"{prose(seed, 30)} zorblat {prose(-seed, 9)} zorblat" for seed in range(1, 21)
    ]
    near_duplicates = [
        f"{prose(50, 200)} daffodil zorblat zorblat copy{i}" for i in range(100)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(prose(seed, 40) for seed in range(100, 300)),
    ]
    labels = [(doc_id, int(doc_id < 120)) for doc_id in range(len(texts))] + [
        (None, 1),
        (0, None),
        (200, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, enumerate(texts)),
        create_small_df(spark, labels, "doc_id bigint, toxic int"),
    )
    assert (model.insults, model.insult_stems) == (["zorblat"], [])


def test_keeps_edge_case_rows_and_detects_threat_at_end_of_long_text(
    spark, odd_docs, no_docs
):
    labels = create_small_df(
        spark, [(1, 1), (2, 0), (6, 0), (6, 0)], "doc_id bigint, toxic int"
    )
    model = fit_toxicity(odd_docs, labels)
    assert model == fit_toxicity(no_docs, labels) == ToxicityModel()
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT}. We will hurt you. I will kill you.")],
    )
    scored = model.apply(docs).collect()
    assert all(0 < row.score < 1 for row in scored)
    [threat] = [row for row in scored if row.predicted]
    assert (threat.doc_id, threat.n_clauses, threat.worst_clause) == (
        8,
        2,
        "we will hurt you .",
    )
    filtered_df = drop_toxic(docs, model)
    assert (
        collect_texts(filtered_df) == sort_rows(EDGE_CASE_ROWS)
        and filtered_df.dtypes == docs.dtypes
    )
    assert model.apply(no_docs).collect() == []


def test_insults_coefficients_and_scores_match_reference_implementation(spark):
    abusive_phrases = [
        "You are a zorblat.",
        "What a zorblat!",
        "I will hurt you, zorblat.",
        "You grumwit{}!",
    ]
    benign_phrases = [
        "She said you are an idiot.",
        "You are not stupid.",
        "Take out the trash.",
        "",
        "",
        "",
    ]
    toxic_texts = [
        f"{prose(seed, 27)} {abusive_phrases[seed % 4].format(chr(97 + seed % 23))}"
        for seed in range(1, 81)
    ]
    clean_texts = [
        f"{prose(seed, 27 + seed % 3 * 9)} {benign_phrases[seed % 6]}"
        for seed in range(100, 500)
    ]
    texts = [*toxic_texts, toxic_texts[0], toxic_texts[0], *clean_texts]
    labels = [1] * 82 + [0] * 400
    docs = make_documents_df(spark, enumerate(texts))
    model = fit_toxicity(
        docs, create_small_df(spark, enumerate(labels), "doc_id bigint, toxic int")
    )

    lexicon, coefficients, scores = plain_models.fit_toxicity_model(texts, labels)
    assert "zorblat " in lexicon and any(entry.startswith("grum") for entry in lexicon)
    assert (
        sorted([*(f"{word} " for word in model.insults), *model.insult_stems])
        == lexicon
    )
    assert model.coefficients == pytest.approx(coefficients, abs=1e-4)
    assert [
        row.score for row in model.apply(docs).orderBy("doc_id").collect()
    ] == pytest.approx(scores, abs=1e-4)
