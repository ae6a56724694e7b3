import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from cohortcast.llm import divergence, queries
from cohortcast.llm.divergence import CHARACTER_CLASSES, apply_rules, fit_references
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    write_corpus,
    sort_rows,
    prose,
    run_sql,
    make_documents_df,
    collect_texts,
)

# Synthetic low-quality texts.
JUNK_TEXTS = [
    prose(30, 200).upper(),
    prose(31, 200).replace(" ", "$$$ "),
    " | ".join(word for word in prose(32, 400).split() if len(word) > 3),
]


@pytest.fixture(scope="module")
def references(spark):
    english_df, other_lang_df = (
        make_documents_df(spark, [(0, text)])
        for text in (prose(5, 3_000), prose(6, 3_000).replace(" the ", " el "))
    )
    return fit_references(
        english_df.union(other_lang_df.withColumn("lang", F.lit(None))),
        words_per_language=5,
    )


def distance(left, right):
    terms = (
        p * math.log2(2 * p / (a + b))
        for a, b in zip(left, right, strict=True)
        for p in (a, b)
        if p > 0
    )
    return math.sqrt(sum(terms) / 2)


def test_text_counts_match_sql(spark, sample_docs, tmp_path):
    repetitive_rows = [
        (10, "a b\n\n \na b\na b \nA b\n \na b"),
        (11, "a a a a"),
        (12, "a a a"),
        (13, "x y z x y z q " * 20),
    ]
    boundary_rows = [
        (14, f"{prose(7, 25)} {prose(8, 50)} {prose(7, 25)}"),
        (15, prose(9, 50)),
        (16, prose(9, 49)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *repetitive_rows,
        *boundary_rows,
        (17, "<#*$%&|> " * 30_000),
        *sample_docs.select("doc_id", "text").collect(),
    ]
    docs = make_documents_df(spark, rows)
    result_df = queries.divergence_verdicts(
        spark, write_corpus(tmp_path, documents=docs)
    )
    expected = run_sql(queries.TEXT_COUNTS_SQL, documents=docs.select("doc_id", "text"))
    assert_same_rows(
        result_df.filter("NOT (base_failed AND kept)").select(*expected.schema.names),
        expected,
    )
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_physical_plan(result_df)
    ]


def test_distinguishes_windows_with_hash_collisions(spark, references, monkeypatch):
    monkeypatch.setattr(divergence, "_POSITION_BITS", 60)
    docs = make_documents_df(
        spark,
        enumerate(
            [
                prose(1, 200),
                f"{prose(2, 30)} {prose(3, 90)} {prose(2, 30)}",
                "a a a a b",
            ]
        ),
    )
    expected = run_sql(queries.TEXT_COUNTS_SQL, documents=docs.select("doc_id", "text"))
    assert_same_rows(
        apply_rules(docs, references).select(*expected.schema.names), expected
    )


@pytest.mark.parametrize("n_pools", [4096, 2])
def test_references_match_naive_counts_for_short_and_long_words(
    spark, monkeypatch, n_pools
):
    monkeypatch.setattr(divergence, "_N_POOLS", n_pools)
    texts = {
        "xx": f"{prose(5, 900)} {'Which, however, ' * 70} который",
        "und": f"{prose(6, 30)} {'который ' * 9}",
    }
    fitted = fit_references(
        make_documents_df(spark, [(1, texts["xx"]), (7, texts["und"])]),
        words_per_language=3,
    )
    counts = {
        lang: Counter(word.strip(".,").lower() for word in text.split())
        for lang, text in texts.items()
    }
    common_words = sorted(
        {
            word
            for lang_counts in counts.values()
            for word in sorted(
                lang_counts, key=lambda word: (-lang_counts[word], word)
            )[:3]
        }
    )
    assert fitted.common_words == common_words and {"however", "который"} < set(
        common_words
    )
    for lang, text in texts.items():
        assert fitted.word_shares[lang] == [
            counts[lang][word] / counts[lang].total() for word in common_words
        ]
        class_shares = [
            len(regex.findall(pattern, text)) / len(text)
            for pattern in CHARACTER_CLASSES.values()
        ]
        assert fitted.class_shares[lang] == [*class_shares, 0]


def test_distances_match_jensen_shannon_definition_and_flag_junk(spark, references):
    assert references.common_words == ["a", "and", "el", "of", "the", "to"]
    texts = [
        prose(33, 200),
        prose(34, 60).replace(" the ", " El, "),
        prose(35, 900).replace(" the ", " el ", 30),
        *JUNK_TEXTS,
    ]
    rows = sorted(
        apply_rules(make_documents_df(spark, enumerate(texts)), references).collect(),
        key=lambda row: row.doc_id,
    )
    assert [row.kept for row in rows] == [True] * 3 + [False] * 3 and not any(
        row.base_failed for row in rows
    )
    assert [row.nearest_lang for row in rows[:2]] == ["xx", "und"]
    for row in rows:
        word_counts = Counter(word.strip(".,").lower() for word in row.text.split())
        word_shares = [
            word_counts[word] / word_counts.total() for word in references.common_words
        ]
        class_shares = [
            len(regex.findall(pattern, row.text)) / len(row.text)
            for pattern in CHARACTER_CLASSES.values()
        ]
        candidates = []
        for mixture_langs in ([row.nearest_lang], ["xx", "und"]):
            ref_word_shares = np.mean(
                [references.word_shares[lang] for lang in mixture_langs], axis=0
            )
            ref_class_shares = np.mean(
                [references.class_shares[lang] for lang in mixture_langs], axis=0
            )
            word_distance = distance(
                [*word_shares, 1 - sum(word_shares)],
                [*ref_word_shares, 1 - sum(ref_word_shares)],
            )
            candidates.append(
                (
                    word_distance,
                    distance(
                        [*class_shares, max(1 - sum(class_shares), 0)], ref_class_shares
                    ),
                )
            )
        assert row.word_distance == pytest.approx(min(candidates)[0])
        assert (
            pytest.approx((row.word_distance, row.class_distance), abs=1e-7)
            in candidates
        )


def test_mislabelled_junk_is_excluded_from_references(spark):
    docs = make_documents_df(
        spark,
        [(7, JUNK_TEXTS[2])] * 40
        + [(100 + seed, prose(seed, 100)) for seed in range(200)],
    )
    fitted = fit_references(docs, words_per_language=5)
    result_df = apply_rules(docs, fitted)
    assert list(fitted.word_shares) == ["xx"] and "from_json" not in get_physical_plan(
        result_df
    )
    assert {row.doc_id for row in result_df.filter("NOT kept").collect()} == {7}


def test_applies_only_base_rules_without_references(odd_docs, no_docs, references):
    result_df = apply_rules(odd_docs, fit_references(no_docs))
    assert collect_texts(result_df.filter("kept")) == sort_rows(
        row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 50
    )
    assert result_df.select("words", "row", "word_distance").distinct().collect() == [
        ("extra", "extra", None)
    ]
    assert apply_rules(no_docs, references).collect() == []
