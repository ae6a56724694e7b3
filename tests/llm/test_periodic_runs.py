"""Test longest common extensions (LCE) and periodic runs against reference implementations, on synthetic texts."""

from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.llm import periodic_runs
from cohortcast.llm.batches import Tokens
from cohortcast.llm.common_extensions import DIFFERENCE_COVER, MODULUS, LceIndex
from cohortcast.llm.periodic_runs import (
    collapse_runs,
    find_periodic_runs,
    detect_runs,
    summarise_runs,
)
from tests.comparison import get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    sort_rows,
    prose,
    make_documents_df,
    collect_texts,
)
from tests.llm.plain_runs import (
    reference_collapse_runs,
    reference_runs,
    reference_run_summary,
    split_words,
)

PERIODIC_ROWS = [
    (20, "a a a a a"),
    (21, "go go go\tgo\ngo go stop"),
    (22, "x y x y x y x y, then p q p q p q p q and r s r s r s r s"),
    (23, "no no no no no no yes " * 4),
    (24, f"{prose(5, 100)} " + f"{prose(6, 700)} " * 5),
    (25, "漢 😀 " * 4 + "a\xa0a\xa0a\xa0a\xa0a\xa0a A a A A a a"),
]


def fibonacci_word(n_steps):
    previous, current = [0], [0, 1]
    for _ in range(n_steps):
        previous, current = current, current + previous
    return current


def assert_runs_match_reference(texts, min_words=6, min_repeats=4):
    words = Tokens.words(pa.array(texts, pa.string()))
    expected = [
        (offset + start, length, period)
        for offset, text in zip(words.bounds, texts)
        for start, length, period in reference_runs(
            split_words(text), min_words, min_repeats
        )
    ]
    assert list(zip(*detect_runs(words, min_words, min_repeats))) == expected


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % MODULUS for a, b in product(DIFFERENCE_COVER, DIFFERENCE_COVER)
    } == set(range(MODULUS))


@pytest.mark.parametrize(
    "symbols",
    [
        [4, 4],
        [0] * 1_000,
        fibonacci_word(14),
        [0, 256, 65_536, 1] * 155,
        [*range(93)] * 9 + [5],
    ],
    ids=["short", "constant", "fibonacci", "zero bytes", "period of whole cycles"],
)
def test_lce_lengths_match_naive_comparison(symbols):
    pairs = np.random.default_rng(0).integers(0, len(symbols), (4_000, 2))
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    expected = [len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs]
    assert LceIndex(np.array(symbols)).lengths(*pairs.T).tolist() == expected


def test_runs_match_reference_for_all_short_texts_over_binary_alphabet():
    assert_runs_match_reference(
        [
            " ".join(words)
            for length in range(13)
            for words in product("ab", repeat=length)
        ]
    )


_PERIODIC_TEXTS = st.tuples(
    st.text("abc", min_size=1, max_size=9), st.integers(1, 9)
).map(lambda pair: pair[0] * pair[1])
_NESTED_PERIODIC_TEXTS = st.tuples(
    st.lists(_PERIODIC_TEXTS, max_size=4), st.integers(1, 5)
).map(lambda pair: "".join(pair[0]) * pair[1])


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(_NESTED_PERIODIC_TEXTS.map(" ".join), min_size=1, max_size=5),
    st.sampled_from([(6, 4), (1, 2), (20, 3)]),
)
def test_nested_and_overlapping_runs_match_reference(texts, thresholds):
    assert_runs_match_reference(texts, *thresholds)


def test_chunked_probe_grid_finds_same_runs(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PROBES_PER_PART", 7)
    assert_runs_match_reference(
        [" ".join(map(str, fibonacci_word(11))), "a " * 90], min_repeats=2
    )


def test_million_identical_words_form_one_run():
    assert list(
        zip(*detect_runs(Tokens.words(pa.array(["la " * 1_000_000])), 6, 4))
    ) == [(0, 1_000_000, 1)]


def test_runs_match_reference_on_edge_case_and_periodic_rows(spark):
    rows = EDGE_CASE_ROWS + PERIODIC_ROWS
    runs_df = find_periodic_runs(
        make_documents_df(spark, rows).selectExpr("*", "1 AS runs", "1 AS longest")
    )
    assert "Exchange" not in get_physical_plan(runs_df)
    expected = [
        (doc_id, *reference_run_summary(split_words(text))) for doc_id, text in rows
    ]
    assert sort_rows(summarise_runs(runs_df).collect()) == sort_rows(expected)

    by_id = {
        row.doc_id: row for row in runs_df.filter("doc_id IN (1, 20, 21, 23)").collect()
    }
    assert [(by_id[doc_id].n_words, by_id[doc_id].runs) for doc_id in (1, 20)] == [
        (0, []),
        (5, []),
    ]
    assert (by_id[21].runs, by_id[21].collapsed, by_id[21].score) == (
        [(0, 6, 1)],
        "go stop",
        "extra",
    )
    assert by_id[23].runs == [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)]
    assert by_id[23].collapsed == "no yes"


def test_collapse_leaves_texts_without_runs_unchanged(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS + PERIODIC_ROWS[1:])
    collapsed_df = collapse_runs(docs)
    expected_collapsed = [
        (
            doc_id,
            reference_collapse_runs(
                split_words(text), reference_runs(split_words(text))
            ),
        )
        for doc_id, text in PERIODIC_ROWS[1:]
    ]
    assert collapsed_df.columns == docs.columns and collect_texts(
        collapsed_df
    ) == sort_rows(EDGE_CASE_ROWS + expected_collapsed)


def test_handles_empty_input_and_rejects_invalid_min_repeats(no_docs):
    assert (
        summarise_runs(find_periodic_runs(no_docs)).collect()
        == collapse_runs(no_docs).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least twice"):
        find_periodic_runs(no_docs, min_repeats=1)
