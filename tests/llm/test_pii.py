"""Test PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import re
from itertools import product
from pydoc_data.topics import topics
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.llm import queries
from cohortcast.llm.crf import WINDOW, ChainCrf, Sequences
from cohortcast.llm.pii import default_tagger, find_pii, fit_tagger, redact_pii
from cohortcast.llm.pii_examples import generate_labelled_lines
from cohortcast.llm.pii_patterns import find_pattern_spans
from cohortcast.storage import create_small_df
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    collect_texts,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(map(int, str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_linear_time_search_matches_reference_regexes():
    rng, seen_kinds = Random(0), set()
    fragments = [
        *"@.._+- ()a1",
        "é",
        "😀",
        "٣",
        "0",
        "25",
        "255",
        "256",
        "0007",
        "1.2.",
        "a@b.c",
        "4111 1111",
        "+49 30",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        assert find_pattern_spans(text) == reference_spans(text), text
        seen_kinds |= {span.kind for span in find_pattern_spans(text)}
    assert seen_kinds == REFERENCE_RULES.keys()


def test_long_alphanumeric_runs_are_searched_in_linear_time():
    text = f"{'a' * 500_000} {'1' * 500_000} {'0' * 500_000}1.2.3.4 x@y.example"
    assert [span.kind for span in find_pattern_spans(text)] == ["email", "ip"]


def test_viterbi_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    crf = ChainCrf(rng.normal(size=(len(WINDOW), 7, 3)) / 3, rng.normal(size=(3, 3)))
    sequences = Sequences(
        rng.integers(0, 6, (4, 2)), rng.integers(0, 4, lengths.sum()), lengths
    )
    best_labels = []
    label_marginals = []
    transition_counts = np.zeros((3, 3))
    for emissions in filter(len, np.split(crf.emissions(sequences), lengths.cumsum())):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        scores = emissions[np.arange(len(emissions)), paths].sum(axis=1)
        scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_probs = np.exp(scores) / np.exp(scores).sum()
        best_labels += paths[scores.argmax()].tolist()
        label_marginals += [np.bincount(labels, path_probs) for labels in paths.T]
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])
    assert crf.decode(sequences).tolist() == best_labels
    for actual, expected in zip(
        crf.marginals(sequences), (label_marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_default_tagger_has_high_precision_and_recall_on_held_out_lines():
    lines = generate_labelled_lines(600, seed=1)
    predictions = default_tagger().spans(pa.array([text for text, _ in lines]))
    n_correct = sum(
        len(set(predicted) & set(spans))
        for predicted, (_, spans) in zip(predictions, lines)
    )
    assert n_correct > 0.95 * sum(map(len, predictions)) and n_correct > 0.95 * sum(
        len(spans) for _, spans in lines
    )


@pytest.mark.parametrize(
    ("line", "tagged"),
    [
        # The key, name and date are synthetic test data.
        (
            "API_KEY=made_up_7fQ2zLw0Xb5nRt8KcV3mYh6D",
            [("secret", "made_up_7fQ2zLw0Xb5nRt8KcV3mYh6D")],
        ),
        ("For details contact Maria Gonzalez today", [("name", "Maria Gonzalez")]),
        ("The applicant was born on 4 May 1971", [("birth_date", "4 May 1971")]),
        ("See **PEP 572** for the rules, and call f(x, sep=None, end=12).", []),
    ],
)
def test_default_tagger_generalizes_beyond_training_templates(line, tagged):
    [spans] = default_tagger().spans(pa.array([line]))
    assert [(kind, line[start:end]) for kind, start, end in spans] == tagged


def test_default_tagger_has_few_false_positives_on_python_docs():
    python_docs = list(topics.values())
    n_spans = sum(map(len, default_tagger().spans(pa.array(python_docs))))
    assert n_spans < sum(len(text.split()) for text in python_docs) / 2_000


def test_redaction_replaces_only_pii(spark, no_docs):
    expected_by_text = {
        "😀 Please ask Dr. Quella Varn about it.": "😀 Please ask Dr. [NAME] about it.",
        "She lives at 12 Marrow Lane, and was born on 04/11/1971.": (
            "She lives at [ADDRESS], and was born on [BIRTH_DATE]."
        ),
        "You can call (555) 010-0199 today\nor +1 (555) 010-0199.": "You can call [LOCAL_PHONE] today\nor [PHONE].",
        'Set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" first': 'Set token = "[SECRET]" first',
        "Pay with 4111 1111 1111 1111 from 192.0.2.1@mail.example": "Pay with [CARD] from [EMAIL]",
        "Version 2.0 came out on 2021-03-04, see page 12.": "Version 2.0 came out on 2021-03-04, see page 12.",
        f"{LONG_TEXT} nobody@mail.example": f"{LONG_TEXT} [EMAIL]",
    }
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *enumerate(expected_by_text)])
    redacted_df = redact_pii(docs)
    assert collect_texts(redacted_df) == sort_rows(
        [*EDGE_CASE_ROWS, *enumerate(expected_by_text.values())]
    )
    assert redacted_df.dtypes == docs.dtypes
    assert redact_pii(no_docs).collect() == []


def test_fit_tagger_learns_new_entity_type_from_dataframe(spark, odd_docs):
    examples = [
        (f"badge Q-{number} is here", [("badge", 6, 11)]) for number in range(100, 120)
    ]
    examples += [(None, None), ("is here", None)]
    schema = "text string, spans array<struct<kind string, start bigint, end bigint>>"
    tagger, untrained_tagger = (
        fit_tagger(create_small_df(spark, rows, schema)) for rows in (examples, [])
    )
    assert tagger.spans(pa.array(["x\nbadge Z-987 is lost"])) == [[("badge", 8, 13)]]
    assert [row.spans for row in find_pii(odd_docs, untrained_tagger).collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)


def test_query_returns_every_pattern_span(spark, sample_dir, sample_docs):
    rows = (
        queries.personal_data_spans(spark, sample_dir)
        .join(sample_docs, "doc_id")
        .collect()
    )
    assert len(rows) == sample_docs.count()
    for row in rows:
        spans = sorted(reference_spans(row.text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            [span[0] for span in spans].count(kind) for kind in REFERENCE_RULES
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_RULES
        ] == serialized_spans
        assert not row.spans or re.search("[0-9@]", row.text)
