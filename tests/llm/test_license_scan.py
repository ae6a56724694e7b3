"""Test the license scan against SQL and brute-force matching of blocks to templates, on synthetic documents."""

from itertools import pairwise
from random import Random

import pytest

from cohortcast.llm import license_scan, queries
from cohortcast.llm.license_scan import scan_licenses
from cohortcast.llm.license_templates import LICENSE_NOTICES
from cohortcast.storage import create_small_df
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    write_corpus,
    sort_rows,
    prose,
    run_sql,
    make_documents_df,
)

TEMPLATE_SCHEMA = "label string, family string, text string, is_name boolean"

# (text, expected labels) pairs.
LICENSE_CASES = [
    ("GNU General\n\nPublic -- License", ["gpl"]),
    ("cc by cc by CC-BY, mit license", ["cc-by", "mit"]),
    (
        "general public, public license, gnu general and commit licenses; MİT License",
        [],
    ),
    (f"{prose(7, 62)} GNU General Public License {prose(8, 200)}", ["gpl"]),
    (f"{LONG_TEXT} Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"]),
    ("© 2024. Tous droits réservés.", ["all-rights-reserved"]),
    (LICENSE_NOTICES["gnu"]["lgpl"][0], ["lgpl"]),
    (
        f"{LICENSE_NOTICES['gnu']['agpl'][0].replace('program', 'tool')} {prose(9, 300)} SPDX-License-Identifier: GPL-2.0",
        ["agpl", "gpl"],
    ),
    (
        f"{prose(10, 120)}\n * Redistribution and use in source and compiled forms, with or\n * without modification,"
        " are permitted provided that the following\n * conditions are met:",
        ["bsd"],
    ),
    (
        "Permission is hereby granted to park here, free of charge, to any person with a ticket.",
        [],
    ),
]
LICENSED_ROWS = [(100 + i, text) for i, (text, _) in enumerate(LICENSE_CASES)]


def test_labels_reworded_and_line_wrapped_notices(spark):
    rows = sorted(
        scan_licenses(make_documents_df(spark, LICENSED_ROWS)).documents.collect()
    )
    assert [row.labels for row in rows] == [labels for _, labels in LICENSE_CASES]
    assert rows[1].mentions == [(0, "cc-by"), (2, "cc-by"), (4, "cc-by"), (6, "mit")]
    assert (rows[3].mentions, rows[3].score, rows[2].score) == ([(62, "gpl")], 0.5, 0)
    assert (rows[8].notices, rows[8].score) == ([(120, 141, "bsd", 0.9)], 0.9)


def test_query_matches_sql_on_edge_cases_and_sample_data(spark, sample_docs, tmp_path):
    docs = make_documents_df(
        spark,
        EDGE_CASE_ROWS
        + LICENSED_ROWS * 2
        + [(None, "MIT License"), (6, "Apache License")],
    )
    docs = docs.unionByName(
        sample_docs.select("doc_id", "text"), allowMissingColumns=True
    )
    expected = run_sql(
        queries.LICENSE_LABELS_SQL, documents=docs.select("doc_id", "text")
    )
    assert_same_rows(
        queries.license_labels(spark, write_corpus(tmp_path, documents=docs)), expected
    )


@pytest.mark.parametrize(
    ("min_percent", "max_broadcast_tokens"), [(50, 0), (80, 500_000), (100, 500_000)]
)
def test_candidate_filters_keep_all_matching_blocks(
    spark, monkeypatch, min_percent, max_broadcast_tokens
):
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_TOKENS", max_broadcast_tokens)
    rng, step = Random(min_percent), 11

    def random_words(n_words):
        return rng.choices("abcdefg", [9, 5, 3, 2, 1, 1, 1], k=n_words)

    texts = [random_words(rng.randrange(90)) for _ in range(40)]
    templates = {
        " ".join(words)
        for words in [
            random_words(step + 1),
            ["a", "b", "unseen"],
            *map(random_words, [*range(2, step)] * 3),
        ]
    }
    expected = []
    for doc_id, text in enumerate(texts):
        bigrams = list(pairwise(text))
        for block, template in (
            (block, candidate) for block in range(len(text)) for candidate in templates
        ):
            template_bigrams = set(pairwise(template.split()))
            n_common = len(
                template_bigrams.intersection(
                    bigrams[block * step : (block + 2) * step]
                )
            )
            if 100 * n_common >= min_percent * len(template_bigrams):
                expected.append(
                    (doc_id, block, template, n_common / len(template_bigrams))
                )

    templates_df = create_small_df(
        spark,
        [("x", None, template, False) for template in templates] * 2,
        TEMPLATE_SCHEMA,
    )
    scan = scan_licenses(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        templates_df,
        min_percent,
        min_step=4,
    )
    assert len(expected) > 100
    assert sort_rows(
        scan.blocks.select("doc_id", "block", "template", "containment").collect()
    ) == sort_rows(expected)


def test_plan_has_no_python_udfs_and_scans_texts_once_without_shuffle(
    odd_docs, monkeypatch
):
    materialize, plans = license_scan.materialize, []
    monkeypatch.setattr(
        license_scan,
        "materialize",
        lambda *args: plans.append(get_physical_plan(args[0])) or materialize(*args),
    )
    plans.append(get_physical_plan(scan_licenses(odd_docs).documents))
    assert not [
        node
        for node in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
        if node in "".join(plans)
    ]
    [scan_plan] = [plan for plan in plans if "doc_id:bigint,text:string" in plan]
    assert "BroadcastHashJoin" in scan_plan and "hashpartitioning(pair" not in scan_plan


def test_handles_empty_input_and_invalid_templates(spark, odd_docs, no_docs):
    assert scan_licenses(no_docs).documents.collect() == []
    unlabelled_df = create_small_df(
        spark, [(None, None, "the of", None)], TEMPLATE_SCHEMA
    )
    assert [
        row.labels for row in scan_licenses(odd_docs, unlabelled_df).documents.collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    with pytest.raises(Exception, match="at least two words"):
        scan_licenses(
            odd_docs,
            create_small_df(spark, [("gpl", None, "GPL", True)], TEMPLATE_SCHEMA),
        )
