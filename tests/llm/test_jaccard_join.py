import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.llm import jaccard_join as join_module
from cohortcast.llm import queries
from cohortcast.llm.components import connected_components
from cohortcast.llm.jaccard_join import drop_near_duplicates, jaccard_join
from cohortcast.llm.jaccard_tiles import bitmap_signatures, overlap_upper_bounds
from cohortcast.llm.shingles import shingle_sets
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    prose,
    run_sql,
    make_documents_df,
    collect_texts,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_clusters(rows):
    sets = [shingles(text) for _, text in rows]
    clusters = [{row} for row in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_common = len(sets[a] & sets[b])
        if (
            n_common
            and 100 * n_common >= 75 * (len(sets[a]) + len(sets[b]) - n_common)
            and clusters[a] is not clusters[b]
        ):
            merged = clusters[a] | clusters[b]
            for row in merged:
                clusters[row] = merged
    component_ids = [
        min((rows[row][0] for row in cluster if rows[row][0] is not None), default=None)
        for cluster in clusters
    ]
    return sort_rows(
        (doc_id, len(shingle_set), component_id)
        for (doc_id, _), shingle_set, component_id in zip(rows, sets, component_ids)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = [
            f"new{rng.randrange(5)}"
        ] * rng.randint(0, 2)
    return " ".join(words)


@pytest.fixture(scope="module")
def hard_rows():
    """Return rows with near-threshold clusters, a chain, a shared passage, band-boundary sizes and an exact tie."""
    rng = Random(0)
    tokens = [f"w{i}" for i in range(400)]
    texts = [
        apply_random_edits(rng, prose(10 + i % 3, 68), rng.randint(0, 4))
        for i in range(240)
    ]
    texts += [" ".join(tokens[start : start + 60]) for start in range(100, 300, 6)]
    texts += [
        f"{prose(20, 80)} {prose(100 + suffix_length, suffix_length)}"
        for suffix_length in range(5, 45)
    ]
    texts += [" ".join(tokens[:n_words]) for n_words in (10, 12, 52, 68, 90)]
    texts += [
        "ONE",
        "É a",
        "é a",
        "a b c d",
        "a b c d e",
        f"start {LONG_TEXT}",
        prose(1, 79),
    ]
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts, 100)]


@pytest.mark.parametrize("texts_per_block", [128, 5])
def test_clusters_match_brute_force(spark, hard_rows, spark_settings, texts_per_block):
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result = jaccard_join(
            make_documents_df(spark, hard_rows), texts_per_block=texts_per_block
        )
        assert sort_rows(
            result.classes.drop("original_id").collect()
        ) == brute_force_clusters(hard_rows)
    sets = {doc_id: shingles(text) for doc_id, text in hard_rows if text}
    links = result.links.collect()
    assert 0 < len(links) < 5 * len(hard_rows)
    for a, b, n_common, n_union in links:
        assert (n_common, n_union) == (
            len(sets[a] & sets[b]),
            len(sets[a] | sets[b]),
        ) and 4 * n_common >= 3 * n_union


@pytest.mark.parametrize("texts_per_block", [128, 20])
def test_every_link_is_listed_once_and_counted(spark, hard_rows, texts_per_block):
    sets = {text or "": shingles(text) for _, text in hard_rows}
    ids_by_text = {
        text: [doc_id for doc_id, doc_text in hard_rows if (doc_text or "") == text]
        for text in sets
    }
    n_links = {
        text: len(ids_by_text[text]) - 1 if shingle_set else 0
        for text, shingle_set in sets.items()
    }
    pairs = []
    for a, b in combinations(sets, 2):
        n_common = len(sets[a] & sets[b])
        n_union = len(sets[a]) + len(sets[b]) - n_common
        if n_common and 100 * n_common >= 75 * n_union:
            canonical_ids = (
                min(set(ids_by_text[text]) - {None}, default=None) for text in (a, b)
            )
            pairs.append(
                (
                    *sorted(
                        canonical_ids, key=lambda doc_id: (doc_id is not None, doc_id)
                    ),
                    n_common,
                    n_union,
                )
            )
            n_links[a] += len(ids_by_text[b])
            n_links[b] += len(ids_by_text[a])

    result = jaccard_join(
        make_documents_df(spark, hard_rows),
        texts_per_block=texts_per_block,
        every_link=True,
    )
    assert len(pairs) > 300 and sort_rows(result.links.collect()) == sort_rows(pairs)
    expected = sort_rows((doc_id, n_links[text or ""]) for doc_id, text in hard_rows)
    assert sort_rows(result.classes.select("doc_id", "n_links").collect()) == expected


def test_query_matches_sql(spark, sample_dir, sample_docs):
    expected = run_sql(queries.NEAR_DUPLICATE_CLASSES_SQL, documents=sample_docs)
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


def test_deduplication_keeps_one_full_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_texts(deduplicated_df) == sort_rows(
        row for row in set(EDGE_CASE_ROWS) if row[0] != 7
    )


@pytest.mark.parametrize("every_link", [False, True])
def test_empty_input_returns_no_clusters(no_docs, every_link):
    result = jaccard_join(no_docs, every_link=every_link)
    assert result.classes.collect() == result.links.collect() == []


def test_large_cluster_and_shared_passage_skip_block_pair_comparisons(
    spark, monkeypatch
):
    texts = [f"{prose(1, 100)} copy{i}" for i in range(1_000)]
    texts += [f"{prose(2, 100)} {prose(seed, 22)}" for seed in range(10, 1_010)]
    remaining_tiles = join_module._remaining_tiles
    captured_tiles = []
    monkeypatch.setattr(
        join_module,
        "_remaining_tiles",
        lambda *args: captured_tiles.append(remaining_tiles(*args)),
    )
    result = jaccard_join(make_documents_df(spark, enumerate(texts)))
    assert captured_tiles == [None] and result.links.count() < 1_100
    assert sorted(row.component_id for row in result.classes.collect()) == [
        0
    ] * 1_000 + list(range(1_000, 2_000))


def test_bitmap_signatures_bound_overlap_and_prune_unrelated_sets():
    rng = Random(1)
    texts = [
        apply_random_edits(rng, prose(1, 200), n_edits) for n_edits in range(40)
    ] + [prose(2, 200)]
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    sizes = np.diff(offsets)
    signatures = bitmap_signatures(hashes, sizes, 1024)
    upper_bounds = overlap_upper_bounds(signatures, signatures[0], sizes + sizes[0])
    assert all(
        bound >= len(shingles(text) & shingles(texts[0]))
        for bound, text in zip(upper_bounds, texts)
    )
    assert upper_bounds[-1] < sizes[0] / 2


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = spark.range(1, 300).selectExpr("id AS a", "if(id < 60, id - 1, 1000) AS b")
    component_sizes = connected_components(edges).groupBy("component").count()
    assert sorted(size for _, size in component_sizes.collect()) == [60, 241]
