from random import Random

import pytest

from cohortcast.llm import queries
from cohortcast.llm.corpus import read_table
from cohortcast.llm.decontamination import drop_contaminated, find_contamination
from cohortcast.storage import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    write_corpus,
    sort_rows,
    prose,
    run_sql,
    make_documents_df,
    collect_texts,
)

PASSAGE = prose(40, 20)


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string").selectExpr(
        "*", "1 AS words", "2 AS window"
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_query_matches_sql_on_edge_cases_and_varied_item_lengths(
    spark, spark_settings, tmp_path, broadcast_limit
):
    rng = Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice("abAÉ") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [
        (length + 100 * variant, random_text(length))
        for length in range(2, 16)
        for variant in range(3)
    ]
    items += [
        (1, "ONE!"),
        (9, PASSAGE),
        (10, PASSAGE),
        (10, PASSAGE),
        (None, prose(3, 14)),
        (20, None),
        (21, "..."),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n_words, random_text(n_words)) for n_words in range(150)),
        (8, f"{LONG_TEXT} {PASSAGE.upper()}"),
    ]
    rows += [
        (9, " ".join(PASSAGE.split()[:12])),
        (10, " ".join(PASSAGE.split()[7:])),
        (11, f"{PASSAGE} x {PASSAGE}"),
    ]
    docs = make_documents_df(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    expected = run_sql(
        queries.BENCHMARK_CONTAMINATION_SQL,
        documents=docs.select("doc_id", "text"),
        benchmark=benchmark.select("item_id", "text"),
    )
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        corpus_dir = write_corpus(tmp_path, documents=docs, benchmark=benchmark)
        assert_same_rows(queries.benchmark_contamination(spark, corpus_dir), expected)


def test_query_matches_sql_on_sample_data(spark, sample_dir, sample_docs):
    benchmark = read_table(spark, sample_dir, "benchmark")
    expected = run_sql(
        queries.BENCHMARK_CONTAMINATION_SQL, documents=sample_docs, benchmark=benchmark
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_drops_rows_with_at_least_five_percent_overlap_regardless_of_doc_id(spark):
    contaminated = [(6, PASSAGE), (None, PASSAGE), (20, f"{prose(41, 380)} {PASSAGE}")]
    clean = [*EDGE_CASE_ROWS, (21, f"{prose(41, 381)} {PASSAGE}")]
    docs = make_documents_df(spark, contaminated + clean)
    decontaminated_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, PASSAGE)])
    )
    assert (
        collect_texts(decontaminated_df) == sort_rows(clean)
        and decontaminated_df.dtypes == docs.dtypes
    )


def test_merges_spans_and_handles_empty_tables(spark, no_docs):
    docs = make_documents_df(spark, [(1, f"x {PASSAGE} y z {PASSAGE}")])
    benchmark = make_benchmark_df(spark, [(7, PASSAGE)])
    assert find_contamination(docs, benchmark).collect() == [
        (1, 43, 40, [(1, 21), (23, 43)], [7], True)
    ]
    assert find_contamination(docs, benchmark.filter("false")).collect() == [
        (1, 43, 0, [], [], False)
    ]
    assert find_contamination(no_docs, benchmark).collect() == []
