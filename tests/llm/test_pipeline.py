"""Corpus pipeline tests. The insult, benchmark passage and email address are synthetic test data."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortcast.llm.tokenizing import resolve_tokenizer_path
from cohortcast.storage import materialize, create_small_df
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    write_corpus,
    sort_rows,
    prose,
    make_documents_df,
    collect_texts,
)

PASSAGE = prose(40, 30)
INJECTED_ROWS = [
    # The toxic document has the lowest id in its near-duplicate group. It is filtered out before
    # deduplication, so its clean near-duplicate must be retained.
    (20, f"{prose(41, 90)} You worthless idiot"),
    (21, prose(41, 90)),
    (22, f"{prose(41, 90)} more"),
    (23, f"{prose(42, 50)} {PASSAGE}"),
    (24, "Write to nobody@mail.example today"),
]
EXPECTED_OUTPUT_ROWS = [
    *{row for row in EDGE_CASE_ROWS if row[0] != 7},
    INJECTED_ROWS[1],
    (24, "Write to [EMAIL] today"),
]


def write_pipeline_inputs(spark, corpus_dir, docs):
    labels = create_small_df(
        spark,
        [(20, 1, 1), (6, 1, 0), (None, None, None)],
        "doc_id bigint, quality int, toxic int",
    )
    benchmark = create_small_df(
        spark, [(1, PASSAGE), (None, None)], "item_id bigint, text string"
    )
    return write_corpus(corpus_dir, documents=docs, labels=labels, benchmark=benchmark)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_pipeline_inputs(
        spark,
        tmp_path_factory.mktemp("corpus"),
        make_documents_df(spark, EDGE_CASE_ROWS + INJECTED_ROWS),
    )


def test_each_stage_preserves_schema_and_produces_expected_rows(spark, folder):
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs = output_df
    assert dropped_ids == [[20], [6, 7, 22], [23], []]
    assert collect_texts(
        docs.filter("n_chars <=> length(text) AND score = 'extra'")
    ) == sort_rows(EXPECTED_OUTPUT_ROWS)
    assert corpus_pipeline.pack(spark, docs, folder).filter("start = 0").count() == len(
        EXPECTED_OUTPUT_ROWS
    )


def test_packed_token_ids_decode_to_retained_texts(spark, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenized_docs = []
    for piece in sorted(
        corpus_pipeline.run(spark, folder).collect(),
        key=lambda row: (row.sequence_id, row.offset),
    ):
        if piece.start == 0:
            tokenized_docs.append((piece.doc_id, []))
        tokenized_docs[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    decoded = (
        (doc_id, tokenizer.decode(ids[:-1], skip_special_tokens=False))
        for doc_id, ids in tokenized_docs
    )
    assert sort_rows(decoded) == sort_rows(
        (doc_id, text or "") for doc_id, text in EXPECTED_OUTPUT_ROWS
    )


def test_cli_does_not_overwrite_existing_table(spark, folder, monkeypatch):
    documents_path = f"{folder}/documents.parquet"
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", folder, documents_path])
    with pytest.raises(FileExistsError):
        corpus_pipeline.main()
    assert collect_texts(spark.read.parquet(documents_path)) == sort_rows(
        EDGE_CASE_ROWS + INJECTED_ROWS
    )


def test_empty_corpus_produces_empty_output(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_pipeline_inputs(spark, tmp_path, no_docs)
        ).collect()
        == []
    )
