"""Tests for tokenization, range coding, token files and sequence packing. The corrupt blocks are synthetic."""

from dataclasses import replace
from itertools import accumulate, groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cohortcast.llm import queries, range_coder
from cohortcast.llm.hilbert import hilbert_keys
from cohortcast.llm.packing import assemble_sequences, pack_documents
from cohortcast.llm.token_files import read_token_files, write_token_files
from cohortcast.llm.tokenizing import Encoder, load_encoder, resolve_tokenizer_path
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    checksum,
    sort_rows,
    prose,
    make_documents_df,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0 　'.,-<#1aZéİΣß́漢😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def libraries():
    return {
        name: Tokenizer.from_file(resolve_tokenizer_path(name))
        for name in (WORDS, BYTES)
    }


def reference_token_ids(tokenizer, text, eos_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def numbers(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=10,
        max_size=20,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(libraries, name, texts):
    ids, offsets = load_encoder(Path(resolve_tokenizer_path(name)).read_text()).encode(
        pa.array(texts), 2
    )
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(libraries[name], text, 2) for text in texts
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_text_ending_is_encoded_independently_of_next_text(libraries, name):
    endings = [
        "end" + "".join(pair) for pair in product(["", *" \t\n\v\f\r."], repeat=2)
    ]
    texts = [
        text
        for pair in product(endings, ["next", ", next", " next", "\n", ""])
        for text in pair
    ]
    ids, offsets = load_encoder(Path(resolve_tokenizer_path(name)).read_text()).encode(
        pa.array(texts), 2
    )
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(libraries[name], text, 2) for text in texts
    ]


def test_falls_back_to_full_text_encoding_for_incompatible_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One, two.\nThree"
    assert Encoder(tokenizer.to_str()).encode(pa.array([text]), 2)[
        0
    ].tolist() == reference_token_ids(tokenizer, text, 2)


_random = np.random.default_rng(0)
SEQUENCES = {
    "empty": [],
    "one id": [7],
    "constant": [5] * 3_000,
    "uniform": _random.integers(0, 200_000, 90_000),
    "skewed": _random.zipf(1.3, 20_001) % 50_000,
    "surprise after a long run": [1] * 511 + [2, 3] + [1] * 600,
    "largest ids": [range_coder.MAX_ID, 0, 2**16] * 5,
}


@pytest.mark.parametrize("name", SEQUENCES)
def test_range_coder_round_trip(name):
    ids = np.array(SEQUENCES[name], np.uint32)
    np.testing.assert_array_equal(
        range_coder.decode(*range_coder.encode(ids, block_tokens=512)), ids
    )


@pytest.mark.parametrize(
    ("cycle", "max_bits"),
    [
        (_random.permutation(50), 0.7),
        (np.ravel([(a, 99) for a in range(25)]), 1.2),
        (_random.zipf(2, 8_192) % 99, 2.7),
    ],
    ids=["order 1", "order 2", "order 0"],
)
def test_each_context_order_improves_compression(cycle, max_bits):
    """With only lower-order context models, these sequences would need 5.6, 2.3 and 6.6 bits per token."""
    _, blocks = range_coder.encode(np.resize(cycle, 8_192))
    assert 8 * sum(len(block.payload) for block in blocks) / 8_192 < max_bits


def test_blocks_decode_independently_and_corruption_is_detected():
    ids = SEQUENCES["skewed"][:1_000]
    alphabet, blocks = range_coder.encode(ids, block_tokens=128)
    np.testing.assert_array_equal(
        range_coder.decode(alphabet, blocks[3:4]), ids[384:512]
    )
    payload = blocks[1].payload
    one_bit_flipped = payload[:9] + bytes([payload[9] ^ 4]) + payload[10:]
    for corrupt_payload in (
        one_bit_flipped,
        b"\xff" * len(payload),
        payload[:8],
        payload[:7],
    ):
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode(
                alphabet, [blocks[0], replace(blocks[1], payload=corrupt_payload)]
            )


def test_token_files_store_edge_case_rows_in_id_order_and_detect_missing_file(
    spark, libraries, odd_docs, many_partitions, tmp_path
):
    write_token_files(
        odd_docs,
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        2,
        block_tokens=256,
        segment_tokens=100,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = (
        (doc_id, reference_token_ids(libraries[WORDS], text, 2))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert sort_rows((row.doc_id, numbers(row.ids)) for row in actual) == sort_rows(
        expected
    )

    with pytest.raises(Exception, match="already exists"):
        write_token_files(odd_docs, str(tmp_path), resolve_tokenizer_path(WORDS), 2)
    max(tmp_path.glob("segments/part-*")).unlink()
    with pytest.raises(ValueError, match="do not match its manifest"):
        read_token_files(spark, str(tmp_path))


def test_round_trip_query_matches_reference_tokenizer(
    spark, libraries, sample_dir, sample_docs
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_docs.select("doc_id", "text").collect()):
        ids = reference_token_ids(libraries[WORDS], text, 2)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(queries.token_file_round_trip(spark, sample_dir).collect()) == expected
    )


def test_empty_table_produces_no_tokens(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), resolve_tokenizer_path(WORDS), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_documents(no_docs, resolve_tokenizer_path(BYTES), 1).collect() == []


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_every_token_is_packed_exactly_once_without_gaps(
    spark, libraries, sample_dir, sample_docs, many_partitions
):
    tokens_by_doc = {
        doc_id: reference_token_ids(libraries[BYTES], text, 1)
        for doc_id, text in sample_docs.select("doc_id", "text").collect()
    }
    position = 0
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == checksum(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }


def test_packing_edge_case_rows_is_independent_of_partitioning(libraries, odd_docs):
    eos_id, pad_id = 70_000, 70_001
    pieces, repartitioned_pieces = (
        pack_documents(docs, resolve_tokenizer_path(BYTES), eos_id, 500)
        for docs in (odd_docs, odd_docs.repartition(5))
    )
    assert sort_rows(pieces.collect()) == sort_rows(repartitioned_pieces.collect())
    sequences = sorted(assemble_sequences(pieces, pad_id, 500).collect())
    assert {len(row.ids) for row in sequences} == {4 * 500}
    assert all(sum(row.lengths) == row.n_tokens for row in sequences)
    token_stream = np.array([token for row in sequences for token in numbers(row.ids)])
    *documents, padding = np.split(
        token_stream, np.flatnonzero(token_stream == eos_id) + 1
    )
    expected = sorted(
        reference_token_ids(libraries[BYTES], text, eos_id)
        for _, text in EDGE_CASE_ROWS
    )
    assert sorted(tokens.tolist() for tokens in documents) == expected
    assert set(padding) == {pad_id}


def test_packing_clusters_similar_documents(spark):
    topic_generators = [
        lambda seed: prose(seed, 400),
        lambda seed: " ".join(map(str, range(seed, 400))),
        lambda seed: "漢字, " * seed,
    ]
    docs = make_documents_df(
        spark, [(seed, topic_generators[seed % 3](seed)) for seed in range(30, 120)]
    )
    pieces = sorted(
        pack_documents(docs, resolve_tokenizer_path(BYTES), 1)
        .select("sequence_id", "offset", "doc_id")
        .collect()
    )
    assert len(list(groupby(doc_id % 3 for _, _, doc_id in pieces))) < 10
