"""Encode texts to token ids using a vocabulary file from the ``tokenizers`` library.

Most tokenizers never merge a word with both the preceding whitespace and the previous word, or with the punctuation
that follows it. Texts are therefore split into pieces at these boundaries, and each distinct piece is tokenized once
per worker and cached. This produces the same ids several times faster.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortcast import storage
from cohortcast.llm.batches import (
    Tokens,
    to_binary_array,
    lengths_to_offsets,
    hash_values,
    ranges,
    get_byte_buffers,
)
from cohortcast.session import ship_library

MAX_CACHE_BYTES = 40 << 20

_ASCII_SPACES = list(b" \t\n\v\f\r")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_LETTERS = list(string.ascii_letters.encode())
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_PUNCTUATION = list(b'!"#$%&()*+,-./')

# Piecewise encoding is enabled only if it gives the same ids as whole-text encoding on these texts.
_PROBE_TEXTS = [
    "It's one of the  best in\n\n New York,\tisn't it?  \n    x = 12 345\r\nand so on ",
    " À la  fin . . .",
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a vocabulary file (a few megabytes) so that executors do not need a local copy."""
    ship_library(spark)
    uri = f"file://{os.path.abspath(path)}" if os.path.exists(path) else path
    return spark.sparkContext.broadcast(storage.read_bytes(spark, uri).decode())


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Return the worker's encoder for a vocabulary file's content. It is reused across tasks, along with its cache."""
    return Encoder(definition)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1

        # Texts are split before a byte pair that starts a word, and between the bytes of a pair that ends one. Added
        # tokens are never split, and the whitespace before them stays attached to the preceding text.
        self._opening = np.zeros((256, 256), bool)
        self._opening[_ASCII_SPACES, 0x21:] = True
        self._opening[:, _SPACE_LEAD_BYTES] = False
        self._closing = np.zeros((256, 256), bool)
        self._closing[np.ix_(_LETTERS, _PUNCTUATION)] = True
        for token in self._tokenizer.get_added_tokens_decoder().values():
            token_bytes = list(token.content.encode())
            self._opening[:, token_bytes[0]] = False
            self._opening[token_bytes[:-1], token_bytes[1:]] = self._closing[
                token_bytes[:-1], token_bytes[1:]
            ] = False
        self._spelling = self._find_spelling()
        self._forget()
        probes = pa.array(_PROBE_TEXTS)
        self._piecewise = np.array_equal(
            self._by_pieces(probes)[0], self._whole(probes)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts, with ``end_id`` appended to each, and the per-text offsets."""
        ids, offsets = self._by_pieces(texts) if self._piecewise else self._whole(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode_each(self._text_ids, texts)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _piece_ids(self, piece: str) -> list[int]:
        """Encode a piece. Plain words skip normalization and pre-tokenization, which cost twice the model call."""
        if self._spelling and _PLAIN_WORD.fullmatch(piece):
            return [
                token.id
                for token in self._model.tokenize(piece.translate(self._spelling))
            ]
        return self._text_ids(piece)

    def _find_spelling(self) -> list[str] | None:
        """Build a table that translates spaces and Latin letters to model input, if preprocessing is per character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            _PLAIN_WORD.fullmatch(token.content) for token in added_tokens
        ):
            return None

        def preprocess(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        translation_table = [
            "".join(preprocess(chr(code_point))) for code_point in range(0x100)
        ]
        probe_words = _LATIN_LETTERS, f" {_LATIN_LETTERS}"
        return (
            translation_table
            if all(
                preprocess(word) == [word.translate(translation_table)]
                for word in probe_words
            )
            else None
        )

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = self._cut(texts)
        cache_indices = self._remember(pieces.distinct)
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return pieces.expand(
            self._ids[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def _cut(self, texts: pa.Array) -> Tokens:
        data, text_offsets = get_byte_buffers(texts)
        candidates = 1 + np.flatnonzero(data[1:-1] <= max(_PUNCTUATION))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            self._opening[data[candidates], data[candidates + 1]]
            | self._closing[data[candidates - 1], data[candidates]]
        )
        # The last byte of a text never starts a word, regardless of how the next text begins.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(to_binary_array(data, piece_offsets))
        return Tokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(piece_offsets, text_offsets),
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and inserting any cache misses."""
        if self._pieces.nbytes > MAX_CACHE_BYTES:
            self._forget()
        hashes = hash_values(pieces)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._sorted_hashes, hashes[order])
        cache_indices = np.empty(len(pieces), np.int64)
        cache_indices[order] = self._sorted_places[slots]
        is_miss = pc.not_equal(self._pieces.take(cache_indices), pieces).to_numpy(
            zero_copy_only=False
        )[order]
        miss_indices = order[is_miss]
        cache_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))

        ids, offsets = _encode_each(
            self._piece_ids, pieces.take(miss_indices).cast(pa.string())
        )
        self._sorted_hashes = np.insert(
            self._sorted_hashes, slots[is_miss], hashes[miss_indices]
        )
        self._sorted_places = np.insert(
            self._sorted_places, slots[is_miss], cache_indices[miss_indices]
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(miss_indices)])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _forget(self) -> None:
        """Reset the cache to the empty piece, a sentinel with the maximum hash that keeps every search in bounds."""
        self._pieces = pa.array([b""])
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(2, np.int64)
        self._sorted_hashes = np.array([np.iinfo(np.uint64).max])
        self._sorted_places = np.zeros(1, np.int32)


def _encode_each(
    encode_fn: Callable[[str], list[int]], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = list(map(encode_fn, texts.to_numpy(zero_copy_only=False)))
    return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
        list(map(len, encoded))
    )
