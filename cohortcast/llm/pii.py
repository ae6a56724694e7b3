"""Detect and redact personally identifiable information (PII).

Emails, IP addresses, card numbers and international phone numbers are matched with regular expressions. Names, street
addresses, dates of birth, local phone numbers, ID numbers and secrets have no fixed format, so they are tagged by a
conditional random field (CRF). The CRF treats each line as a sequence of word shapes, such as ``Xx`` or ``3d-4d``,
with trailing punctuation and a few cue words as additional features.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import Tokens, annotate, lengths_to_offsets
from cohortcast.llm.crf import ChainCrf, Sequences, fit_crf
from cohortcast.llm.pii_examples import PLACEHOLDER_VALUES, generate_labelled_lines
from cohortcast.llm.pii_patterns import Span, find_pattern_spans

# Context words that signal PII, grouped by class. The class is used as a feature, not the word itself.
CUE_WORDS = {
    **{
        name: words.lower().replace(".", "")
        for name, words in PLACEHOLDER_VALUES.items()
    },
    "naming": "name named surname",
    "referral": "contact",
    "greeting": "dear hello hi",
    "signing": "signed regards sincerely",
    "birth": "born birth birthday dob geboren née nacido nacida",
    "phone": "call phone tel telephone mobile cell fax telefon téléphone teléfono",
    "identity": "ssn passport account iban",
    "dwelling": "address lives resides",
    "bearer": "bearer",
}

# An equals sign ends a word, so that key=value is split into two tokens.
_WORD = re.compile(r"[^\x20\x09-\x0D=]+=?|=")
_STRIP_CHARS = "\"'`“”‘’«»()[]{}<>.,;:!?*#$%&="
_TRAILING_PUNCTUATION = list(".,:;=)\"'")
_SPANS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, by_pattern boolean>>"
)


@dataclass(frozen=True)
class PiiTagger:
    """CRF tagger. Label 0 is non-PII and label n is ``kinds[n - 1]``. ``values`` maps attribute values to ids."""

    kinds: Sequence[str]
    values: Mapping[str, int]
    crf: ChainCrf

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's PII spans: runs of words in a line that share a label, with outer punctuation trimmed."""
        lines, text_offsets = _tokenize_lines(texts)
        labels = self.crf.decode(_encode_sequences(lines, self.values))
        run_offsets = np.union1d(
            np.flatnonzero(labels[1:] != labels[:-1]) + 1, lines.bounds
        )
        pii_runs = np.flatnonzero(labels[run_offsets[:-1]])
        rows = np.searchsorted(text_offsets, run_offsets[pii_runs], side="right") - 1

        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, row_runs in groupby(zip(rows, pii_runs), key=lambda pair: pair[0]):
            text = texts[row].as_py()
            word_spans = [word.span() for word in _WORD.finditer(text)]
            for _, run in row_runs:
                first = run_offsets[run] - text_offsets[row]
                last = run_offsets[run + 1] - 1 - text_offsets[row]
                start, end = _trim_span(text, word_spans[first][0], word_spans[last][1])
                if start < end:
                    spans_by_row[row].append(
                        Span(self.kinds[labels[run_offsets[run]] - 1], start, end)
                    )
        return spans_by_row


def fit_tagger(examples: DataFrame, max_examples: int = 20_000) -> PiiTagger:
    """Train a tagger on a labelled DataFrame of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_examples`` rows are sampled deterministically by text hash. Null text and null spans are treated as
    empty.
    """
    sampled_rows = (
        examples.select("text", "spans")
        .orderBy(F.xxhash64("text"), "text", "spans")
        .take(max_examples)
    )
    return _fit(
        [
            (
                text or "",
                [Span(span.kind, span.start, span.end) for span in spans or ()],
            )
            for text, spans in sampled_rows
        ]
    )


@cache
def default_tagger() -> PiiTagger:
    """Return the tagger trained on the built-in synthetic examples."""
    return _fit(generate_labelled_lines())


def find_pii(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Add a ``spans`` column with each span's ``kind``, ``start`` and ``end`` in code points, and ``by_pattern`` flag.

    All pattern spans are included; a tagger span is dropped if a pattern span contains it. Spans may overlap. They are
    sorted by start, with ties ordered email, ip, card, phone, then tagger spans. Null or empty text has no spans, and
    long texts are not truncated. Rows are processed independently, so duplicates get identical results and empty input
    gives empty output. An existing ``spans`` column is overwritten.
    """
    tagger = tagger or default_tagger()
    return annotate(
        docs, f"spans {_SPANS_SCHEMA}", lambda texts: [_find_all_spans(texts, tagger)]
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Replace each span that :func:`find_pii` detects in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Texts without PII, including nulls, and all other
    columns are unchanged.
    """
    tagger = tagger or default_tagger()

    def redact_batch(texts: pa.Array) -> list:
        spans_by_row = _find_all_spans(texts, tagger)
        return [
            [
                _redact_text(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(spans_by_row)
            ]
        ]

    redacted_df = annotate(
        docs.select(F.struct("*").alias("row"), "text"), "redacted string", redact_batch
    )
    return redacted_df.select(
        F.col("row").withField("text", F.coalesce("redacted", "text")).alias("row")
    ).select("row.*")


def _find_all_spans(
    texts: pa.Array, tagger: PiiTagger
) -> list[list[tuple[str, int, int, bool]]]:
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    spans_by_row = []
    for row, tagger_spans in enumerate(tagger.spans(texts)):
        pattern_spans = find_pattern_spans(texts[row].as_py()) if may_match[row] else []
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in tagger_spans
        ]
        spans_by_row.append([])
        max_pattern_end = 0
        for kind, start, end, by_pattern in sorted(spans, key=lambda span: span[1]):
            if by_pattern or end > max_pattern_end:
                spans_by_row[-1].append((kind, start, end, by_pattern))
            if by_pattern:
                max_pattern_end = max(max_pattern_end, end)
    return spans_by_row


def _redact_text(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim punctuation from both ends, keeping a leading parenthesis that closes within the span (an area code)."""
    trimmed = text[start:end].rstrip(_STRIP_CHARS)
    leading_chars = _STRIP_CHARS.replace("(", "") if ")" in trimmed else _STRIP_CHARS
    return start + len(trimmed) - len(trimmed.lstrip(leading_chars)), start + len(
        trimmed
    )


def _fit(examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiTagger:
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    labels = [
        next(
            (
                kinds.index(span.kind) + 1
                for span in spans
                if span.start < word.end() and word.start() < span.end
            ),
            0,
        )
        for text, spans in examples
        for word in _WORD.finditer(text)
    ]
    lines, _ = _tokenize_lines(pa.array([text for text, _ in examples], pa.string()))
    attribute_values = sorted(
        {
            value
            for attributes in _extract_word_attributes(lines.distinct)[0]
            for value in attributes
        }
    )
    value_ids = {value: value_id for value_id, value in enumerate(attribute_values, 1)}
    crf = fit_crf(
        _encode_sequences(lines, value_ids),
        np.array(labels, int),
        len(value_ids) + 1,
        len(kinds) + 1,
    )
    return PiiTagger(kinds, value_ids, crf)


def _tokenize_lines(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Tokenize each line into words, and return the tokens with each text's offsets into them."""
    lines = pc.split_pattern(pc.replace_substring(texts, "=", "= "), "\n")
    words = Tokens.words(lines.flatten())
    return (
        words,
        words.bounds[lengths_to_offsets(pc.list_value_length(lines).to_numpy())],
    )


def _encode_sequences(lines: Tokens, value_ids: Mapping[str, int]) -> Sequences:
    """Encode lines as CRF input. Attribute values not seen in training map to id 0, which has no weight."""
    attributes, attribute_indices = _extract_word_attributes(lines.distinct)
    encoded = np.array(
        [[value_ids.get(value, 0) for value in values] for values in attributes], int
    ).reshape(-1, 4)
    return Sequences(encoded, attribute_indices[lines.codes], lines.counts)


def _extract_word_attributes(
    words: pa.Array,
) -> tuple[list[tuple[str, str, str, str]], np.ndarray]:
    """Return (shape, composition, cue class, trailing punctuation) tuples, and each word's index into them."""
    stripped = pc.utf8_trim(words.cast(pa.string()), _STRIP_CHARS)
    # Nearly all words are alphabetic. Map those to a placeholder of the same shape to reduce the work done in Python.
    case_flags = pc.make_struct(
        pc.utf8_is_lower(stripped),
        pc.utf8_is_upper(stripped),
        pc.utf8_is_title(stripped),
    )
    is_single_char = pc.equal(pc.utf8_length(stripped), 1)
    placeholders = pc.case_when(
        case_flags, "word", pc.if_else(is_single_char, "W", "WORD"), "Word", "worD"
    )
    cue_by_word = {
        word: cue_class
        for cue_class, cue_words in CUE_WORDS.items()
        for word in cue_words.split()
    }
    cues = pa.array(list(cue_by_word.values())).take(
        pc.index_in(pc.utf8_lower(stripped), pa.array(list(cue_by_word)))
    )
    punctuation = pa.array(_TRAILING_PUNCTUATION)
    trailing = punctuation.take(
        pc.index_in(pc.utf8_slice_codeunits(words, -1), punctuation)
    )

    parts = (
        pc.if_else(pc.utf8_is_alpha(stripped), placeholders, stripped),
        cues.fill_null(""),
        trailing.fill_null(""),
    )
    combinations = pc.binary_join_element_wise(*parts, " ").dictionary_encode()
    attributes = [
        (
            f"shape {_word_shape(word)}",
            f"make-up {_word_composition(word)}",
            f"cue {cue}",
            f"closing {punct}",
        )
        for word, cue, punct in (
            combination.split(" ")
            for combination in combinations.dictionary.to_pylist()
        )
    ]
    return attributes, combinations.indices.to_numpy()


def _character_class(character: str) -> str:
    return (
        "d"
        if character.isdigit()
        else "X" if character.isupper() else "x" if character.isalpha() else character
    )


def _word_shape(word: str) -> str:
    """Collapse each run of uppercase, other letters, digits or punctuation to a symbol. Digit runs keep their length."""
    runs = [
        f"{len(list(run))}d" if char_class == "d" else char_class
        for char_class, run in groupby(word, _character_class)
    ]
    return "".join(runs) if len(runs) <= 6 else "jumble"


def _word_composition(word: str) -> str:
    """Encode whether the word contains letters and digits, along with its length bucket."""
    has_letters = any(map(str.isalpha, word))
    has_digits = any(map(str.isdigit, word))
    return f"{'x' * has_letters}{'d' * has_digits}{min(len(word) // 8, 2)}"
