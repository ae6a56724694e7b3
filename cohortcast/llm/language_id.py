"""Word-level language identification that backs off to progressively shorter character n-grams for unknown words.

Based on Jauhiainen, Lindén and Jauhiainen (2016), "HeLI, a word-based backoff method for language identification".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    Tokens,
    annotate,
    lengths_to_offsets,
    ranges,
    split_batches,
    sanitise_text,
)
from cohortcast.llm.corpus import create_large_scratch_table
from cohortcast.operators.grouping import group_sizes
from cohortcast.operators.joins import lookup_join
from cohortcast.session import ship_library
from cohortcast.storage import materialize, short_lived_scratch

UNDETERMINED = "und"

_WORD_LEVEL = 0


@dataclass(frozen=True)
class _FrequencyTable:
    """Sparse (CSR) table mapping each word or n-gram hash to its (language, log frequency) entries.

    Languages with no entry for a key default to ``floor``, so the table grows with the number of observed pairs rather
    than with keys times languages.
    """

    keys: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    log_shares: np.ndarray
    floor: float

    def mean_scores(
        self, keys: pa.Array, group_ids: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean log frequency of known keys per group and language, and a mask of groups with a known key."""
        rows = pc.index_in(keys, self.keys).fill_null(-1).to_numpy()
        rows, group_ids = rows[rows >= 0], group_ids[rows >= 0]
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        n_known = np.bincount(group_ids, minlength=shape[0])
        entries = ranges(self.bounds[rows], lengths)
        flat_indices = (
            np.repeat(group_ids, lengths) * shape[1] + self.languages[entries]
        )
        sums_above_floor = np.bincount(
            flat_indices, self.log_shares[entries] - self.floor, shape[0] * shape[1]
        ).reshape(shape)
        return (
            self.floor + sums_above_floor / np.maximum(n_known, 1)[:, None],
            n_known > 0,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model. ``tables`` maps 0 to the word table and ``n`` to the character n-gram table."""

    languages: Sequence[str]
    tables: Mapping[int, _FrequencyTable]

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its probability ``score``, without a shuffle.

        Null texts and texts without letters get ``und`` with score 0, as does every text if the model is empty. Long
        texts are not truncated. Ties are broken by language name. Rows are scored independently, so duplicates get
        identical results and empty input gives empty output. Existing columns with these names are overwritten.
        """
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return annotate(
            docs,
            "lang_pred string, score double",
            lambda texts: broadcast_model.value.predict(texts),
        )

    def predict(self, texts: pa.Array) -> tuple[Sequence[str], np.ndarray]:
        """Return the language with the highest total word score for each text, and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = _words(texts)
        totals = words.totals(self.word_scores(words.distinct))
        # Words in a text are strongly correlated, so divide by the square root of the word count to avoid overconfidence.
        logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(words.counts, 1)
        )[:, None]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[totals.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), has_letter / np.exp(
            logits
        ).sum(axis=1)

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's log frequency per language.

        Words unknown to every language back off to the mean log frequency of their longest known n-grams.
        """
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for level in [
            _WORD_LEVEL,
            *sorted(self.tables.keys() - {_WORD_LEVEL}, reverse=True),
        ]:
            keys = words.take(unscored).cast(pa.string())
            word_indices = np.arange(len(unscored))
            if level != _WORD_LEVEL:
                keys, word_indices = _ngram_hashes(
                    pc.binary_join_element_wise(" ", keys, " ", ""), level
                )
            means, is_known = self.tables[level].mean_scores(
                keys, word_indices, (len(unscored), len(self.languages))
            )
            scores[unscored[is_known]] = means[is_known]
            unscored = unscored[~is_known]
        return scores


def fit_language_model(
    docs: DataFrame, max_ngram: int = 4, max_texts: int = 10_000
) -> LanguageModel:
    """Fit a model from word and character n-gram counts in at most ``max_texts`` texts with a non-null ``lang``.

    The vocabulary is not pruned, so ``max_texts`` is the only limit on model size. It is split evenly across languages,
    with at least one text each. Texts are sampled by hash, and duplicates count once towards the limit.
    """
    ship_library(docs.sparkSession)
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitise_text()
    )
    with short_lived_scratch():
        word_counts = _sample_per_language(labelled, max_texts).mapInArrow(
            _count_words, "lang string, key string, n bigint"
        )
        word_counts = create_large_scratch_table(
            word_counts.groupBy("lang", "key").agg(F.sum("n").alias("n")), "word-counts"
        ).rows
        counts = (
            _count_ngrams(word_counts, max_ngram)
            .unionByName(word_counts.withColumn("level", F.lit(_WORD_LEVEL)))
            .toArrow()
        )
    languages = sorted(counts["lang"].unique().to_pylist())
    levels = counts["level"].unique().to_pylist()
    return LanguageModel(
        languages,
        {level: _build_frequency_table(counts, level, languages) for level in levels},
    )


def _sample_per_language(labelled: DataFrame, max_texts: int) -> DataFrame:
    """Sample texts using a per-language hash threshold. Only hashes are ranked, which avoids shuffling the texts."""
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    distinct_hashes = materialize(hashed.select("lang", "draw").distinct(), "draws")
    language_sizes = materialize(group_sizes(distinct_hashes, ["lang"]), "languages")
    max_per_language = max(1, max_texts // max(1, language_sizes.count()))
    # Hashes are uniform, so a hash's value predicts its rank. Pre-filter on that to avoid ranking all of a large language.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("n_rows")
    candidates = lookup_join(distinct_hashes, language_sizes, ["lang"]).filter(
        expected_rank <= 1.25 * max_per_language + 100
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sampled = ranked.filter(F.col("rank") <= max_per_language)
    thresholds = materialize(
        sampled.groupBy("lang").agg(F.max("draw").alias("last_draw")), "limits"
    )
    return (
        lookup_join(hashed, thresholds, ["lang"])
        .filter("draw <= last_draw")
        .select("lang", "text")
    )


def _words(texts: pa.Array) -> Tokens:
    """Tokenize texts into lowercase words made of Unicode letters and combining marks."""
    return Tokens.words(texts).refined(
        lambda chunks: pc.ascii_split_whitespace(
            pc.replace_substring_regex(pc.utf8_lower(chunks), r"[^\pL\pM]+", " ")
        )
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = _words(batch["text"])
        languages = batch["lang"].dictionary_encode()
        packed_pairs = (
            np.repeat(languages.indices.to_numpy().astype(np.int64), words.counts) << 32
            | words.codes
        )
        packed_pairs, counts = np.unique(packed_pairs, return_counts=True)
        keys = words.distinct.take(packed_pairs & 0xFFFFFFFF)
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(packed_pairs >> 32),
                "key": keys,
                "n": counts,
            }
        )


def _count_ngrams(word_counts: DataFrame, max_ngram: int) -> DataFrame:
    """Derive character n-gram counts from word counts. Words are padded with spaces to mark their boundaries."""
    padded = word_counts.withColumn("word", F.expr("concat(' ', key, ' ')"))
    levels = padded.selectExpr(
        "*", f"explode(sequence(1, least(length(word), {max_ngram}))) AS level"
    )
    starts = levels.selectExpr(
        "*", "explode(sequence(1, length(word) - level + 1)) AS start"
    )
    ngrams = starts.selectExpr(
        "lang", "level", "substring(word, start, level) AS key", "n"
    ).filter("key != ' '")
    return ngrams.groupBy("lang", "level", "key").agg(F.sum("n").alias("n"))


def _build_frequency_table(
    entries: pa.Table, level: int, languages: Sequence[str]
) -> _FrequencyTable:
    """Build the table for one level. Unseen (key, language) pairs get a fraction of the lowest observed frequency."""
    entries = entries.filter(pc.field("level") == level)
    keys = entries["key"].combine_chunks().dictionary_encode()
    counts = entries["n"].to_numpy()
    rows = keys.indices.to_numpy()
    language_ids = pc.index_in(entries["lang"], pa.array(languages)).to_numpy()
    frequencies = counts / np.bincount(language_ids, counts)[language_ids]
    order = rows.argsort(kind="stable")
    vocabulary = (
        keys.dictionary
        if level == _WORD_LEVEL
        else pa.array(_ngram_hashes(keys.dictionary, level)[0])
    )
    log_frequencies = np.log(frequencies[order]).astype(np.float32)
    return _FrequencyTable(
        vocabulary,
        lengths_to_offsets(np.bincount(rows)),
        language_ids[order],
        log_frequencies,
        np.log(frequencies.min() / 4),
    )


def _ngram_hashes(strings: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram of ``length`` code points, and the index of its source string."""
    code_points = np.frombuffer(
        "".join(strings.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    string_lengths = pc.utf8_length(strings).to_numpy()
    ngram_counts = np.maximum(string_lengths - length + 1, 0)
    starts = ranges(lengths_to_offsets(string_lengths)[:-1], ngram_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + code_points[starts + offset]) * np.uint64(0x9E3779B97F4A7C15)
    return hashes, np.repeat(np.arange(len(strings)), ngram_counts)
