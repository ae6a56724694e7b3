"""Quality rules that compare texts with per-language reference distributions, using only built-in Spark functions.

A language's reference consists of two histograms over all its documents: one of character classes, and one of the
corpus's common words with a final bin for all other words. A text is kept if both of its histograms are within a
Jensen-Shannon distance threshold of the nearest reference, or of an equal mixture of the two nearest, which handles
bilingual texts. The first histogram detects runs of symbols and all-caps text. The second detects menus and keyword
lists, which lack function words.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.grouping import group_sizes
from cohortcast.storage import materialize

# References are collected and embedded in the query plan. A higher cardinality means ``lang`` is not a language column.
MAX_LANGUAGES = 500

WORD = r"[^\x20\x09-\x0D]+"
# Matched in this order. Unmatched characters, mostly symbols, form one additional class.
CHARACTER_CLASSES = {
    "lower or caseless letter": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "white space": r"[\s\p{Z}]",
    "capital": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "prose punctuation": r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，]""",
}
_EDGE_PUNCTUATION = ".,;:!?\"'()"
_POSITION_BITS = 31
# Words longer than this make up most of a vocabulary but are rarely frequent, so they are counted in hash buckets.
_SHORT_WORD_BYTES = 5
_N_POOLS = 4096


@dataclass(frozen=True)
class LanguageReferences:
    """Per-language relative frequencies of the character classes and the ``common_words``."""

    common_words: Sequence[str]
    word_shares: Mapping[str, Sequence[float]]
    class_shares: Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class DivergenceRules:
    """Thresholds on base-2 Jensen-Shannon distances, which range from 0 to 1.

    Short texts have noisy histograms. Texts with fewer than ``min_words`` words are therefore rejected, and each
    squared threshold is increased by its ``noise`` term divided by the word count.
    """

    max_class_distance: float = 0.27
    class_noise: float = 2.0
    max_word_distance: float = 0.28
    word_noise: float = 6.5
    min_words: int = 50
    max_repeated_percent: int = 50


def fit_references(
    docs: DataFrame, words_per_language: int = 24, min_texts: int = 30
) -> LanguageReferences:
    """Fit per-language word and character distributions without sampling. A null ``lang`` is treated as ``und``.

    The common words are the union of each language's most frequent words, with ties broken in code point order.

    A language needs ``min_texts`` distinct texts, or 10% of the total, to get a reference. Otherwise a single
    mislabelled junk document would let all similar ones pass. Texts in rarer languages are compared with the remaining
    references.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        _sanitised_text().alias("text"),
    )
    texts = texts.filter(
        F.col("lang").isin(_find_supported_languages(texts, min_texts))
    )
    counts, totals = _count_frequent_words(texts, words_per_language)
    common_words = sorted(
        {row.word for row in _select_top_words(counts, words_per_language).collect()}
    )
    common_word_rows = counts.filter(F.col("word").isin(common_words)).collect()
    common_word_counts = {(row.lang, row.word): row.n for row in common_word_rows}

    classes = _with_character_counts(texts).select(
        "lang", F.posexplode(_count_character_classes())
    )
    class_sums = (
        classes.filter(F.col("lang").isin(list(totals)))
        .groupBy("lang", "pos")
        .sum("col")
    )
    counts_by_class = {(lang, index): n for lang, index, n in class_sums.collect()}
    class_counts = {
        lang: [
            counts_by_class[lang, index] for index in range(len(CHARACTER_CLASSES) + 1)
        ]
        for lang in totals
    }
    return LanguageReferences(
        common_words,
        {
            lang: [
                common_word_counts.get((lang, word), 0) / totals[lang]
                for word in common_words
            ]
            for lang in sorted(totals)
        },
        {
            lang: [n / sum(lang_counts) for n in lang_counts]
            for lang, lang_counts in class_counts.items()
        },
    )


def _find_supported_languages(texts: DataFrame, min_texts: int) -> list[str]:
    text_counts = dict(
        texts.groupBy("lang")
        .agg(F.count_distinct(F.xxhash64("text")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    return [
        lang
        for lang, n_texts in text_counts.items()
        if n_texts >= min(min_texts, sum(text_counts.values()) / 10)
    ]


def _count_frequent_words(
    texts: DataFrame, top_k: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return exact per-language counts of all words that could be in any language's top k, and per-language totals.

    A hash bucket's count is an upper bound on the count of each word in it. Only buckets that reach a language's top-k
    threshold for short words are recounted per word, so the long tail of the vocabulary is never shuffled.
    """
    keys = ["lang", "pool", "word"]
    tokens = texts.select(
        "lang", F.explode_outer(_pieces(F.col("text"))).alias("word")
    ).filter("word != ''")
    bucket = F.expr(
        f"if(octet_length(word) > {_SHORT_WORD_BYTES}, pmod(hash(word), {_N_POOLS}), -1)"
    )
    words = tokens.withColumn("word", _normalise_word(F.col("word"))).withColumn(
        "pool", bucket
    )
    counts = materialize(
        group_sizes(
            words.withColumn("word", F.expr("if(pool < 0, word, '')")), keys, "n"
        ),
        "pools",
    )
    totals = dict(counts.groupBy("lang").sum("n").collect())

    thresholds = (
        _select_top_words(counts, top_k)
        .filter(F.col("rank") == top_k)
        .selectExpr("lang", "n AS needed")
    )
    candidate_buckets = counts.join(thresholds, "lang", "left").filter(
        "pool >= 0 AND n >= coalesce(needed, 0)"
    )
    if bucket_ids := [
        row.pool for row in candidate_buckets.select("pool").distinct().collect()
    ]:
        counts = counts.union(
            materialize(
                group_sizes(words.filter(F.col("pool").isin(bucket_ids)), keys, "n"),
                "long-words",
            )
        )
    return counts, totals


def _select_top_words(counts: DataFrame, top_k: int) -> DataFrame:
    """Select the top-k alphabetic words per language. Spark applies the limit per partition before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    ranked = counts.filter(F.col("word").rlike(r"^[\p{L}\p{M}]{1,40}\z")).withColumn(
        "rank", rank
    )
    return ranked.filter(F.col("rank") <= top_k)


def apply_rules(
    docs: DataFrame,
    references: LanguageReferences,
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Add counts, distances and quality flags to every row, without a shuffle.

    * ``n_words`` and ``word_chars``: the number of tokens delimited by ASCII whitespace, and their total code points.
    * ``n_symbols``: the number of characters in ``#*$%&|<>``.
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    * ``base_failed``: the text has too few words, or too many repeated words.
    * ``nearest_lang``: the reference with the closest word histogram, with ties broken by name. ``lang`` is ignored.
    * ``word_distance`` and ``class_distance``: distances to that reference or the mixture, or null if there are no
      words or no references.
    * ``kept``: ``base_failed`` is false and neither distance exceeds its threshold.

    A null or empty text has no words and fails. Long texts are processed in full, in O(n log n) time. Rows are
    evaluated independently, so duplicates get identical results and an empty input returns no rows. Input columns with
    these names are replaced.
    """
    text, words, residual_text, n_words = map(
        F.col, ("text", "words", "unusual", "n_words")
    )
    rows = _with_character_counts(
        docs.select(F.struct("*").alias("row"), _sanitised_text().alias("text"))
    )
    rows = rows.withColumn("words", F.array_remove(_pieces(text), "")).withColumn(
        "windows", _sorted_trigram_hashes(words)
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.col("n_plain")
        + F.length(F.regexp_replace(residual_text, r"\s", "")),
        "n_symbols": F.octet_length(residual_text)
        - F.octet_length(F.regexp_replace(residual_text, "[#*$%&|<>]+", "")),
        "n_dup_lines": _evaluate_once(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
    }
    metrics = F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        F.when(
            F.size(words) > 0,
            _find_nearest_language(words, _count_character_classes(), references),
        ).alias("nearest"),
    )
    # The generator blocks predicate pushdown, which would otherwise recompute the metrics in a filter on ``kept``.
    with_metrics = (
        rows.select("row", F.inline_outer(F.array(metrics)))
        .select("*", "nearest.*")
        .drop("nearest")
    )

    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    word_threshold = F.sqrt(
        rules.max_word_distance**2 + F.try_divide(F.lit(rules.word_noise), n_words)
    )
    class_threshold = F.sqrt(
        rules.max_class_distance**2 + F.try_divide(F.lit(rules.class_noise), n_words)
    )
    diverges = (F.col("word_distance") > word_threshold) | (
        F.col("class_distance") > class_threshold
    )
    with_flags = with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~diverges.eqNullSafe(True)}
    )
    added_columns = with_flags.columns[1:]
    passthrough_columns = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    )
    return with_flags.select(*passthrough_columns, *added_columns)


def _sanitised_text() -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def _pieces(text: Column) -> Column:
    """Split on each ASCII whitespace character, keeping empty tokens. Splitting on a literal space is fastest."""
    return F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def _normalise_word(word: Column) -> Column:
    return F.lower(F.btrim(word, F.lit(_EDGE_PUNCTUATION)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Spark would re-evaluate it on every use in a lambda."""
    return F.transform(F.array(value), func)[0]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _drop_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, F.size(values))


def _matching_adjacent_pairs(
    sorted_values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the adjacent pairs that satisfy ``predicate``. In a lambda, zipping is much faster than indexing."""
    pairs = F.zip_with(
        sorted_values,
        _drop_first(sorted_values, 1),
        lambda a, b: F.when(predicate(a, b), F.array(a, b)),
    )
    return F.array_compact(pairs)


def _sorted_trigram_hashes(words: Column) -> Column:
    """Return a sorted array of longs, each packing a truncated trigram hash with the trigram's start position."""
    hashes = words
    for shift in (1, 2):
        hashes = F.zip_with(
            hashes, _drop_first(words, shift), lambda acc, word: F.xxhash64(acc, word)
        )
    return F.sort_array(
        F.transform(
            hashes,
            lambda hashed, start: F.shiftleft(hashed, _POSITION_BITS).bitwiseOR(start),
        )
    )


def _count_repeated_words(words: Column, sorted_trigrams: Column) -> Column:
    """Count the words in repeated trigrams. Hash matches are verified, and sorted by text only after a collision."""
    position_mask = F.lit((1 << _POSITION_BITS) - 1).cast("bigint")

    def unpack_start(entry: Column) -> Column:
        return entry.bitwiseAND(position_mask).cast("int")

    def get_trigram(start: Column) -> Column:
        return F.concat_ws(
            " ", F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)
        )

    def match_by_text(starts: Column) -> Column:
        trigrams = F.transform(
            starts,
            lambda start: F.struct(
                get_trigram(start).alias("text"), start.alias("start")
            ),
        )
        pairs = _evaluate_once(
            F.sort_array(trigrams),
            lambda trigrams: _matching_adjacent_pairs(
                trigrams, lambda a, b: a["text"] == b["text"]
            ),
        )
        return F.flatten(pairs)["start"]

    def resolve_collisions(paired_starts: Column) -> Column:
        collisions = F.filter(
            paired_starts,
            lambda start, i: (i % 2 == 1)
            & (get_trigram(start) != get_trigram(F.get(paired_starts, i - 1))),
        )
        return F.when(F.size(collisions) == 0, paired_starts).otherwise(
            match_by_text(F.array_distinct(paired_starts))
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.zip_with(
                starts, _drop_first(starts, 1), lambda a, b: F.least(b - a, F.lit(3))
            )
        )

    hash_matches = _matching_adjacent_pairs(
        sorted_trigrams, lambda a, b: b <= a.bitwiseOR(position_mask)
    )
    starts = _evaluate_once(
        F.transform(F.flatten(hash_matches), unpack_start), resolve_collisions
    )
    return _evaluate_once(F.sort_array(F.array_distinct(starts)), count_covered_words)


def _with_character_counts(rows: DataFrame) -> DataFrame:
    """Add ``n_spaces``, ``n_plain`` (the count of letters a to z) and ``unusual`` (the text with both removed).

    Spaces and a to z are cheap to strip, which leaves little input for the more expensive patterns. Java's regex engine
    matches an explicit character list faster than a range.
    """
    n_bytes = F.octet_length("text")
    n_spaces = n_bytes - F.octet_length(F.replace("text", F.lit(" ")))
    residual_text = F.regexp_replace("text", f"[{string.ascii_lowercase} ]+", "")
    with_counts = rows.withColumns({"n_spaces": n_spaces, "unusual": residual_text})
    return with_counts.withColumn(
        "n_plain", n_bytes - F.octet_length("unusual") - F.col("n_spaces")
    )


def _count_character_classes() -> Column:
    """Count the characters in each class. Each class is stripped before the next is matched."""

    def count_matches(remaining: Column, patterns: Sequence[str]) -> Column:
        if not patterns:
            return F.array(F.length(remaining))
        return _evaluate_once(
            F.regexp_replace(remaining, f"{patterns[0]}+", ""),
            lambda stripped: F.concat(
                F.array(F.length(remaining) - F.length(stripped)),
                count_matches(stripped, patterns[1:]),
            ),
        )

    residual_counts = count_matches(F.col("unusual"), list(CHARACTER_CLASSES.values()))
    plain_counts = F.array("n_plain", "n_spaces")
    return F.zip_with(
        residual_counts,
        plain_counts,
        lambda n, plain_count: n + F.coalesce(plain_count, F.lit(0)),
    )


def _js_similarity_term(p: Column, q: Column) -> Column:
    """Return a bin's contribution to one minus the Jensen-Shannon divergence, or 0 unless both inputs are positive."""
    return F.when(
        (p > 0) & (q > 0), (p * F.log2(1 + q / p) + q * F.log2(1 + p / q)) / 2
    ).otherwise(0.0)


def _distance(similarity: Column) -> Column:
    return F.sqrt(F.greatest(1 - similarity, F.lit(0.0)))


def _common_word_frequencies(words: Column, common_words: Sequence[str]) -> Column:
    """Return ``(place, share)``, the index and relative frequency of each common word present, from run lengths."""

    def build_histogram(sorted_words: Column) -> Column:
        def build_bin(run_ends: Column, end: Column, run_index: Column) -> Column:
            frequency = (
                end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
            ) / F.size(words)
            word_index = (
                F.array_position(
                    F.lit(list(common_words)).cast("array<string>"),
                    F.get(sorted_words, end),
                )
                - 1
            )
            return F.struct(
                word_index.cast("int").alias("place"), frequency.alias("share")
            )

        run_ends = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i),
        )
        return _evaluate_once(
            F.array_compact(run_ends),
            lambda run_ends: F.transform(
                run_ends, lambda end, run_index: build_bin(run_ends, end, run_index)
            ),
        )

    return _evaluate_once(
        F.sort_array(
            F.filter(
                F.transform(words, _normalise_word),
                lambda word: word.isin(list(common_words)),
            )
        ),
        build_histogram,
    )


def _average_top_two_references(ranked: Column) -> Column:
    """Average the two top-ranked references, keeping the language name of the first."""
    first = ranked[0]["language"]
    second = ranked[1]["language"]

    def average_field(name: str) -> Column:
        return F.zip_with(first[name], second[name], lambda p, q: (p + q) / 2).alias(
            name
        )

    other_words = ((first["other_words"] + second["other_words"]) / 2).alias(
        "other_words"
    )
    return F.struct(
        first["lang"].alias("lang"),
        average_field("words"),
        other_words,
        average_field("classes"),
    )


def _find_nearest_language(
    words: Column, class_counts: Column, references: LanguageReferences
) -> Column:
    """Return the language with the closest word histogram, along with the word and character class distances."""
    if not references.word_shares:
        return F.lit(None).cast(
            "struct<nearest_lang string, word_distance double, class_distance double>"
        )
    # Encode all references as one JSON literal. A literal per number would take minutes to plan for 100 languages.
    reference_records = [
        {
            "lang": lang,
            "words": frequencies,
            "other_words": 1 - sum(frequencies),
            "classes": references.class_shares[lang],
        }
        for lang, frequencies in references.word_shares.items()
    ]
    fields = (
        "lang string, words array<double>, other_words double, classes array<double>"
    )
    languages = F.from_json(
        F.lit(json.dumps(reference_records)), f"array<struct<{fields}>>"
    )

    def score_language(bins: Column, language: Column) -> Column:
        expected = F.transform(
            bins["place"], lambda index: F.get(language["words"], index)
        )
        common_similarity = _array_sum(
            F.zip_with(bins["share"], expected, _js_similarity_term)
        )
        other_similarity = _evaluate_once(
            1 - _array_sum(bins["share"]),
            lambda frequency: _js_similarity_term(frequency, language["other_words"]),
        )
        return F.struct(
            _distance(common_similarity + other_similarity).alias("distance"),
            language.alias("language"),
        )

    def select_nearest(bins: Column) -> Column:
        ranked = F.sort_array(
            F.transform(languages, lambda language: score_language(bins, language))
        )
        if len(references.word_shares) == 1:
            return ranked[0]
        return _evaluate_once(
            ranked,
            lambda ranked: F.least(
                ranked[0],
                _evaluate_once(
                    _average_top_two_references(ranked),
                    lambda mixture: score_language(bins, mixture),
                ),
            ),
        )

    def build_result(nearest: Column, counts: Column) -> Column:
        class_frequencies = _evaluate_once(
            _array_sum(counts), lambda total: F.transform(counts, lambda n: n / total)
        )
        similarity_terms = F.zip_with(
            class_frequencies, nearest["language"]["classes"], _js_similarity_term
        )
        return F.struct(
            nearest["language"]["lang"].alias("nearest_lang"),
            nearest["distance"].alias("word_distance"),
            _distance(_array_sum(similarity_terms)).alias("class_distance"),
        )

    bins = _common_word_frequencies(words, references.common_words)
    nearest = _evaluate_once(bins, select_nearest)
    return _evaluate_once(
        nearest,
        lambda nearest: _evaluate_once(
            class_counts, lambda counts: build_result(nearest, counts)
        ),
    )
