"""Predefined queries that run each corpus operator on a directory of tables with its production settings.

Each ``..._SQL`` constant is a straightforward DuckDB reference implementation that the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import divergence
from cohortcast.llm.corpus import in_fold, read_table
from cohortcast.llm.decontamination import find_contamination
from cohortcast.llm.html_text import extract_main_text
from cohortcast.llm.jaccard_join import jaccard_join
from cohortcast.llm.language_id import fit_language_model
from cohortcast.llm.license_scan import scan_licenses
from cohortcast.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from cohortcast.llm.packing import pack_documents
from cohortcast.llm.pii import find_pii
from cohortcast.llm.pii_patterns import PATTERN_KINDS
from cohortcast.llm.quality_ranking import rank_by_labels
from cohortcast.llm.token_files import read_token_files, write_token_files
from cohortcast.llm.tokenizing import resolve_tokenizer_path
from cohortcast.llm.toxicity import ToxicityModel, fit_toxicity
from cohortcast.storage import new_scratch_path

# (held-out fold, number of folds) for each model.
TOXICITY_HOLD_OUT = (0, 5)
LANGUAGE_HOLD_OUT = QUALITY_HOLD_OUT = (1, 3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the ``held_out`` fold (one of five) are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).apply(
        docs
    )
    held_out = in_fold(*TOXICITY_HOLD_OUT).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", "predicted", "n_clauses", "worst_clause"
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the model used by :func:`toxicity_scores` on the given documents, excluding the held-out fold."""
    return fit_toxicity(docs, labels.filter(~in_fold(*TOXICITY_HOLD_OUT)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the lowest id in its connected component (Jaccard >= 0.75)."""
    return jaccard_join(read_table(spark, data_dir, "documents")).classes.select(
        "doc_id", "n_shingles", "component_id"
    )


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS 4 PRECEDING) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts)
    QUALIFY i >= least(n, 5)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), overlaps_ AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM overlaps_ o JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * o.n >= 75 * (x.n + y.n - o.n)
), reached(a, b) AS (
    SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT doc_id, coalesce(n, 0) AS n_shingles,
    coalesce((SELECT min(b) FROM reached WHERE a = doc_id), doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id)
"""


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token ids, then read the files back and return each offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return the position and checksum of every piece."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack the given documents as :func:`packed_pieces` does, keeping the token ids."""
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=1,
        sequence_length=2048,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, distances to the nearest language, and filter result."""
    docs = read_table(spark, data_dir, "documents")
    results_df = divergence.apply_rules(
        docs.select("doc_id", "text"), divergence.fit_references(docs)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "nearest_lang",
        "word_distance",
        "class_distance",
    )


# Covers only the columns of ``divergence_verdicts`` up to and including ``base_failed``.
TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row, i - 2 AS start, string_agg(word, ' ') OVER (PARTITION BY row ORDER BY i ROWS 2 PRECEDING) AS three
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts) QUALIFY i >= 3
), repeats AS (
    SELECT row, count(DISTINCT start + shift) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, three) > 1), range(3) shifts(shift) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark 13-grams, a hash of matched items, and contamination flag."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_cols = F.size("item_ids").cast("bigint").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT row, is_item, id, n, i - n AS start,
        string_agg(word, ' ') OVER (PARTITION BY row, n ORDER BY i ROWS n - 1 PRECEDING) AS run
    FROM (
            SELECT row, is_item, id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS i
            FROM texts
        ),
        (SELECT DISTINCT least(len(words), 13) AS n FROM texts WHERE is_item AND len(words) > 0)
    WHERE NOT is_item OR n = least(total, 13) QUALIFY i >= n
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc.row, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.n)) AS word
        FROM windows doc JOIN windows item USING (run) WHERE item.is_item AND NOT doc.is_item
    ) GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row) WHERE NOT is_item
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The ``held_out`` fold (one of three) is excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(*LANGUAGE_HOLD_OUT)
    )
    return (
        fit_language_model(docs.filter("NOT held_out"))
        .apply(docs)
        .select("doc_id", "held_out", "lang_pred", "score")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern span counts by kind, a hash of those spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. Labels in the ``held_out`` fold (one of three) are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_HOLD_OUT)
    ranking = rank_by_labels(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return ranking.scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, labels from mentions, and labels from mentions and notices."""
    return scan_licenses(read_table(spark, data_dir, "documents")).documents.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


_NOTICE_ROWS = [
    (family, label, text)
    for family, notices in LICENSE_NOTICES.items()
    for label in notices
    for text in notices[label]
]
_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

LICENSE_LABELS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents
), places AS MATERIALIZED (
    SELECT row, i - 1 AS place, word || ' ' || lead(word) OVER own AS token,
        string_agg(word || ' ', '') OVER (own ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts)
    WINDOW own AS (PARTITION BY row ORDER BY i)
), mentions AS (
    SELECT row, count(*) AS n, min(place) AS first_word, max(place) AS last_word, list(DISTINCT label) AS named
    FROM places JOIN (VALUES {", ".join(map(repr, LICENSE_NAMES.items()))}) names(name, label)
        ON starts_with(ahead, name || ' ')
    GROUP BY row
), templates AS (
    SELECT *, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS tokens
    FROM (
        SELECT *, {_LOWERCASE_WORDS_SQL} AS words FROM (VALUES {", ".join(map(repr, _NOTICE_ROWS))}) t(family, label, text)
    )
), matches AS (
    SELECT row, block, family, label, text, count(DISTINCT token) / any_value(len(tokens)) AS containment
    FROM (SELECT *, unnest([place // 64 - 1, place // 64]) AS block FROM places)
    JOIN (SELECT *, unnest(tokens) AS token FROM templates) USING (token)
    WHERE block >= 0 GROUP BY ALL HAVING containment >= 0.8
), notices AS (
    SELECT row, list(DISTINCT label) AS noticed, max(containment) AS best
    FROM (
        FROM matches QUALIFY containment
            = max(containment) OVER (PARTITION BY row, family ORDER BY block RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)
    ) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
    coalesce(array_to_string(list_sort(named), ','), '') AS base_labels,
    coalesce(array_to_string(list_sort(list_distinct(list_concat(named, noticed))), ','), '') AS labels,
    coalesce(best, if(n > 0, 0.5, 0)) AS score
FROM texts LEFT JOIN mentions USING (row) LEFT JOIN notices USING (row)
"""
