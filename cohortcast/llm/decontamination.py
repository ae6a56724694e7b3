"""Detect benchmark contamination with a prefix-filtered set join, using only built-in Spark functions.

Each benchmark item is split into sliding windows of words, and each window is a set of shingles with their offsets. A
document can contain a window only if it contains all of its shingles, so under any ordering the first shingle is a
valid prefix filter. Shingles are ordered by corpus frequency, which makes the rarest one the prefix. Documents are
joined on prefixes only. Each match determines the window's start position, and is checked against length and position
filters before an exact word comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.corpus import tokenise_lowercase
from cohortcast.operators.joins import anti_join, lookup_join
from cohortcast.storage import materialize

# Corpus shingles are prefiltered with a blocked Bloom filter of benchmark shingles before the shuffle. It is capped at
# this many 64-bit words regardless of benchmark size, and is the only table broadcast without Spark's size check.
FILTER_SIZE_WORDS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Return one row per document, reporting how much of its text matches benchmark windows.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased. An item with fewer
    than ``window_words`` words forms a single window, and an item without words forms none.

    The output columns are ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``spans`` (the merged ranges
    of those words, 0-based and end-exclusive), ``item_ids`` (the distinct matching items, sorted) and ``contaminated``
    (at least one word, and at least ``min_percent`` of all words, are covered).

    A null or empty text has no words and is not contaminated. Long texts are not truncated. Each row is evaluated on
    its own text, even if the row is a duplicate or its id is non-unique or null. Duplicate items are allowed, and an
    item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``. Ties in shingle frequency are broken
    by hash. An empty benchmark flags no documents, and an empty corpus returns no rows. Other columns are ignored.
    """
    report = materialize(
        _build_report(docs, benchmark, window_words, min_percent, shingle_words),
        "contamination",
    )
    with_item_ids = lookup_join(
        report,
        _lookup_items_by_window_set(
            report, _build_item_windows(benchmark, window_words)
        ),
        ["window_set"],
    )
    return with_item_ids.select(
        "doc_id",
        "n_words",
        "n_hit",
        "spans",
        _coalesce_to_empty_array("item_ids"),
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, with all their columns."""
    report = _build_report(docs, benchmark, window_words, min_percent, shingle_words)
    contaminated = materialize(
        report.filter("contaminated").select("doc_id", "text_hash"), "contaminated"
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    return anti_join(keyed_docs, contaminated, ["doc_id", "text_hash"]).select("row.*")


def _build_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: int,
    shingle_words: int,
) -> DataFrame:
    item_windows = _build_item_windows(benchmark, window_words)
    window_shingles = materialize(
        _build_window_shingles(item_windows, shingle_words), "window-shingles"
    )
    widths = sorted(
        width for (width,) in window_shingles.select("width").distinct().collect()
    ) or [shingle_words]
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        tokenise_lowercase().alias("words"),
    )
    prefixes = materialize(
        _select_rarest_shingles(
            window_shingles, _explode_shingles(texts.select("words"), widths)
        ),
        "prefixes",
    )

    # Attach the surrounding words to each candidate match to avoid shuffling full texts. The first shingle of each text
    # bypasses the filter, so that every document appears in the report.
    indexed_texts = texts.withColumn("row", F.monotonically_increasing_id())
    is_first = (F.col("position") == 0) & (F.col("width") == widths[0])
    context_start = F.greatest(
        F.col("position") + F.col("width") - window_words, F.lit(0)
    )
    context = F.slice(
        "words", context_start + 1, F.col("position") + window_words - context_start
    )
    matches = _prefilter_shingles(
        _explode_shingles(indexed_texts, widths), prefixes, unless=is_first
    ).select(
        "row",
        "doc_id",
        "text_hash",
        F.size("words").cast("bigint").alias("n_words"),
        is_first.alias("is_first"),
        "position",
        "shingle",
        context_start.alias("context_start"),
        F.when(F.col("in_sieve"), F.array_join(context, " ")).alias("context"),
    )
    matches = materialize(matches, "prefix-matches")

    candidates = lookup_join(
        matches.filter("context IS NOT NULL"), prefixes, ["shingle"], "inner"
    )
    candidates = candidates.withColumn("start", F.col("position") - F.col("offset"))
    in_bounds = (
        "length <= n_words AND start >= context_start AND start + length <= n_words"
    )
    is_exact_match = "array_join(slice(split(context, ' '), start - context_start + 1, length), ' ') = window"
    hits = candidates.filter(f"if({in_bounds}, {is_exact_match}, false)")

    documents = matches.filter("is_first").select(
        "row", "doc_id", "text_hash", "n_words"
    )
    report = documents.join(_aggregate_hits(hits), "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.expr(
            "coalesce(aggregate(spans, 0L, (n, span) -> n + span.stop - span.start), 0)"
        ).alias("n_hit"),
        _coalesce_to_empty_array("spans"),
        "found",
        F.sha2(F.array_join("found", "\n"), 256).alias("window_set"),
    )
    return report.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return an ``(item_id, window)`` row per sliding window, with the window's words joined by spaces."""
    items = benchmark.select("item_id", tokenise_lowercase().alias("words")).filter(
        "size(words) > 0"
    )
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start",
    )
    return starts.selectExpr(
        "item_id", f"array_join(slice(words, start, {window_words}), ' ') AS window"
    )


def _build_window_shingles(item_windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return the shingles of each distinct window. A window shorter than ``shingle_words`` forms a single shingle."""
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
    )
    windows = windows.withColumns(
        {
            "length": F.size("words"),
            "width": F.least(F.size("words"), F.lit(shingle_words)),
        }
    )
    offsets = windows.selectExpr(
        "*", "explode(sequence(0, length - width)) AS position"
    )
    return offsets.select(
        "window",
        "length",
        "width",
        F.col("position").alias("offset"),
        _shingle_hash(shingle_words),
    )


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode texts into one row per word position and shingle width. A text without words still gets position 0."""
    positions = texts.withColumn(
        "position", F.explode_outer(F.expr("sequence(0, greatest(size(words) - 1, 0))"))
    )
    width = F.explode_outer(F.lit(widths)) if len(widths) > 1 else F.lit(widths[0])
    return positions.withColumn("width", width).select("*", _shingle_hash(max(widths)))


def _shingle_hash(max_width: int) -> Column:
    """Hash the ``width`` words starting at ``position``."""
    words = (
        F.expr(f"if({shift} < width, get(words, position + {shift}), NULL)")
        for shift in range(max_width)
    )
    return F.xxhash64(*words, "width").alias("shingle")


def _prefilter_shingles(
    shingles: DataFrame, target_shingles: DataFrame, unless: Column | None = None
) -> DataFrame:
    """Apply a Bloom filter of ``target_shingles``, which may give false positives. Rows matching ``unless`` bypass it."""
    block_index = (F.shiftrightunsigned("shingle", 32) % FILTER_SIZE_WORDS).alias(
        "sieve_word"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = target_shingles.groupBy(block_index).agg(
        F.bit_or(bitmask).alias("sieve_bits")
    )
    probed = shingles.select("*", block_index).join(
        F.broadcast(bloom_filter), "sieve_word", "left"
    )
    probed = probed.withColumn(
        "in_sieve", F.col("sieve_bits").bitwiseAND(bitmask) == bitmask
    )
    return probed.filter(
        F.col("in_sieve") if unless is None else F.col("in_sieve") | unless
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle. Windows with a shingle absent from the corpus cannot match and are dropped."""
    counts = (
        _prefilter_shingles(corpus_shingles, window_shingles).groupBy("shingle").count()
    )
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = lookup_join(window_shingles, counts, ["shingle"]).withColumn(
        "rank", F.row_number().over(by_rarity)
    )
    return ranked.filter("rank = 1 AND count > 0").select(
        "shingle", "window", "length", "offset"
    )


def _coalesce_to_empty_array(name: str) -> Column:
    return F.coalesce(name, F.array()).alias(name)


def _lookup_items_by_window_set(
    report: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Look up item ids once per distinct window set, so that widely quoted text does not fan out the join."""
    windows = report.select("window_set", F.explode("found").alias("window")).distinct()
    items = lookup_join(windows, item_windows.distinct(), ["window"], "inner")
    return items.groupBy("window_set").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits per row into merged ``spans`` and ``found`` windows. Both inputs are deduplicated map-side."""
    hits_by_row = hits.groupBy("row").agg(
        F.collect_set(F.struct("start", "length")).alias("windows"),
        F.sort_array(F.collect_set("window")).alias("found"),
    )
    covered_positions = (
        "flatten(transform(windows, w -> sequence(w.start, w.start + w.length - 1)))"
    )
    spans = f"""transform(array(sort_array(array_distinct({covered_positions}))), hit -> zip_with(
        filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
        filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
        (first, last) -> named_struct('start', first, 'stop', last + 1)))[0]"""
    return hits_by_row.selectExpr("row", f"{spans} AS spans", "found")
