"""Detect license notices in documents with an exact set-containment join, using only built-in Spark functions.

A *token* is a word bigram, so token sets capture word order but ignore punctuation and line breaks. Each text is split
into *blocks* with 50% overlap, each twice the length of the longest template, so a notice at any position fits entirely
within one block. A block matches a template if it contains enough of the template's tokens.

The join follows Xiao, Wang, Lin and Yu (2008). Tokens are sorted by ascending corpus frequency. A block that needs
``k`` of a template's ``n`` tokens must contain one of the first ``n - k + 1``, so only that prefix is joined (prefix
filtering). Size and positional filters then prune candidates that cannot reach ``k`` before the sets are intersected.

Texts are read once and never shuffled. Only tokens that occur in a template are passed downstream from the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.llm.corpus import tokenise_lowercase
from cohortcast.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from cohortcast.operators.joins import lookup_join
from cohortcast.storage import materialize

# Broadcast threshold for template tokens (tens of megabytes at this size). Above it, a shuffle join is used.
MAX_BROADCAST_TOKENS = 500_000
# A license name without a surrounding notice scores lower, since the text may only be discussing the license.
MENTION_SCORE = 0.5


@dataclass(frozen=True)
class LicenseScanResult:
    """Output of a license scan. All array columns are sorted.

    ``documents`` has one row per input row, with ``doc_id`` and ``n_words``; license name ``mentions`` (``start``,
    ``label``); ``notices`` (``start``, ``stop``, ``label``, ``containment``); the distinct ``labels`` of both; and a
    ``score``, which is the highest notice containment, ``MENTION_SCORE`` if there are only mentions, or 0.

    ``blocks`` has one row per matching (block, template) pair, with ``doc_id``, ``block``, the ``template`` text and
    the notice fields.
    """

    documents: DataFrame
    blocks: DataFrame


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the names and notices of common licenses in the schema that :func:`scan_licenses` expects."""
    names = [(label, None, name, True) for name, label in LICENSE_NAMES.items()]
    notices = [
        (label, family, text, False)
        for family, by_label in LICENSE_NOTICES.items()
        for label in by_label
        for text in by_label[label]
    ]
    rows = F.array(*(F.struct(*map(F.lit, row)) for row in names + notices))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("label", "family", "text", "is_name")
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_percent: int = 80,
    min_step: int = 64,
) -> LicenseScanResult:
    """Find every block that contains at least ``min_percent`` of a template's distinct tokens.

    ``templates`` has the columns ``label``, ``family``, ``text`` (at least two words) and ``is_name``. Names must match
    in full and are reported wherever their words appear consecutively. Within overlapping blocks, only the notice with
    the highest containment in each family is kept, including ties. The block stride is ``min_step`` words, or more if a
    template is longer. Words come from ``corpus.tokenise_lowercase`` and are indexed from 0.

    Null or empty texts have no words and no labels. Long texts are not truncated. Rows are scanned independently, even
    if they are duplicates or have a duplicate or null id. Ties in token frequency are broken by token text. Templates
    are deduplicated, those with a null label are ignored, and a null family defaults to the label. An empty template
    table gives no matches, and an empty corpus gives no rows. Other columns are ignored.
    """
    if not (0 < min_percent <= 100 and min_step > 0):
        raise ValueError("min_percent must be from 1 to 100, and min_step at least 1.")
    templates = _tokenize_templates(
        default_templates(docs.sparkSession) if templates is None else templates
    )
    n_tokens, max_template_length = (
        templates.selectExpr("sum(size(sequence))", "max(size(sequence))")
        .fillna(0)
        .first()
    )
    step = max(min_step, max_template_length)
    vocabulary = templates.select(F.explode("sequence").alias("token")).distinct()
    doc_tokens = _find_tokens(
        docs,
        F.broadcast(vocabulary) if n_tokens <= MAX_BROADCAST_TOKENS else vocabulary,
    )

    occurrences = doc_tokens.filter("token IS NOT NULL")
    frequencies = materialize(
        occurrences.groupBy("token").agg(F.count("*").alias("frequency")),
        "token-frequencies",
    )
    template_sets = _build_template_token_sets(templates, frequencies, min_percent)
    pairs = _containment_join(_blocks(occurrences, frequencies, step), template_sets)
    matches = materialize(_locate_matches(pairs, step), "license-matches")
    blocks = matches.select(
        "doc_id", "block", "template", "start", "stop", "label", "containment"
    )
    return LicenseScanResult(
        _aggregate_matches_by_document(
            doc_tokens.filter("position = 0").select("row", "doc_id", "n_words"),
            matches,
        ),
        blocks,
    )


def _tokenize_templates(templates: DataFrame) -> DataFrame:
    """Deduplicate templates and add a unique id (``number``) and the token ``sequence``."""
    deduplicated = (
        templates.filter("label IS NOT NULL")
        .selectExpr(
            "label",
            "coalesce(family, label) AS family",
            "text",
            "is_name IS TRUE AS is_name",
        )
        .distinct()
    )
    bigrams_sql = """if(size(words) < 2, raise_error('A template needs at least two words.'),
        transform(slice(words, 2, size(words)), (word, place) -> concat(words[place], ' ', word)))"""
    tokenized = (
        deduplicated.withColumn("words", tokenise_lowercase())
        .withColumn("sequence", F.expr(bigrams_sql))
        .drop("words")
    )
    return materialize(
        tokenized.withColumn("number", F.monotonically_increasing_id()),
        "license-templates",
    )


def _find_tokens(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each ``position`` whose ``token`` is in the vocabulary, plus position 0 so every document has a row."""
    tokenized = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        tokenise_lowercase().alias("words"),
    )
    positions = tokenized.withColumn(
        "position", F.explode_outer(F.expr("sequence(0, greatest(size(words) - 2, 0))"))
    )
    bigrams = positions.selectExpr(
        "row",
        "doc_id",
        "bigint(size(words)) AS n_words",
        "bigint(position) AS position",
        "concat(get(words, position), ' ', get(words, position + 1)) AS pair",
    )
    joined = bigrams.join(vocabulary, F.col("pair") == F.col("token"), "left")
    return materialize(
        joined.filter("token IS NOT NULL OR position = 0").drop("pair"),
        "license-tokens",
    )


def _collect_tokens_by_rarity() -> Column:
    """Aggregate distinct tokens in global order, rarest first. Tokens absent from the corpus sort before all others."""
    return F.sort_array(F.collect_set(F.struct("frequency", "token")))["token"]


def _blocks(occurrences: DataFrame, frequencies: DataFrame, step: int) -> DataFrame:
    """Return each block's sorted set of ``tokens``, and their occurrences (``places``) ordered by position."""
    block_ids = F.expr(
        f"explode(sequence(greatest(position div {step} - 1, 0), position div {step}))"
    )
    return (
        lookup_join(occurrences, frequencies, ["token"])
        .withColumn("block", block_ids)
        .groupBy("row", "doc_id", "block")
        .agg(
            _collect_tokens_by_rarity().alias("tokens"),
            F.sort_array(F.collect_list(F.struct("position", "token"))).alias("places"),
        )
    )


def _build_template_token_sets(
    templates: DataFrame, frequencies: DataFrame, min_percent: int
) -> DataFrame:
    """Add each template's sorted token set (``wanted``) and the minimum overlap required to match (``n_needed``)."""
    tokens = lookup_join(
        templates.select("number", F.explode("sequence").alias("token")),
        frequencies,
        ["token"],
    )
    token_sets = templates.join(
        tokens.groupBy("number").agg(_collect_tokens_by_rarity().alias("wanted")),
        "number",
    )
    min_overlap = F.expr(
        f"int((size(wanted) * if(is_name, 100, {min_percent}) + 99) div 100)"
    )
    return materialize(token_sets.withColumn("n_needed", min_overlap), "template-sets")


def _containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the (block, template) pairs that meet the minimum overlap, with their shared tokens in ``common``."""
    prefixes = templates.selectExpr(
        "*",
        "posexplode(slice(wanted, 1, size(wanted) - n_needed + 1)) AS (rank, token)",
    )
    probes = blocks.selectExpr("*", "posexplode(tokens) AS (own_rank, token)")
    candidates = (
        lookup_join(probes, prefixes, ["token"], "inner")
        .filter("size(tokens) >= n_needed")
        .filter("least(size(tokens) - own_rank, size(wanted) - rank) >= n_needed")
    )
    # The join emits a pair once per shared prefix token. Deduplicate by keeping the row for the rarest one.
    with_overlap = candidates.withColumn(
        "common", F.array_intersect("wanted", "tokens")
    )
    return with_overlap.filter("size(common) >= n_needed AND get(common, 0) = token")


def _locate_matches(pairs: DataFrame, step: int) -> DataFrame:
    """Compute each match's word span. To avoid duplicates, a block only reports mentions starting in its first half."""
    positions_sql = (
        "filter(places, place -> array_contains(common, place.token)).position"
    )
    is_name_start_sql = f"""place.position div {step} = block
        AND get(places, i + size(sequence) - 1).position = place.position + size(sequence) - 1
        AND slice(places, i + 1, size(sequence)).token = sequence"""
    return pairs.selectExpr(
        "row",
        "doc_id",
        "block",
        "text AS template",
        "label",
        "family",
        "is_name",
        f"array_min({positions_sql}) AS start",
        f"array_max({positions_sql}) + 2 AS stop",
        "size(common) / size(wanted) AS containment",
        f"if(is_name, filter(places, (place, i) -> {is_name_start_sql}).position, NULL) AS mentioned_at",
    )


def _aggregate_matches_by_document(
    documents: DataFrame, matches: DataFrame
) -> DataFrame:
    overlap_window = (
        Window.partitionBy("row", "is_name", "family")
        .orderBy("block")
        .rangeBetween(-1, 1)
    )
    is_notice = ~F.col("is_name") & (
        F.col("containment") == F.max("containment").over(overlap_window)
    )
    mentions = F.expr(
        "transform(mentioned_at, place -> named_struct('start', place, 'label', label))"
    )
    notice = F.when(
        F.col("is_notice"), F.struct("start", "stop", "label", "containment")
    )
    aggregated = (
        matches.repartition("row")
        .withColumn("is_notice", is_notice)
        .groupBy("row")
        .agg(
            F.flatten(F.collect_list(mentions)).alias("mentions"),
            F.collect_set(notice).alias("notices"),
        )
    )
    array_columns = {
        name: F.sort_array(F.coalesce(name, F.array()))
        for name in ("mentions", "notices")
    }
    return (
        documents.join(aggregated, "row", "left")
        .withColumns(array_columns)
        .selectExpr(
            "doc_id",
            "n_words",
            *array_columns,
            "sort_array(array_union(mentions.label, notices.label)) AS labels",
            f"coalesce(array_max(notices.containment), if(size(mentions) > 0, {MENTION_SCORE}D, 0D)) AS score",
        )
    )
