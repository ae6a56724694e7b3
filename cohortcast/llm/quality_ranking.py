"""Rank documents by quality with a Bradley-Terry model, and threshold the ranking at a quantile.

A document's *strength* is a linear function of its text features. The probability that one document is preferred to
another is the logistic function of their difference in strength. The weights are fitted to preference pairs, which
can come from raters or be derived from binary quality labels.

The features cover surface form and vocabulary, the latter as hashed word and byte-bigram frequencies. They are
computed once and materialized. The pairs stay on the executors, which return only partial sums for each Newton step.

Rated data rarely includes well-formed gibberish, so each winner is also paired with a synthetic negative that has the
same form features but scrambled spelling. This teaches the model the vocabulary of high-quality text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    Tokens,
    annotate,
    to_binary_array,
    hash_values,
    get_byte_buffers,
    split_batches,
)
from cohortcast.llm.corpus import sample_labels, create_large_scratch_table
from cohortcast.llm.logistic import LossAndDerivatives, logistic_loss, minimise
from cohortcast.llm.shingles import hash_shingles
from cohortcast.storage import ScratchTable, materialize, short_lived_scratch

# Each pattern defines a feature: the fraction of a text's words that match it.
WORD_PATTERNS = {
    "short": r"^\pL{1,3}\pP?$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}\p{Lu}",
    "without a letter": r"^\PL+$",
    "with a digit": r"\pN",
    "with a symbol": r"[\pS#%&*@_\\{}\[\]]",
    "ending a sentence": r"\pL[.!?]$",
    "before a comma": r"\pL,$",
    "with doubled marks": r"[!?]{2}",
}
N_FORM_FEATURES = 2 * (len(WORD_PATTERNS) + 2) + 2
# Number of hash buckets for words and for byte bigrams.
N_WORD_PLACES, N_PAIR_PLACES = 256, 101
N_FEATURES = N_FORM_FEATURES + N_WORD_PLACES + N_PAIR_PLACES
PENALTY = 0.1

# Storage layout of a text's features. The square root of each bucket frequency is quantized to 0-255.
_FEATURE_DTYPE = np.dtype(
    [
        ("form", "<f4", N_FORM_FEATURES),
        ("vocabulary", "u1", N_WORD_PLACES + N_PAIR_PLACES),
    ]
)
_PAIRS_PER_TASK = 12_500

# Bin width and clipping limit for strengths. These bound the size of the histogram regardless of corpus size.
STRENGTH_STEP, MAX_STRENGTH = 0.001, 100.0
# Number of candidate quantiles evaluated when tuning the threshold on labels.
N_QUANTILES = 2000


@dataclass(frozen=True)
class QualityModel:
    """A fitted Bradley-Terry model. ``threshold`` is the strength at ``quantile`` of the training corpus."""

    weights: Sequence[float]
    quantile: float
    threshold: float

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``strength``, ``score`` and ``predicted`` columns.

        ``score`` is the probability of being preferred to a document at the threshold, and ``predicted`` is 1 when it
        is at least 0.5, so documents tied at the threshold are all kept. Null or empty text has strength 0, and long
        texts are not truncated. Rows are scored independently, so duplicates get identical results and empty input
        gives empty output. Existing columns with these names are overwritten.
        """
        return self.judge(
            annotate(
                docs,
                "strength double",
                lambda texts: [
                    _compute_strengths(_extract_feature_records(texts), self.weights)
                ],
            )
        )

    def judge(self, strengths: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` to a DataFrame that already has a ``strength`` column."""
        score = 1 / (1 + F.exp(self.threshold - _clipped_strength()))
        return strengths.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )


@dataclass(frozen=True)
class RankingResult:
    """A fitted model, with ``doc_id``, ``strength``, ``score`` and ``predicted`` for each row of its training corpus."""

    model: QualityModel
    scores: DataFrame


def fit_from_preferences(
    docs: DataFrame, preferences: DataFrame, quantile: float, max_pairs: int = 100_000
) -> QualityModel:
    """Fit on at most ``max_pairs`` ``(winner_id, loser_id)`` pairs, and set the threshold at the corpus ``quantile``.

    Pairs with a null or unknown id are ignored. With no pairs, all strengths are 0 and every document is kept.
    """
    with short_lived_scratch():
        weights, strengths = _fit(docs, preferences, max_pairs)
        return QualityModel(
            weights,
            quantile,
            float(
                _compute_quantiles(_bin_strengths(strengths), np.array([quantile]))[0]
            ),
        )


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> QualityModel:
    """Run :func:`rank_by_labels` and return only the model."""
    with short_lived_scratch():
        return rank_by_labels(docs, labels, max_labels).model


def rank_by_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> RankingResult:
    """Fit on positive/negative pairs built from at most ``max_labels`` documents with a ``quality`` label of 1 or 0.

    The threshold is the corpus quantile that misclassifies the fewest of those documents, taking the middle candidate
    on ties. The scores match :meth:`QualityModel.apply`, including edge cases, but need no second pass over the text.
    """
    sampled_labels = materialize(sample_labels(labels, "quality", max_labels), "labels")
    weights, strengths = _fit(docs, labels_to_preferences(sampled_labels), max_labels)
    binned_df = _bin_strengths(strengths)
    quantiles = np.arange(N_QUANTILES) / N_QUANTILES
    thresholds = _compute_quantiles(binned_df, quantiles)
    bin_totals_df = (
        binned_df.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("bin")
        .agg(F.sum(2 * F.col("label") - 1))
    )
    bins, net_positives = (
        np.array(sorted(bin_totals_df.collect()), np.int64).reshape(-1, 2).T
    )
    errors = np.concatenate([[0], np.cumsum(net_positives)])[
        np.searchsorted(bins * STRENGTH_STEP, thresholds)
    ]
    best = np.flatnonzero(errors == errors.min())
    model = QualityModel(
        weights,
        float(quantiles[best[len(best) // 2]]),
        float(thresholds[best[len(best) // 2]]),
    )
    return RankingResult(model, model.judge(strengths))


def labels_to_preferences(labels: DataFrame) -> DataFrame:
    """Pair each ``(doc_id, label)`` row with a document of the opposite label from the same small hash bucket."""
    label_counts = dict(labels.groupBy("label").count().collect())
    n_groups = max(min(label_counts.get(0, 0), label_counts.get(1, 0)) // 3, 1)
    grouped_df = labels.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", F.lit("group")), F.lit(n_groups))
    )
    opponent_id = F.min_by("doc_id", F.xxhash64("doc_id", F.lit("rival"))).alias(
        "rival"
    )
    opponents_df = grouped_df.groupBy("group", (1 - F.col("label")).alias("label")).agg(
        opponent_id
    )
    pairs = grouped_df.join(opponents_df, ["group", "label"])
    return pairs.selectExpr(
        "if(label = 1, doc_id, rival) AS winner_id",
        "if(label = 1, rival, doc_id) AS loser_id",
    )


def _extract_feature_records(texts: pa.Array) -> np.ndarray:
    words = Tokens.words(texts)
    records = np.empty(len(texts), _FEATURE_DTYPE)
    records["form"] = _form_features(words)
    records["vocabulary"] = np.rint(255 * _vocabulary_features(words))
    return records


def _records_to_vectors(records: np.ndarray) -> np.ndarray:
    return np.column_stack([records["form"], records["vocabulary"] / 255])


def _expected_permuted_features(vectors: np.ndarray) -> np.ndarray:
    """Return the expected feature vectors under a random permutation of the word and byte-bigram hash buckets."""
    form, *hashed_blocks = np.split(
        vectors, [N_FORM_FEATURES, N_FORM_FEATURES + N_WORD_PLACES], axis=1
    )
    return np.column_stack(
        [
            form,
            *(
                np.broadcast_to(block.mean(axis=1, keepdims=True), block.shape)
                for block in hashed_blocks
            ),
        ]
    )


def _compute_strengths(records: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Compute strengths, summing row by row so that a result does not depend on the row's position in the batch."""
    return (_records_to_vectors(records) * weights).sum(axis=1)


def _unpack_feature_records(features: pa.Array) -> np.ndarray:
    return get_byte_buffers(features)[0].view(_FEATURE_DTYPE)


def _vocabulary_features(words: Tokens) -> np.ndarray:
    """Return each text's square-rooted hash bucket frequencies for lowercased words and within-word byte bigrams."""
    lowercased = pc.utf8_lower(words.distinct)
    data, offsets = get_byte_buffers(lowercased)
    is_bigram_end = np.ones(len(data) + 1, bool)
    is_bigram_end[offsets] = False
    bigram_ends = np.flatnonzero(is_bigram_end)
    bigram_buckets = (
        (data[bigram_ends - 1].astype(np.int32) << 8 | data[bigram_ends])
        % N_PAIR_PLACES
    ).astype(np.uint8)
    word_buckets = (hash_values(lowercased) % N_WORD_PLACES).astype(np.int64)
    bigram_features = _sqrt_bucket_frequencies(
        *words.expand(bigram_buckets, np.searchsorted(bigram_ends, offsets)),
        N_PAIR_PLACES,
    )
    return np.column_stack(
        [
            _sqrt_bucket_frequencies(
                word_buckets[words.codes], words.bounds, N_WORD_PLACES
            ),
            bigram_features,
        ]
    )


def _sqrt_bucket_frequencies(
    buckets: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> np.ndarray:
    totals = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(totals)) * n_buckets, totals) + buckets
    return np.sqrt(
        np.bincount(flat_indices, minlength=len(totals) * n_buckets).reshape(
            -1, n_buckets
        )
        / (totals[:, None] + 3)
    )


def _form_features(words: Tokens) -> np.ndarray:
    """Return per-text pattern and repetition ratios, their square roots, log word count and log mean word length."""
    pattern_matches = [
        pc.match_substring_regex(words.distinct, pattern)
        for pattern in WORD_PATTERNS.values()
    ]
    word_features = [
        column.to_numpy(zero_copy_only=False)
        for column in (*pattern_matches, pc.utf8_length(words.distinct))
    ]
    totals = words.totals(np.array(word_features, float).T)

    rows = words.owners
    adjacent_repeat_rows = rows[1:][
        (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
    ]
    repeated_trigrams = np.maximum(
        words.counts - 2 - np.diff(hash_shingles(words, 3)[1]), 0
    )
    # Smooth the denominator with a pseudo-count so that a single word cannot produce an extreme ratio.
    counts = np.column_stack(
        [
            totals[:, :-1],
            np.bincount(adjacent_repeat_rows, minlength=len(totals)),
            repeated_trigrams,
        ]
    )
    ratios = counts / (words.counts[:, None] + 3)
    mean_word_length = totals[:, -1] / np.maximum(words.counts, 1)
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            np.log1p(words.counts) / 10,
            np.log1p(mean_word_length) / 3,
        ]
    )


def _fit(
    docs: DataFrame, preferences: DataFrame, max_pairs: int
) -> tuple[list[float], DataFrame]:
    """Return the fitted weights and a materialized DataFrame of each row's ``doc_id`` and ``strength``."""

    def pack_features(texts: pa.Array) -> list:
        return [
            to_binary_array(
                _extract_feature_records(texts).view(np.uint8),
                np.arange(len(texts) + 1) * _FEATURE_DTYPE.itemsize,
            )
        ]

    feature_table = create_large_scratch_table(
        annotate(docs, "features binary", pack_features).select("doc_id", "features"),
        "features",
    )
    weights = _fit_weights(feature_table.rows, preferences, max_pairs)
    strength_udf = F.arrow_udf(
        lambda features: pa.array(
            _compute_strengths(_unpack_feature_records(features), weights)
        ),
        "double",
    )
    strengths = materialize(
        feature_table.rows.select("doc_id", strength_udf("features").alias("strength")),
        "strengths",
    )
    feature_table.drop()
    return weights, strengths


def _fit_weights(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int
) -> list[float]:
    """Minimise the logistic loss on the differences between winner and loser features."""
    id_cols = ["winner_id", "loser_id"]
    sampled_pairs = (
        preferences.select(*id_cols)
        .dropna()
        .orderBy(F.xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    pairs = materialize(sampled_pairs, "pairs")
    doc_ids = pairs.select(F.explode(F.array(*id_cols)).alias("doc_id"))
    matched_df = features_df.join(F.broadcast(doc_ids), "doc_id", "left_semi")
    deduplicated_df = matched_df.groupBy("doc_id").agg(
        F.min("features").alias("features")
    )
    for id_col in id_cols:
        pairs = pairs.join(deduplicated_df.toDF(id_col, f"{id_col}_features"), id_col)
    pair_table = ScratchTable(
        pairs.select(*(f"{id_col}_features" for id_col in id_cols)), "compared"
    )
    training_df = pair_table.rows.toDF("winner", "loser").coalesce(
        max(max_pairs // _PAIRS_PER_TASK, 1)
    )
    weights = minimise(
        lambda trial_weights: _pairwise_loss(training_df, trial_weights),
        np.zeros(N_FEATURES),
        PENALTY,
    )
    pair_table.drop()
    return weights.tolist()


def _pairwise_loss(pairs: DataFrame, weights: np.ndarray) -> LossAndDerivatives:
    """Return the loss, gradient and Hessian over all pairs.

    Each task returns a single fixed-size array, which includes only the upper triangle of the Hessian.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        upper_indices = np.triu_indices(N_FEATURES)
        sums = np.zeros(1 + N_FEATURES + len(upper_indices[0]))
        for batch in split_batches(batches, by="winner"):
            winners, losers = (
                _records_to_vectors(_unpack_feature_records(batch[side]))
                for side in ("winner", "loser")
            )
            differences = np.concatenate(
                [winners - losers, winners - _expected_permuted_features(winners)]
            )
            loss, gradient, hessian = logistic_loss(
                differences, np.ones(len(differences)), weights
            )
            sums += np.concatenate([[loss], gradient, hessian[upper_indices]])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    upper_indices = np.triu_indices(N_FEATURES)
    upper_hessian = np.zeros((N_FEATURES, N_FEATURES))
    partial_sums = (
        np.frombuffer(buffer)
        for [buffer] in pairs.mapInArrow(aggregate_partition, "sums binary").collect()
    )
    [loss], gradient, upper_hessian[upper_indices] = np.split(
        sum(partial_sums, np.zeros(1 + N_FEATURES + len(upper_indices[0]))),
        [1, 1 + N_FEATURES],
    )
    return loss, gradient, upper_hessian + np.triu(upper_hessian, 1).T


def _clipped_strength() -> Column:
    return F.greatest(F.least("strength", F.lit(MAX_STRENGTH)), F.lit(-MAX_STRENGTH))


def _bin_strengths(strengths: DataFrame) -> DataFrame:
    return strengths.select(
        "doc_id",
        F.round(_clipped_strength() / STRENGTH_STEP).cast("bigint").alias("bin"),
    )


def _compute_quantiles(binned_df: DataFrame, quantiles: np.ndarray) -> np.ndarray:
    """Return a strength threshold for each quantile, with at most that fraction of documents below it.

    Thresholds lie midway between adjacent non-empty bins.
    """
    histogram = binned_df.groupBy("bin").count().toArrow().sort_by("bin")
    if not len(histogram):
        return np.zeros(len(quantiles))
    bins = histogram["bin"].to_numpy()
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    midpoints = (bins + np.concatenate([bins[:1] - 1, bins[:-1]])) / 2 * STRENGTH_STEP
    return midpoints.take(
        np.searchsorted(
            cumulative_counts, quantiles * cumulative_counts[-1], side="right"
        ),
        mode="clip",
    )
