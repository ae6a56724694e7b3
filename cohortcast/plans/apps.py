"""Lookups and encodings for apps, app labels and label categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import MISSING
from cohortcast.operators.encoding import Vocabulary, fit_first_seen, fit_sorted
from cohortcast.operators.grouping import attach_group_sizes, group_sizes
from cohortcast.operators.joins import lookup_join


def count_app_label_pairs(app_labels: DataFrame) -> DataFrame:
    """Return one row per ``app_id`` and ``label_id``, with the pair's number of occurrences in ``copies``."""
    return group_sizes(app_labels, ["app_id", "label_id"], "copies")


def category_keys(label_categories: DataFrame) -> DataFrame:
    """Map each categorised ``label_id`` to a surrogate ``category_key``, far cheaper to shuffle than the name."""
    categorised_df = label_categories.filter("category IS NOT NULL")
    surrogate_keys = categorised_df.groupBy("category").agg(
        F.min("label_id").alias("category_key")
    )
    return lookup_join(categorised_df, surrogate_keys, ["category"]).select(
        "label_id", "category_key"
    )


def attach_categories(df: DataFrame, label_categories: DataFrame) -> DataFrame:
    """Add the ``category`` name for each row's ``label_id``, or null for an unknown label."""
    return lookup_join(
        df, label_categories.select("label_id", "category"), ["label_id"]
    )


def fit_category_vocabulary(label_categories: DataFrame) -> Vocabulary:
    return fit_first_seen(label_categories, "category", "row_pos")


def attach_category_codes(
    df: DataFrame, label_categories: DataFrame, category_vocab: Vocabulary
) -> DataFrame:
    """Add the ``category_code`` for each row's ``label_id``, or -1 for an unknown label or a null category."""
    codes = category_vocab.encode(label_categories, "category", "category_code").select(
        "label_id", "category_code"
    )
    return lookup_join(df, codes, ["label_id"]).fillna(MISSING, ["category_code"])


def labels_of_seen_apps(app_labels: DataFrame, app_vocab: Vocabulary) -> DataFrame:
    """Filter ``app_labels`` to the apps in the vocabulary and add their ``app_code``."""
    return app_vocab.encode(app_labels, "app_id", "app_code").filter(
        "app_code IS NOT NULL"
    )


def fit_app_and_label_vocabularies(
    app_events: DataFrame, app_labels: DataFrame
) -> tuple[Vocabulary, Vocabulary]:
    """Fit sorted vocabularies for the apps seen in events and for those apps' labels."""
    app_vocab = fit_sorted(app_events, "app_id")
    return app_vocab, fit_sorted(labels_of_seen_apps(app_labels, app_vocab), "label_id")


def encode_app_labels(
    app_events: DataFrame, app_labels: DataFrame, label_categories: DataFrame
) -> DataFrame:
    """Add app, label and category codes to the labels of seen apps. ``label_occurence`` also counts unseen apps."""
    app_vocab, label_vocab = fit_app_and_label_vocabularies(app_events, app_labels)
    per_label = label_vocab.encode(
        group_sizes(app_labels, ["label_id"], "label_occurence"),
        "label_id",
        "label_code",
    )
    per_label = attach_category_codes(
        per_label, label_categories, fit_category_vocabulary(label_categories)
    )
    encoded_df = lookup_join(
        labels_of_seen_apps(app_labels, app_vocab), per_label, ["label_id"]
    )
    return encoded_df.select(
        "app_id",
        "label_id",
        "app_code",
        "label_code",
        "category_code",
        "label_occurence",
    )


def label_weights(app_labels: DataFrame, label_categories: DataFrame) -> DataFrame:
    """Extend :func:`count_app_label_pairs` with ``category_key`` and ``app_copies``, the app's total label rows."""
    weights = attach_group_sizes(
        count_app_label_pairs(app_labels), ["app_id"], "app_copies", among=app_labels
    )
    return lookup_join(weights, category_keys(label_categories), ["label_id"])
