"""Deduplicate handset reports to one row per device, and encode the brand and model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import HANDSET_CODES, HANDSET_POPULARITY
from cohortcast.operators.encoding import fit_sorted_vocabularies
from cohortcast.operators.grouping import attach_group_sizes, keep_first
from cohortcast.storage import materialize


def get_earliest_reports(reports: DataFrame) -> DataFrame:
    """Return the earliest report for each device, even if it contains nulls."""
    return keep_first(reports, ["device_id"], "row_pos")


def get_earliest_reports_with_conflicts(reports: DataFrame) -> DataFrame:
    """Like :func:`get_earliest_reports`, with per-device ``n_rows`` and ``n_variants`` (distinct brand/model pairs)."""
    variants = reports.groupBy("device_id", *HANDSET_CODES).agg(
        F.min("row_pos").alias("row_pos"), F.count("*").alias("copies")
    )
    earliest_reports = keep_first(
        variants,
        ["device_id"],
        "row_pos",
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_variants"),
    )
    return earliest_reports.select(
        "device_id", "row_pos", *HANDSET_CODES, "n_rows", "n_variants"
    )


def attach_handsets(devices: DataFrame, reports: DataFrame) -> DataFrame:
    """Join brand and model names onto ``devices``. ``has_handset`` distinguishes an all-null report from no report."""
    handsets = get_earliest_reports(reports).select(
        "device_id", *HANDSET_CODES, F.lit(True).alias("has_handset")
    )
    joined = devices.join(handsets, "device_id", "left")
    return joined.select(
        *devices.columns,
        *HANDSET_CODES,
        F.isnotnull("has_handset").alias("has_handset"),
    )


def handset_popularity(reports: DataFrame) -> DataFrame:
    """Return each device's brand and model names, with the number of devices that share each."""
    handsets = result = materialize(
        get_earliest_reports(reports).drop("row_pos"), "handsets"
    )
    for column, count_column in zip(HANDSET_CODES, HANDSET_POPULARITY):
        result = attach_group_sizes(result, [column], count_column, among=handsets)
    return result


def encode_handsets(reports: DataFrame) -> DataFrame:
    """Label-encode each device's brand and model in sorted order, with null as -1, and add their frequencies.

    All reported devices are included, whether or not they are in a split. Models are encoded by name alone,
    regardless of brand.
    """
    handsets = materialize(get_earliest_reports(reports).drop("row_pos"), "handsets")
    vocabularies = fit_sorted_vocabularies(handsets, HANDSET_CODES)
    for column, count_column in zip(HANDSET_CODES, HANDSET_POPULARITY):
        handsets = vocabularies[column].encode(
            handsets, column, column, count=count_column
        )
    return handsets
