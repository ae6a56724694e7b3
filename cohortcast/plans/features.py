"""Build the handset and activity feature tables: one row per split and listed device, with null ``target`` for test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import (
    ACTIVITY_FEATURES,
    ACTIVITY_FLAGS,
    DEVICE_KEY,
    HANDSET_CODES,
    HANDSET_POPULARITY,
    MISSING,
)
from cohortcast.operators.selection import first_rows
from cohortcast.operators.skew import materialise_if_large, scale_shuffle_partitions
from cohortcast.plans.activity import (
    INACTIVE_TOTALS,
    activity_totals,
    device_app_counts,
)
from cohortcast.plans.devices import listed_devices
from cohortcast.plans.handsets import encode_handsets
from cohortcast.session import run_concurrently
from cohortcast.sources.tables import ALL_SOURCES, HANDSET_SOURCES, Tables


def handset_features(tables: Tables) -> DataFrame:
    """Return each device's encoded brand and model, using -1 for a null value or a missing handset."""
    tables.require(HANDSET_SOURCES)
    return devices_with_handsets(tables).select(*DEVICE_KEY, "target", *HANDSET_CODES)


def activity_features(
    tables: Tables, app_row_limit: int | None = None, exact: bool = True
) -> DataFrame:
    """Return each device's handset codes and frequencies, three activity flags and four activity totals.

    The flags are 1 for a device with app rows and -1 otherwise. ``app_row_limit`` reads only the first N app rows,
    for quick trial runs, so devices whose rows all fall past the limit appear inactive. If ``exact`` is false, the
    totals are computed as doubles to avoid overflow.
    """
    tables.require(ALL_SOURCES)
    app_events, device_events = tables.joinable_events()
    if app_row_limit is not None:
        app_events = first_rows(app_events, "row_pos", app_row_limit)
    app_counts = device_app_counts(app_events, device_events)
    with scale_shuffle_partitions(app_events):
        devices, totals = run_concurrently(
            tables.spark,
            [
                lambda: devices_with_handsets(tables),
                lambda: activity_totals(
                    app_counts, tables["app_labels"], tables["label_categories"], exact
                ),
            ],
        )
        features = with_activity(devices, totals).select(
            *DEVICE_KEY, "target", *ACTIVITY_FEATURES
        )
        return materialise_if_large(features, "features")


def with_activity(devices: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the activity flags and totals to ``devices``. Devices missing from ``totals`` are treated as inactive."""
    return flag_activity(devices.join(totals, "device_id", "left"))


def flag_activity(features: DataFrame) -> DataFrame:
    """Derive the activity flags from the totals, and fill null totals with the defaults for an inactive device."""
    is_active = F.when(F.isnotnull("device_occur"), 1).otherwise(MISSING)
    return features.withColumns(dict.fromkeys(ACTIVITY_FLAGS, is_active)).fillna(
        INACTIVE_TOTALS
    )


def devices_with_handsets(tables: Tables) -> DataFrame:
    """Join the listed devices to their handset codes and frequencies."""
    handsets = encode_handsets(tables["phone_brand_device_model"])
    return (
        listed_devices(tables)
        .join(handsets, "device_id", "left")
        .fillna(MISSING, HANDSET_CODES + HANDSET_POPULARITY)
    )
