"""Build per-device event time, location and app usage features, which complement the activity features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import DEVICE_KEY
from cohortcast.operators.selection import medians
from cohortcast.plans.activity import device_app_rows
from cohortcast.plans.devices import listed_devices
from cohortcast.sources.tables import Tables

# Event count columns for each six-hour period of the day, starting at midnight.
DAY_PARTS = ("n_night", "n_morning", "n_afternoon", "n_evening")

# Devices report (0, 0) when their location is unknown. The range checks also exclude NaN.
_HAS_VALID_LOCATION = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND (longitude != 0 OR latitude != 0)"


def usage_features(tables: Tables) -> DataFrame:
    """Return usage features per split and listed device. Without data, counts are 0 and medians and shares are null.

    Counts use two-stage aggregation, first by device and date or app, to spread skewed devices across tasks.
    """
    events = tables["device_events"].filter("device_id IS NOT NULL")
    features = listed_devices(tables)
    app_rows = device_app_rows(*tables.joinable_events())
    for summary in (
        event_counts(events),
        median_positions(events),
        app_usage_stats(app_rows),
    ):
        features = features.join(summary, "device_id", "left")
    event_columns = ["n_events", "n_days", *DAY_PARTS, "n_located"]
    app_columns = ["n_apps", "n_active_apps"]
    features = features.fillna(0, event_columns + app_columns)
    return features.select(
        *DEVICE_KEY,
        *event_columns,
        "median_longitude",
        "median_latitude",
        *app_columns,
        "active_share",
    )


def event_counts(events: DataFrame) -> DataFrame:
    """Count each device's events (in total, per part of the day and with a valid location) and its days with events."""
    count_exprs = {
        "n_events": F.count("*"),
        **{
            name: F.count_if(F.expr(f"hour(event_time) div 6 = {index}"))
            for index, name in enumerate(DAY_PARTS)
        },
        "n_located": F.count_if(F.expr(_HAS_VALID_LOCATION)),
    }
    grouped_by_day = events.groupBy("device_id", F.to_date("event_time").alias("day"))
    daily_counts = grouped_by_day.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return daily_counts.groupBy("device_id").agg(
        F.count("day").alias("n_days"),
        *(F.sum(name).alias(name) for name in count_exprs),
    )


def median_positions(events: DataFrame) -> DataFrame:
    """Compute ``median_longitude`` and ``median_latitude`` independently for each device with a valid location."""
    valid_locations = events.filter(_HAS_VALID_LOCATION).selectExpr(
        "device_id", "longitude AS median_longitude", "latitude AS median_latitude"
    )
    return medians(
        valid_locations, "device_id", ["median_longitude", "median_latitude"]
    )


def app_usage_stats(app_rows: DataFrame) -> DataFrame:
    """Compute ``n_apps``, ``n_active_apps`` (active at least once) and ``active_share`` for each device.

    ``active_share`` only considers rows where ``is_active`` is 0 or 1.
    """
    per_app = app_rows.groupBy("device_id", "app_id").agg(
        F.count_if(F.col("is_active") == 1).alias("n_active"),
        F.count_if(F.col("is_active").isin(0, 1)).alias("n_known"),
    )
    return per_app.groupBy("device_id").agg(
        F.count("*").alias("n_apps"),
        F.count_if(F.col("n_active") > 0).alias("n_active_apps"),
        F.try_divide(F.sum("n_active"), F.sum("n_known")).alias("active_share"),
    )
