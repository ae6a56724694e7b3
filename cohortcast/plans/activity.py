"""Per-device app activity features.

Activity is defined on *expanded rows*: a device's app rows left-joined to their app's label rows, so an unlabelled
app yields a single row with a null label. That table is several times larger than the largest input, so it is only
built when it is the requested output. All other plans pre-aggregate app rows per device and app, then multiply the
counts by the number of matching label rows (``copies``).

No other operator shares the shuffles of the join between app rows and events, so adaptive query execution can split
a skewed event. The bucketed versions of both tables have skewed events already split and join without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortcast.domain import ACTIVITY_TOTALS, DEVICE_KEY, MISSING
from cohortcast.operators.grouping import group_sizes
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.skew import (
    hot_keys,
    partition_count,
    scale_shuffle_partitions,
    join_and_aggregate,
)
from cohortcast.plans import apps
from cohortcast.sources.bucketed_events import BUCKET_KEY
from cohortcast.storage import materialize

# A device without app rows is represented by one placeholder row with no app, label or category.
INACTIVE_TOTALS = {
    "device_occur": 1,
    "sum_of_labels": MISSING,
    "sum_of_app": MISSING,
    "sum_of_category": MISSING,
}

# Maps each sum of squared group sizes to its grouping column.
_GROUP_KEY_BY_TOTAL = {
    "sum_of_labels": "label_id",
    "sum_of_app": "app_id",
    "sum_of_category": "category_key",
}
# Maps each group size column of an expanded row to the total it sums to per device.
_TOTAL_BY_SIZE_COLUMN = {
    "nbr_same_app": "sum_of_app",
    "nbr_same_label": "sum_of_labels",
    "nbr_same_category": "sum_of_category",
}
_EXPANDED_COLUMNS = (
    *DEVICE_KEY,
    "row_pos",
    "app_id",
    "label_id",
    *_TOTAL_BY_SIZE_COLUMN,
    "device_occur",
    *_TOTAL_BY_SIZE_COLUMN.values(),
)


def attach_devices(app_events: DataFrame, device_events: DataFrame) -> DataFrame:
    """Add each app row's ``device_id``, plus ``event_known`` to distinguish orphan rows from anonymous events."""
    join_key = _event_join_key(device_events)
    joined_df = app_events.join(
        device_events.select(*join_key, "device_id", F.lit(True).alias("event_known")),
        join_key,
        "left",
    )
    return joined_df.select(
        *app_events.columns,
        "device_id",
        F.isnotnull("event_known").alias("event_known"),
    )


def device_app_rows(app_events: DataFrame, device_events: DataFrame) -> DataFrame:
    """Return the app rows whose event has a device, with its ``device_id``."""
    return app_events.join(
        _events_with_device_id(device_events), _event_join_key(device_events)
    )


def device_app_counts(app_events: DataFrame, device_events: DataFrame) -> DataFrame:
    """Count ``n_rows`` per ``device_id`` and ``app_id``."""
    return group_sizes(
        device_app_rows(app_events, device_events), ["device_id", "app_id"]
    )


def device_app_usage(app_events: DataFrame, device_events: DataFrame) -> DataFrame:
    """Like :func:`device_app_counts`, plus the distinct event count ``n_events``. Events must not be pre-split."""
    per_event = group_sizes(app_events, ["event_id", "app_id"])
    per_event = lookup_join(
        per_event, _events_with_device_id(device_events), ["event_id"], "inner"
    )
    return per_event.groupBy("device_id", "app_id").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_events")
    )


def device_label_counts(app_counts: DataFrame, app_labels: DataFrame) -> DataFrame:
    """Count expanded ``n_rows`` and distinct ``n_apps`` per device and ``label_id`` (-1 for unlabelled apps)."""
    labelled_df = lookup_join(
        app_counts, apps.count_app_label_pairs(app_labels), ["app_id"]
    ).fillna({"label_id": MISSING, "copies": 1})
    return labelled_df.groupBy("device_id", "label_id").agg(
        F.expr("sum(n_rows * copies)").alias("n_rows"), F.count("*").alias("n_apps")
    )


def device_category_counts(
    app_counts: DataFrame, app_labels: DataFrame, label_categories: DataFrame
) -> DataFrame:
    """Count expanded ``n_rows`` per device and category, with their ``share`` of the device's rows."""
    category_vocab = apps.fit_category_vocabulary(label_categories)
    encoded_df = apps.attach_category_codes(
        app_labels, label_categories, category_vocab
    )
    category_weights = group_sizes(encoded_df, ["app_id", "category_code"], "copies")
    weighted_df = lookup_join(app_counts, category_weights, ["app_id"]).fillna(
        {"category_code": MISSING, "copies": 1}
    )
    category_counts = weighted_df.groupBy("device_id", "category_code").agg(
        F.expr("sum(n_rows * copies)").alias("n_rows")
    )
    # Each window partition holds one row per category, so hot devices cause no skew.
    shares = category_counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("device_id"))
    )
    decoded_df = category_vocab.decode(shares, "category_code", "category")
    return decoded_df.select(
        "device_id", "category_code", "category", "n_rows", "share"
    )


def activity_totals(
    app_counts: DataFrame,
    app_labels: DataFrame,
    label_categories: DataFrame,
    exact: bool = True,
) -> DataFrame:
    """Compute the four activity totals for each device with app rows, from the output of :func:`device_app_counts`.

    ``device_occur`` counts the device's expanded rows. ``sum_of_labels``, ``sum_of_app`` and ``sum_of_category`` sum
    the *squared* sizes of its groups by label, app and category, treating null as one group. Each label has one
    category, so the sums roll up in a single chain from label to category to device.

    With ``exact``, totals are 64-bit integers and the job fails on overflow, at about three billion rows per device.
    Otherwise they are doubles, which are exact up to 2 ** 53 and cannot overflow. Models are trained on the doubles.
    """

    def roll_up(labelled_df: DataFrame) -> DataFrame:
        typed_df = (
            labelled_df
            if exact
            else labelled_df.withColumn("n_rows", F.col("n_rows").cast("double"))
        )
        return _aggregate_by_device(
            _aggregate_by_category(_aggregate_by_label(_apply_label_weights(typed_df)))
        )

    label_weights = apps.label_weights(app_labels, label_categories)
    return join_and_aggregate(
        app_counts, "device_id", label_weights, ["app_id"], roll_up
    )


def activity_group_sizes(app_counts: DataFrame, label_weights: DataFrame) -> DataFrame:
    """Count ``n_rows`` per device, ``column_name`` and ``value``: the group sizes :func:`activity_totals` squares.

    Unlike the totals, these sizes are additive across batches of app rows. The groups of a non-hot device are
    contiguous in the output, which improves state store locality.
    """

    def sum_group_sizes(labelled_df: DataFrame) -> DataFrame:
        # Unlike ``unpivot``, ``stack`` lets Spark see that the partitioning by device is preserved.
        stack_args = ", ".join(
            f"'{column}', bigint({column})" for column in _GROUP_KEY_BY_TOTAL.values()
        )
        stack_expr = (
            f"stack({len(_GROUP_KEY_BY_TOTAL)}, {stack_args}) AS (column_name, value)"
        )
        stacked_df = _apply_label_weights(labelled_df).selectExpr(
            "device_id", "n_rows", stack_expr
        )
        return stacked_df.groupBy("device_id", "column_name", "value").agg(
            F.sum("n_rows").alias("n_rows")
        )

    return join_and_aggregate(
        app_counts, "device_id", label_weights, ["app_id"], sum_group_sizes
    ).sortWithinPartitions("device_id")


def activity_total_deltas(updated_groups: DataFrame) -> DataFrame:
    """Compute the increase in each device's totals from updated :func:`activity_group_sizes`.

    Each input group has grown by ``added`` rows to a new size of ``n_rows``. Its square increases by
    ``added * (old size + new size)``, so unchanged groups are not needed.
    """
    terms = updated_groups.selectExpr(
        "device_id",
        "added",
        "if(column_name = 'app_id', 1L, 0L) AS device_occur",
        *(
            f"if(column_name = '{column}', 2 * n_rows - added, 0L) AS {total}"
            for total, column in _GROUP_KEY_BY_TOTAL.items()
        ),
    )
    return terms.groupBy("device_id").agg(
        *(_checked_sum("added", total).alias(total) for total in ACTIVITY_TOTALS)
    )


def build_expanded_rows(
    devices: DataFrame,
    app_events: DataFrame,
    device_events: DataFrame,
    app_labels: DataFrame,
    label_categories: DataFrame,
) -> DataFrame:
    """Build the expanded rows for the given devices, each with its three group sizes and its device's totals.

    All statistics are computed from pre-aggregated counts, so expanded rows are never shuffled. Non-hot devices are
    partitioned by device before their labels are exploded. Hot devices are distributed across tasks using joins.
    """

    def filter_by_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, hot_devices, ["device_id"], how)

    devices = devices.select(*DEVICE_KEY)
    with scale_shuffle_partitions(app_events):
        label_weights = materialize(
            apps.label_weights(app_labels, label_categories), "label-weights"
        )
        app_rows = device_app_rows(app_events, device_events).select(
            "row_pos", "device_id", "app_id"
        )
        app_rows = materialize(app_rows, "app-rows")
        hot_devices = hot_keys(app_rows, "device_id")
        if hot_devices.isEmpty():
            return _expand_by_device(devices, app_rows, label_weights)
        non_hot_df = _expand_by_device(
            filter_by_hot_keys(devices, "left_anti"),
            filter_by_hot_keys(app_rows, "left_anti"),
            label_weights,
        )
        hot_df = _expand_by_joins(
            filter_by_hot_keys(devices, "left_semi"),
            filter_by_hot_keys(app_rows, "left_semi"),
            label_weights,
        )
    return non_hot_df.unionByName(hot_df)


def _expand_by_device(
    devices: DataFrame, app_rows: DataFrame, label_weights: DataFrame
) -> DataFrame:
    """Expand non-hot devices, shuffling one row per device and app with arrays of its row positions and labels."""
    n_partitions = partition_count(app_rows.sparkSession, app_rows.count())
    grouped = app_rows.repartition(n_partitions, "device_id").groupBy(
        "device_id", "app_id"
    )
    app_usage = grouped.agg(
        F.count("*").alias("n_rows"),
        F.collect_list(F.struct("row_pos")).alias("positions"),
    )
    label_struct = F.struct("label_id", "category_key", "copies", "app_copies")
    labels_by_app = label_weights.groupBy("app_id").agg(
        F.collect_list(label_struct).alias("labels")
    )
    device_apps = lookup_join(
        app_usage.withColumn("positions", F.col("positions.row_pos")),
        labels_by_app,
        ["app_id"],
    )
    partitioned_df = materialize(device_apps, "device-apps").repartition(
        n_partitions, "device_id"
    )

    rollup_keys = ["device_id", "category_key", "label_id"]
    device_window, category_window, label_window = (
        Window.partitionBy(*rollup_keys[:depth]) for depth in (1, 2, 3)
    )
    size_windows = {
        "nbr_same_label": label_window,
        "nbr_same_category": category_window,
    }
    totals = {
        total: _checked_sum("n_rows", size, device_window)
        for size, total in _TOTAL_BY_SIZE_COLUMN.items()
    }
    stats_df = (
        _apply_label_weights(
            partitioned_df.select("*", F.inline_outer("labels")), "positions"
        )
        .sortWithinPartitions(*rollup_keys)
        .withColumns(
            {
                size: F.sum("n_rows").over(window)
                for size, window in size_windows.items()
            }
        )
        .withColumns(totals | {"device_occur": F.sum("n_rows").over(device_window)})
    )
    fill_values = (
        INACTIVE_TOTALS | dict.fromkeys(_TOTAL_BY_SIZE_COLUMN, MISSING) | {"copies": 1}
    )
    joined_df = devices.join(stats_df.hint("merge"), "device_id", "left").fillna(
        fill_values
    )
    exploded_df = joined_df.withColumn("row_pos", F.explode_outer("positions")).drop(
        "positions"
    )
    return exploded_df.selectExpr("*", "explode(sequence(1, copies))").select(
        *_EXPANDED_COLUMNS
    )


def _expand_by_joins(
    devices: DataFrame, app_rows: DataFrame, label_weights: DataFrame
) -> DataFrame:
    """Expand hot devices by aggregating their statistics first, then joining them back to the app rows."""
    app_counts = group_sizes(app_rows, ["device_id", "app_id"])
    weighted_df = materialize(
        _apply_label_weights(lookup_join(app_counts, label_weights, ["app_id"])),
        "weighted",
    )
    by_label = materialize(_aggregate_by_label(weighted_df), "labels")
    by_category = _aggregate_by_category(by_label)
    totals = materialize(
        devices.join(_aggregate_by_device(by_category), "device_id", "left"), "totals"
    )

    category_sizes = by_category.selectExpr(
        "device_id", "category_key", "n_rows AS nbr_same_category"
    )
    label_sizes = lookup_join(by_label, category_sizes, ["device_id", "category_key"])
    label_sizes = label_sizes.selectExpr(
        "device_id", "label_id", "n_rows AS nbr_same_label", "nbr_same_category"
    )
    stats_df = lookup_join(
        weighted_df,
        lookup_join(label_sizes, totals, ["device_id"], "inner"),
        ["device_id", "label_id"],
        "inner",
    )
    active_df = lookup_join(
        app_rows, stats_df, ["device_id", "app_id"], "inner"
    ).selectExpr("*", "explode(sequence(1, copies))")

    inactive_df = (
        totals.filter("device_occur IS NULL")
        .fillna(INACTIVE_TOTALS)
        .withColumns(dict.fromkeys(_TOTAL_BY_SIZE_COLUMN, F.lit(MISSING)))
    )
    return active_df.select(*_EXPANDED_COLUMNS).unionByName(
        inactive_df, allowMissingColumns=True
    )


def _event_join_key(device_events: DataFrame) -> list[str]:
    return [column for column in BUCKET_KEY if column in device_events.columns]


def _events_with_device_id(device_events: DataFrame) -> DataFrame:
    return device_events.filter("device_id IS NOT NULL").select(
        *_event_join_key(device_events), "device_id"
    )


def _apply_label_weights(labelled_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Scale app counts by their joined label weights, giving the expanded ``n_rows`` per device, app and label."""
    return labelled_df.selectExpr(
        "device_id",
        "app_id",
        "label_id",
        "category_key",
        "coalesce(copies, 1) AS copies",
        "n_rows * coalesce(copies, 1) AS n_rows",
        "n_rows * coalesce(app_copies, 1) AS nbr_same_app",
        *extra_cols,
    )


def _aggregate_by_label(weighted_df: DataFrame) -> DataFrame:
    return weighted_df.groupBy("device_id", "category_key", "label_id").agg(
        F.sum("n_rows").alias("n_rows"),
        _checked_sum("n_rows", "nbr_same_app").alias("sum_of_app"),
    )


def _aggregate_by_category(by_label: DataFrame) -> DataFrame:
    return by_label.groupBy("device_id", "category_key").agg(
        F.sum("n_rows").alias("n_rows"),
        _checked_sum("n_rows", "n_rows").alias("sum_of_labels"),
        _checked_sum("sum_of_app").alias("sum_of_app"),
    )


def _aggregate_by_device(by_category: DataFrame) -> DataFrame:
    sums = (
        F.sum("n_rows"),
        _checked_sum("sum_of_labels"),
        _checked_sum("sum_of_app"),
        _checked_sum("n_rows", "n_rows"),
    )
    return by_category.groupBy("device_id").agg(
        *(total.alias(name) for total, name in zip(sums, ACTIVITY_TOTALS))
    )


def _checked_sum(
    column: str, factor: str | None = None, window: WindowSpec | None = None
) -> Column:
    """Sum ``column``, optionally multiplied by ``factor``. Raises on overflow even when ANSI mode is disabled."""
    overflow_error = F.raise_error(
        "An activity total does not fit into 64 bits. Ask for totals that are not exact."
    )
    term = (
        F.coalesce(F.try_multiply(column, factor), overflow_error)
        if factor
        else F.col(column)
    )
    return F.coalesce(
        F.try_sum(term).over(window) if window else F.try_sum(term), overflow_error
    )
