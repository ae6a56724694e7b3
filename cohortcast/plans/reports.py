"""Data quality and profiling reports for the source tables and stored predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.domain import HANDSET_CODES, MODELS, SPLITS, TEST, TRAIN
from cohortcast.functions.probability import class_code
from cohortcast.operators.encoding import get_class_names
from cohortcast.operators.grouping import unpivot_columns, group_sizes, union_all
from cohortcast.operators.joins import flag_matching, lookup_join
from cohortcast.operators.sketches import distinct_sketch
from cohortcast.plans import predictions
from cohortcast.plans.activity import device_app_rows
from cohortcast.plans.devices import listed_devices
from cohortcast.plans.handsets import get_earliest_reports
from cohortcast.sources.tables import Tables


def class_distribution(labelled_devices: DataFrame) -> DataFrame:
    """Return each class's size and share, plus ``class_entropy``: the log loss of always predicting those shares."""
    classes = get_class_names(labelled_devices, "target")
    counts = group_sizes(labelled_devices, ["target"], "n_devices")
    shares = counts.withColumn(
        "share", F.col("n_devices") / counts.agg(F.sum("n_devices")).scalar()
    )
    return shares.select(
        "target",
        class_code("target", classes).alias("class_code"),
        "n_devices",
        "share",
        F.lit(len(classes)).alias("n_classes"),
        shares.selectExpr("0 - sum(share * ln(share))").scalar().alias("class_entropy"),
    )


def source_integrity(tables: Tables) -> DataFrame:
    """Check the source tables for orphaned rows, duplicates and train/test overlap, which joins would not report.

    Each check returns the ``n_rows`` of its table and the ``n_failed`` among them. Large tables are pre-aggregated
    by key before joining, so each check shuffles keys rather than rows.
    """
    train = tables["gender_age_train"]
    test = tables["gender_age_test"]
    handsets = tables["phone_brand_device_model"]
    events = tables["device_events"]
    app_events = tables["app_events"]
    app_labels = tables["app_labels"]
    categorised_labels = tables["label_categories"].filter("category IS NOT NULL")

    def summarise_check(key_counts: DataFrame, failed_count: Column) -> DataFrame:
        return key_counts.agg(
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.zeroifnull(F.sum(failed_count)).alias("n_failed"),
        )

    def check_references(
        df: DataFrame, key: str, reference_df: DataFrame, fail_on_match: bool = False
    ) -> DataFrame:
        flagged = flag_matching(
            group_sizes(df, [key]),
            reference_df.filter(F.isnotnull(key)),
            [key],
            "found",
        )
        return summarise_check(
            flagged, F.when(F.col("found") == fail_on_match, F.col("n_rows"))
        )

    def check_duplicates(df: DataFrame, *key_columns: str) -> DataFrame:
        return summarise_check(group_sizes(df, key_columns), F.col("n_rows") - 1)

    checks = {
        "test_also_train": check_references(
            test, "device_id", train, fail_on_match=True
        ),
        "test_without_handset": check_references(test, "device_id", handsets),
        "train_without_handset": check_references(train, "device_id", handsets),
        "handset_repeated": check_duplicates(handsets, "device_id"),
        "event_without_listed_device": check_references(
            events, "device_id", listed_devices(tables)
        ),
        "app_row_without_event": check_references(app_events, "event_id", events),
        "app_row_without_label": check_references(app_events, "app_id", app_labels),
        "app_row_repeated": check_duplicates(app_events, "event_id", "app_id"),
        "app_label_repeated": check_duplicates(app_labels, "app_id", "label_id"),
        "app_label_without_category": check_references(
            app_labels, "label_id", categorised_labels
        ),
    }
    return union_all(
        result.select(F.lit(name).alias("check_name"), "*")
        for name, result in checks.items()
    )


def activity_coverage(tables: Tables) -> DataFrame:
    """Count the listed devices that have a handset, events and app rows, to measure the activity models' coverage."""
    events = tables["device_events"].join(
        group_sizes(tables["app_events"], ["event_id"]), "event_id", "left"
    )
    per_device = events.groupBy("device_id").agg(
        F.count("*").alias("n_events"), F.sum("n_rows").alias("n_app_rows")
    )
    devices = listed_devices(tables).join(per_device, "device_id", "left")
    devices = flag_matching(
        devices, tables["phone_brand_device_model"], ["device_id"], "has_handset"
    )
    activity = F.expr(
        "CASE WHEN n_app_rows > 0 THEN 'apps' WHEN n_events > 0 THEN 'events_only' ELSE 'none' END"
    )
    groups = devices.groupBy("split", "has_handset", activity.alias("activity")).agg(
        F.count("*").alias("n_devices"),
        *(
            F.zeroifnull(F.sum(column)).alias(column)
            for column in ("n_events", "n_app_rows")
        ),
    )
    # Each split has at most six groups, so the window partitions stay small.
    share = F.col("n_devices") / F.sum("n_devices").over(Window.partitionBy("split"))
    return groups.select(
        "split",
        "has_handset",
        "activity",
        "n_devices",
        share.alias("share"),
        "n_events",
        "n_app_rows",
    )


def unseen_handset_levels(tables: Tables) -> DataFrame:
    """Return the brands and models that occur only in test, whose one-hot columns cannot be learned in training."""
    handsets = listed_devices(tables).join(
        get_earliest_reports(tables["phone_brand_device_model"]), "device_id"
    )
    values = unpivot_columns(handsets, HANDSET_CODES, keep=["split"]).filter(
        "value IS NOT NULL"
    )
    counts = values.groupBy("column_name", "value").agg(
        *(F.count_if(F.col("split") == split).alias(split) for split in SPLITS)
    )
    n_test = tables["gender_age_test"].agg(F.count("*")).scalar()
    return counts.filter(F.col(TRAIN) == 0).select(
        F.col("column_name").alias("feature"),
        "value",
        F.col(TEST).alias("n_devices"),
        (F.col(TEST) / n_test).alias("share"),
    )


def app_reach(tables: Tables) -> DataFrame:
    """Estimate the number of distinct devices per app and per label.

    HyperLogLog sketches are built per app and merged per label, which avoids fanning out app rows by label.
    """
    app_rows = device_app_rows(tables["app_events"], tables["device_events"])
    app_sketches = app_rows.groupBy("app_id").agg(
        distinct_sketch("device_id").alias("devices")
    )
    labelled_sketches = lookup_join(
        tables["app_labels"].distinct(), app_sketches, ["app_id"], "inner"
    )
    label_sketches = labelled_sketches.groupBy("label_id").agg(
        F.hll_union_agg("devices").alias("devices")
    )
    return union_all(
        sketches.selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id AS item_id",
            "hll_sketch_estimate(devices) AS approx_devices",
        )
        for kind, sketches in (("app", app_sketches), ("label", label_sketches))
    )


def prediction_audit(prediction_log: DataFrame, devices: DataFrame) -> DataFrame:
    """Count devices without a valid prediction, invalid rows and superseded rows per first-level model and split."""
    device_splits = predictions.with_split(devices).select("device_id", "split")
    per_device_model = (
        prediction_log.filter(F.col("model").isin(*MODELS))
        .groupBy("device_id", "model")
        .agg(
            F.count("*").alias("n_written"),
            F.count_if(predictions.is_valid()).alias("n_valid"),
        )
    )
    actual = (
        per_device_model.join(device_splits, "device_id")
        .groupBy("model", "split")
        .agg(
            F.expr("count_if(n_valid > 0)").alias("n_present"),
            F.sum("n_written").alias("n_written"),
            F.sum("n_valid").alias("n_valid"),
        )
    )
    split_counts = device_splits.agg(
        *(F.count_if(F.col("split") == split).alias(split) for split in SPLITS)
    )
    expected = split_counts.unpivot([], list(SPLITS), "split", "n_devices").withColumn(
        "model", F.explode(F.lit(list(MODELS)))
    )
    return (
        expected.join(actual, ["model", "split"], "left")
        .fillna(0)
        .selectExpr(
            "model",
            "split",
            "n_devices",
            "n_devices - n_present AS n_missing",
            "n_written - n_valid AS n_invalid",
            "n_valid - n_present AS n_superseded",
            "n_devices = n_present AS complete",
        )
    )
