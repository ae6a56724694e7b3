from datetime import datetime

import pyarrow as pa
import pytest

from cohortcast import storage
from cohortcast.domain import ACTIVITY_TOTALS
from cohortcast.learners import BoostedTrees, Examples
from cohortcast.operators import skew
from cohortcast.plans import activity, apps, features, matrices, usage
from cohortcast.queries.activity import (
    ACTIVITY_TOTALS_SQL,
    OCCURRENCE_COUNTS_SQL,
    TRIAL_ACTIVITY_FEATURES_SQL,
    activity_features_first_rows,
    occurrence_counts,
)
from cohortcast.queries.metrics import log_loss
from cohortcast.queries.predictions import fold_average
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import create_small_df
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.tables import FLOAT_UNSAFE_ID, WORKED_EXAMPLE, write_tables

COUNTS_SCHEMA = "device_id bigint, app_id bigint, n_rows bigint"


@pytest.fixture
def example(spark, tmp_path):
    return ParquetTables(spark, write_tables(tmp_path, WORKED_EXAMPLE))


def compute_activity_totals(tables):
    counts = activity.device_app_counts(tables["app_events"], tables["device_events"])
    return activity.activity_totals(
        counts, tables["app_labels"], tables["label_categories"]
    )


def test_activity_features_match_worked_example(example):
    assert {
        row.device_id: tuple(row)[3:]
        for row in features.activity_features(example).collect()
    } == {
        # The second handset is ignored, and the duplicate label counts twice: 6^2 + 2^2, 4^2 + 4^2 and 8^2.
        1: (1, 1, 3, 3, 1, 1, 1, 8, 40, 32, 64),
        2: (0, 2, 2, 2, 1, 1, 1, 3, 3, 5, 5),
        # One unlabelled app.
        3: (1, 2, 3, 2, 1, 1, 1, 1, 1, 1, 1),
        # An event without app rows.
        4: (2, 3, 1, 1, -1, -1, -1, 1, -1, -1, -1),
        # No handset and no event.
        5: (-1, -1, -1, -1, -1, -1, -1, 1, -1, -1, -1),
        # A null category, an unknown label and an unlabelled app are grouped as one category: 3^2 + 1^2.
        6: (1, 1, 3, 3, 1, 1, 1, 4, 4, 10, 10),
        # A null brand has no code, but still has a popularity value.
        FLOAT_UNSAFE_ID: (-1, 1, 1, 3, -1, -1, -1, 1, -1, -1, -1),
    }


def test_activity_features_use_defaults_when_other_sources_are_empty(spark, tmp_path):
    sources = {
        name: rows if name.startswith("gender_age") else []
        for name, rows in WORKED_EXAMPLE.items()
    }
    rows = features.activity_features(
        ParquetTables(spark, write_tables(tmp_path, sources))
    ).collect()
    assert [tuple(row)[3:] for row in rows] == [
        (-1, -1, -1, -1, -1, -1, -1, 1, -1, -1, -1)
    ] * 7


@pytest.mark.parametrize("time_zone", ["UTC", "America/New_York"])
def test_usage_features_match_worked_example(
    spark, tmp_path, spark_settings, time_zone
):
    events = [
        (10, 1, datetime(2025, 3, 9, 2, 30), 180.0, 0.0),
        (11, 1, datetime(2025, 3, 9, 5, 59, 59, 999_999), -10.0, 90.0),
        (12, 1, datetime(2025, 3, 9, 6), 0.0, 0.0),
        (13, 1, datetime(2025, 3, 10, 23, 59), float("nan"), 5.0),
        (14, 1, None, 180.5, 5.0),
        (15, 6, None, None, 5.0),
    ]
    app_rows = [
        (1, 10, 7, 1),
        (2, 10, 7, 1),
        (3, 11, 7, 0),
        (4, 11, 8, 0),
        (5, 14, 9, 2),
        (6, 15, 7, None),
    ]
    sources = WORKED_EXAMPLE | {"device_events": events, "app_events": app_rows}
    tables = ParquetTables(spark, write_tables(tmp_path, sources))
    with spark_settings({"spark.sql.session.timeZone": time_zone}):
        actual = {
            row.device_id: tuple(row)[2:]
            for row in usage.usage_features(tables).collect()
        }
    assert actual[1] == (5, 2, 2, 1, 0, 1, 2, 85.0, 45.0, 3, 1, 0.5)
    assert actual[6] == (1, 0, 0, 0, 0, 0, 0, None, None, 1, 0, None)
    assert (
        actual[2] == (0, 0, 0, 0, 0, 0, 0, None, None, 0, 0, None) and len(actual) == 7
    )


def test_row_limit_follows_source_order(spark, sample_dir):
    assert_same_rows(
        activity_features_first_rows(spark, sample_dir),
        run_sql(TRIAL_ACTIVITY_FEATURES_SQL, sample_dir),
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_activity_totals_match_sql_with_hot_keys(
    spark, awkward_dir, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_ORDINARY_ROWS", 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    totals = compute_activity_totals(ParquetTables(spark, awkward_dir))
    assert "Union" in get_physical_plan(totals)
    assert_same_rows(totals, run_sql(ACTIVITY_TOTALS_SQL, awkward_dir))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "rows_per_app",
    [[3_100_000_000], [2_200_000_000] * 2],
    ids=["in a square", "in a sum"],
)
def test_exact_totals_raise_on_overflow(
    spark, example, spark_settings, ansi, rows_per_app
):
    counts = create_small_df(
        spark, [(1, -app, n) for app, n in enumerate(rows_per_app)], COUNTS_SCHEMA
    )
    with spark_settings({"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="does not fit into 64 bits"
    ):
        totals = activity.activity_totals(
            counts, example["app_labels"], example["label_categories"]
        )
        totals.select("sum_of_app").collect()


def test_inexact_totals_support_training_beyond_bigint_range(spark, example):
    counts = create_small_df(
        spark,
        [(device, -1, 3_100_000_000 if device < 9 else 5) for device in range(18)],
        COUNTS_SCHEMA,
    )
    totals = activity.activity_totals(
        counts, example["app_labels"], example["label_categories"], exact=False
    )
    df = totals.selectExpr(
        "*", "if(device_id < 9, 'busy', 'quiet') AS target", "0 AS fold"
    )
    examples = Examples(
        df, ["device_id"], ACTIVITY_TOTALS, ["busy", "quiet"], n_folds=1
    )
    busy_row = (
        BoostedTrees(depth=1, rate=1, max_rounds=1)
        .fit(examples)
        .predict(df)
        .where("device_id = 0")
        .first()
    )
    assert (
        busy_row.sum_of_category == pytest.approx(3.1e9**2)
        and busy_row.probability[0] > 0.7
    )


@pytest.mark.parametrize(
    "build", [features.handset_features, features.activity_features]
)
def test_missing_source_column_raises(spark, tmp_path, build):
    invalid_sources = WORKED_EXAMPLE | {
        "phone_brand_device_model": pa.table({"row_pos": [1], "device_id": [1]})
    }
    with pytest.raises(ValueError, match="lacks these columns: phone_brand"):
        build(ParquetTables(spark, write_tables(tmp_path, invalid_sources)))


@pytest.mark.parametrize("query", [log_loss, fold_average])
def test_prediction_queries_avoid_sort_aggregate(spark, tiny_dir, query):
    assert "SortAggregate" not in get_physical_plan(query(spark, tiny_dir))


def test_hot_event_key_triggers_skew_join(spark, as_if_large):
    app_events = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS event_id", "id AS app_id"
    )
    events = spark.range(5_000).selectExpr(
        "id % 5000 AS event_id", "id % 100 AS device_id"
    )
    counts = activity.device_app_counts(app_events, events)
    assert counts.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(counts)


def test_activity_totals_shuffle_once_without_skew(example):
    assert (
        get_physical_plan(compute_activity_totals(example)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_event_table_scans_are_pruned_to_key_columns(example):
    plan = get_physical_plan(
        activity.device_app_counts(example["app_events"], example["device_events"])
    )
    assert "ReadSchema: struct<event_id:bigint,app_id:bigint>" in plan
    assert "ReadSchema: struct<event_id:bigint,device_id:bigint>" in plan
    assert "IsNotNull(device_id)" in plan


def test_feature_plan_avoids_expensive_operators(example):
    plan = get_physical_plan(features.activity_features(example))
    assert not [
        node
        for node in ("Python", "Window", "SinglePartition", "Cartesian", "NestedLoop")
        if node in plan
    ]


def test_device_without_apps_has_empty_app_vector(example):
    vectors = {
        row.device_id: row.features
        for row in matrices.app_matrix(example).matrix.whole().rows.collect()
    }
    # Apps 100 to 400 map to indices 0 to 3, and labels 5 to 9 map to indices 4 to 8.
    assert tuple(vectors[1]) == (9, [0, 1, 6, 7], [1.0] * 4)
    assert tuple(vectors[5]) == (9, [], [])
    assert len(vectors) == 7


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_partition_size_stays_bounded_as_label_join_grows(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 1_000)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    # The only app in use has ten labels, although the average is just over one label per app.
    labels = spark.range(1_000).selectExpr(
        "if(id < 10, 0, id) AS app_id", "id AS label_id"
    )
    categories = create_small_df(
        spark, [(0, "games")], "label_id bigint, category string"
    )
    for n_devices in (1_000, 4_000):
        counts = spark.range(n_devices).selectExpr(
            "id AS device_id", "0L AS app_id", "1L AS n_rows"
        )
        totals = activity.activity_totals(counts, labels, categories)
        actual = totals.selectExpr(
            "spark_partition_id() AS task", "device_occur"
        ).toPandas()
        assert actual.device_occur.tolist() == [10] * n_devices
        assert actual.groupby("task").device_occur.sum().max() < 1_500


def test_scale_shuffle_partitions_applies_only_inside_context(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 10)
    df = spark.range(200).selectExpr("id % 50 AS key")
    with skew.scale_shuffle_partitions(df):
        assert ", 20), ENSURE_REQUIREMENTS" in get_physical_plan(df.distinct())
    assert ", 8), ENSURE_REQUIREMENTS" in get_physical_plan(df.distinct())


def test_occurrence_counts_shuffle_app_rows_once_without_skew(spark, example):
    df = occurrence_counts(spark, example.folder)
    # One shuffle is for the app rows and the other is for the device list.
    assert get_physical_plan(df).count("Exchange hashpartitioning") == 2
    assert_same_rows(df, run_sql(OCCURRENCE_COUNTS_SQL, example.folder))


def test_occurrence_counts_match_sql_with_hot_keys(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(skew, "MAX_ORDINARY_ROWS", 30)
    assert_same_rows(
        occurrence_counts(spark, awkward_dir),
        run_sql(OCCURRENCE_COUNTS_SQL, awkward_dir),
    )


def test_group_sizes_need_no_extra_shuffle_without_skew(example):
    counts = activity.device_app_counts(example["app_events"], example["device_events"])
    groups = activity.activity_group_sizes(
        counts, apps.label_weights(example["app_labels"], example["label_categories"])
    )
    [shuffle] = [
        line
        for line in get_physical_plan(groups).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert "column_name" not in shuffle
    assert sorted(row.n_rows for row in groups.where("device_id = 1").collect()) == [
        2,
        4,
        4,
        6,
        8,
    ]


def test_bucket_count_scales_with_app_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 10)
    sources = WORKED_EXAMPLE | {"app_events": [(row, row, 7, 1) for row in range(200)]}
    tables = ParquetTables(spark, write_tables(tmp_path, sources)).with_bucketed_events(
        str(tmp_path / "copy")
    )
    assert tables.bucketed.is_copy_of(
        tables.signatures(["app_events", "device_events"]), 20
    )


def test_label_join_partition_count_scales_with_input_rows(
    spark, tmp_path, monkeypatch, spark_settings
):
    sources = WORKED_EXAMPLE | {
        "device_events": [(event, event % 7, None, 0.0, 0.0) for event in range(200)],
        "app_events": [(row, row, 100 * (row % 5), 1) for row in range(200)],
    }
    tables = ParquetTables(spark, write_tables(tmp_path, sources))
    expected = features.activity_features(tables).toArrow()
    create_table = storage.create_table
    plans = []
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 10)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        storage,
        "create_table",
        lambda *args: plans.append(get_physical_plan(args[0])) or create_table(*args),
    )
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            storage.materialize(features.activity_features(tables)), expected
        )
    [totals_plan] = [plan for plan in plans if "nbr_same_app" in plan]
    assert (
        ", 20), ENSURE_REQUIREMENTS" in totals_plan
        and ", 8), ENSURE_REQUIREMENTS" not in totals_plan
    )
