"""Test that task count, not task size, scales with row count, using a target of ten rows per partition."""

import re
from dataclasses import replace

import pytest

from cohortcast import storage
from cohortcast.jobs.first_level import train_first_level
from cohortcast.jobs.settings import QUICK
from cohortcast.operators import design_matrix, skew
from cohortcast.plans.devices import assign_device_folds
from cohortcast.queries.encoding import activity_design_matrix
from cohortcast.queries.learners import batch_predict, boosted_fixed_rounds
from cohortcast.queries.reports import approx_feature_bins
from cohortcast.sources.tables import ParquetTables
from cohortcast.storage import materialize
from tests.comparison import get_physical_plan
from tests.tables import WORKED_EXAMPLE, write_tables
from tests.toy import N_LABELLED, NET

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_shuffle_partition_counts(*plans):
    """Return the distinct partition counts of planner-inserted (ENSURE_REQUIREMENTS) shuffles."""
    return {
        int(count)
        for plan in plans
        for count in re.findall(r", (\d+)\), ENSURE_REQUIREMENTS", plan)
    }


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, spark_settings):
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 10)
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_devices(spark, tmp_path):
    """Create synthetic tables with 150 training devices, 50 test devices and only a few app rows."""
    device_tables = {
        "gender_age_train": [
            (device, None, None, "M22-" if device % 3 else "F23-", device)
            for device in range(150)
        ],
        "gender_age_test": [(device,) for device in range(150, 200)],
    }
    return ParquetTables(spark, write_tables(tmp_path, WORKED_EXAMPLE | device_tables))


def test_advisory_partition_size_limits_coalescing_for_large_inputs(
    spark, spark_settings, cores
):
    cores(4)
    default_size = spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)
    with spark_settings({"spark.sql.shuffle.partitions": "200"}):
        for n_rows, expected in ((41, "8000000"), (40, default_size)):
            with skew.scale_shuffle_partitions(spark.range(n_rows)):
                assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == expected


def test_feature_bins_are_independent_of_partition_size(
    spark, many_devices, monkeypatch, cores, written_plans
):
    expected = sorted(approx_feature_bins(spark, many_devices.folder).collect())
    cores(2)
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 2)
    assert sorted(approx_feature_bins(spark, many_devices.folder).collect()) == expected
    assert len(written_plans("/features-")) == 1


def test_scan_partitions_scale_with_row_count(spark):
    n_files = 3 * spark.sparkContext.defaultParallelism
    df = materialize(spark.range(10 * n_files, numPartitions=n_files))

    def count_partitions():
        return df.selectExpr("spark_partition_id()").distinct().count()

    with skew.scale_shuffle_partitions(df):
        assert count_partitions() > n_files / 2
    assert count_partitions() < n_files / 2


def test_first_level_joins_folds_once_and_scales_shuffle_partitions(
    many_devices, tmp_path, written_plans
):
    settings = QUICK.changed("boosted_activity.max_rounds", 1)
    predictions_df = train_first_level(
        many_devices, f"{tmp_path}/output", settings, ["boosted_activity"]
    ).store.read()
    [grouping_plan], [scoring_plan] = written_plans("/examples-"), written_plans(
        "/output/predictions/"
    )
    assert "Join" not in grouping_plan + scoring_plan
    assert (
        get_shuffle_partition_counts(grouping_plan)
        == get_shuffle_partition_counts(*written_plans("/folded-"))
        == {20}
    )
    assert dict(predictions_df.groupBy("fold").count().collect()) == {
        None: 50
    } | dict.fromkeys(range(5), 30)


def test_table_written_by_single_task_is_splittable(spark, spark_settings):
    df = materialize(spark.range(600_000, numPartitions=1))
    with spark_settings({"spark.sql.files.maxPartitionBytes": "256k"}):
        partition_sizes = (
            df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert sorted(size for _, size in partition_sizes) == [100_000, 250_000, 250_000]


def test_design_matrix_scales_shuffle_partitions(
    spark, many_devices, monkeypatch, written_plans
):
    monkeypatch.setattr(design_matrix, "create_table", storage.create_table)
    assert activity_design_matrix(spark, many_devices.folder).count() == 11 * 200
    assert get_shuffle_partition_counts(*written_plans("/design_matrix-")) == {20}


@pytest.mark.parametrize("seed", [None, 0])
def test_fold_assignment_scales_partitions_without_changing_folds(
    many_devices, monkeypatch, written_plans, seed
):
    folds = sorted(
        assign_device_folds(many_devices["gender_age_train"], 5, seed).collect()
    )
    [plan] = written_plans("/sorted-")
    assert re.search(r"rangepartitioning\(.*, 15\)", plan)
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 1_000)
    assert folds == sorted(
        assign_device_folds(many_devices["gender_age_train"], 5, seed).collect()
    )


def test_neural_net_sharding_scales_partitions_without_changing_weights(
    examples, monkeypatch, written_plans
):
    net = replace(NET, max_epochs=1, n_bags=1)
    weights = sorted(net.fit(examples).weights().collect())
    assert get_shuffle_partition_counts(*written_plans("/shards-")) == {
        N_LABELLED // 10
    }
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", N_LABELLED)
    assert weights == sorted(net.fit(examples).weights().collect())


def test_batch_predict_scales_shuffle_partitions_and_matches_fitted_scores(
    spark, many_devices, written_plans
):
    scores_df = batch_predict(spark, many_devices.folder)
    assert get_shuffle_partition_counts(
        get_physical_plan(scores_df), *written_plans("/scores")
    ) == {20}
    assert get_shuffle_partition_counts(*written_plans("/examples-")) == {20}
    assert [
        row.probability == row.fitted_probability for row in scores_df.collect()
    ] == [True] * 2 * (30 + 50)


def test_boosted_fixed_rounds_scales_join_and_aggregation_partitions(
    spark, many_devices, written_plans
):
    scores_df = boosted_fixed_rounds(spark, many_devices.folder)
    assert get_shuffle_partition_counts(
        get_physical_plan(scores_df), *written_plans("/folded-")
    ) == {20}
    assert get_shuffle_partition_counts(*written_plans("/examples-")) == {20}
    assert scores_df.count() == 2 * (30 + 50)
