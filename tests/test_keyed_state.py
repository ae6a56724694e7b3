"""Tests that micro-batch cost scales with batch size, using state store metrics to track the rows read."""

import numpy as np
import pytest
from cohortcast.operators.skew import keep_latest_within_batches
from cohortcast.sources.tables import ParquetTables
from cohortcast.streaming.predictions import keep_log_losses
from tests.tables import to_arrow_table
from tests.test_streaming import deliver

DEVICES = np.random.default_rng(0).integers(-(2**63), 2**63, 2_000).tolist()
CONTINUOUS_MICROBATCH_TRIGGER = {"processingTime": "0 seconds"}


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetTables(spark, str(tmp_path / "inbox"))


def deliver_rows(inbox, name, part, rows):
    deliver(inbox, name, part, to_arrow_table(name, list(rows)))


def app_rows(app_ids):
    return [(0, 0, app_id, 1) for app_id in app_ids]


def test_deduplication_keeps_latest_row_per_key_and_batch(spark):
    df = spark.range(3_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "-id AS position"
    )
    deduplicated_df = keep_latest_within_batches(df, ["key"], "position")
    assert sorted(
        row.position for row in deduplicated_df.filter("key IS NULL").collect()
    ) == [-2_001, -1_002, 0]
    assert deduplicated_df.filter("key IS NOT NULL").count() == 2_000
