"""Streaming job tests. Each job receives its input tables in out-of-order chunks and is restarted between them."""

import os
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from cohortcast.learners import NeuralNet
from cohortcast.operators.skew import deduplicate_within_batches
from cohortcast.plans.features import activity_features
from cohortcast.queries import streams
from cohortcast.sources.tables import ParquetTables
from cohortcast.streaming.predictions import score_devices
from tests.tables import read_table

SMALL_NET = NeuralNet(hidden_layers=(8, 8), max_epochs=1, n_bags=2)

# Maps each job to the SQL query for its final result and the last table it writes in a micro-batch.
JOBS = {
    "handsets": (streams.FINAL_HANDSETS_SQL, "handsets"),
    "hourly-activity": (streams.HOURLY_ACTIVITY_SQL, "hours"),
    "activity": (streams.FINAL_ACTIVITY_TOTALS_SQL, "summed_totals"),
    "event-join": (streams.MATCHED_APP_ROWS_SQL, "early"),
    "fit-averages": (streams.FIT_AVERAGES_SQL, "means"),
    "log-loss": (streams.FINAL_LOG_LOSS_SQL, "scores"),
}


def deliver(inbox: ParquetTables, table_name, chunk_id, chunk):
    folder = Path(inbox.location(table_name))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(chunk, folder / f"{chunk_id}.parquet")


def test_deduplication_keeps_one_row_per_key_per_batch(spark):
    df = spark.range(3_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "array(1.0D) AS payload"
    )
    deduplicated_df = deduplicate_within_batches(df, ["key"])
    assert (
        deduplicated_df.filter("key = 0").count(),
        deduplicated_df.filter("key != 0").count(),
    ) == (3, 2_000)
