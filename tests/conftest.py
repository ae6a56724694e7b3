from __future__ import annotations

import os
from functools import partial

import pytest
from pyspark import SparkContext

from cohortcast import storage
from cohortcast.session import build_session, temporary_settings
from tests.comparison import get_physical_plan
from tests.tables import write_edge_case_tables
from tests.toy import make_toy_examples


@pytest.fixture(scope="session")
def spark():
    """A local session that retries a failed task once, to mimic task retries on a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark_settings(spark):
    """Return a context manager that temporarily overrides session settings."""
    return partial(temporary_settings, spark)


@pytest.fixture
def many_partitions(spark_settings):
    """Disable AQE partition coalescing, so small test tables keep multiple partitions."""
    with spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def as_if_large(spark_settings):
    """Use Spark's default planning with size thresholds scaled down, so test tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with spark_settings(settings):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Return a function that lists the physical plans of the tables written so far, filtered by path substring."""
    original_create_table = storage.create_table
    plans = {}

    def create_table_spy(rows, path, *args):
        plans[path] = get_physical_plan(rows)
        return original_create_table(rows, path, *args)

    monkeypatch.setattr(storage, "create_table", create_table_spy)
    return lambda substring: [plan for path, plan in plans.items() if substring in path]


@pytest.fixture
def cores(monkeypatch):
    """Return a function that patches ``defaultParallelism`` to simulate a cluster with the given number of cores."""
    return partial(monkeypatch.setattr, SparkContext, "defaultParallelism")


@pytest.fixture(scope="session")
def examples(spark):
    return make_toy_examples(spark)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A dataset with enough devices to train a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """A dataset with enough devices to learn the effects of individual apps."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    """The smallest dataset, with edge-case rows added to each table."""
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))
