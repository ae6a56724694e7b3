"""Spark session setup tuned for the library's jobs. Any other session with adaptive query execution (AQE) works too."""

from __future__ import annotations

import gc
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Streaming state grows with the number of devices, so keep it off-heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join over a sort-merge join when every build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# For loops that materialize each iteration's result. Shuffle files are no longer needed once the table is written, but
# would otherwise fill the executors' disks until the next garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# For wide DataFrames, where whole-stage codegen would generate a method too large for the JVM to JIT-compile.
CODEGEN_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()

# Per session and setting: the original value under ``None``, followed by each active override in insertion order.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("cohortcast").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that short stages do not leave executors idle.

    The actions inherit the caller's job group, tags and context variables. Results are returned in input order.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the actions that run inside a ``with`` block.

    Blocks may overlap across threads. A setting's original value is restored when the last block overriding it exits.
    """
    token = object()
    try:
        with _settings_lock:
            for name, value in settings.items():
                _setting_overrides.setdefault(
                    (spark, name), {None: spark.conf.get(name)}
                )[token] = value
                spark.conf.set(name, value)
        yield
    finally:
        with _settings_lock:
            for key in [
                key
                for key, overrides in _setting_overrides.items()
                if token in overrides
            ]:
                del _setting_overrides[key][token]
                *_, value = _setting_overrides[key].values()
                if value is None:
                    spark.conf.unset(key[1])
                else:
                    spark.conf.set(key[1], value)
                if len(_setting_overrides[key]) == 1:
                    del _setting_overrides[key]


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was loaded from an archive shipped with ``--py-files``.

    The archive is built under the ``SparkFiles`` root directory, from which Spark serves current and future executors.
    """
    package_dir = Path(__file__).resolve().parent
    with _shipping_lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not package_dir.is_dir()
        ):
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(), "built", f"{package_dir.name}-sources.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))
        _shipped_app_ids.add(spark.sparkContext.applicationId)


@cache
def prepare_worker() -> None:
    """Exclude existing objects from PySpark's per-task GC. Rescanning imports would take longer than a short task."""
    gc.freeze()
