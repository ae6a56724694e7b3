"""Read and write tables and small files on the cluster's shared file system.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.

Tables are never overwritten. Output that a job may rewrite is stored as numbered *versions* under its folder, and
readers use the latest complete version. Only uniquely named folders created by the same run are ever deleted.
"""

from __future__ import annotations

import json
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A scan cannot split a Parquet row group, and the default 128 MB limit allows millions of narrow rows per group.
ROWS_PER_GROUP = 250_000

_VERSION_PATTERN = re.compile(
    r"(?P<path>.*/(?P<prefix>[^/]*)version-(?P<number>\d+)-[0-9a-f]{12})(/_COMPLETE)?"
)

_JOURNAL_ENTRY_PATTERN = re.compile(r"(\d+)\.json")
# Exceptions that Hadoop raises when a file or its checksum was only partially written.
_TRUNCATED_FILE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)

_scratch_roots: dict[tuple[str, str], str] = {}
_lock = threading.RLock()
_journal_lock = threading.Lock()
_scoped_scratch_tables: ContextVar[list[ScratchTable]] = ContextVar("short_lived")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    with _lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if folder is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
                )
            context.setCheckpointDir(_create_temp_folder(spark, tempfile.gettempdir()))
            return context.getCheckpointDir()
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
        return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the application exits."""
    return f"{_get_scratch_root(spark)}/{unique_name(label)}"


def unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


def _get_scratch_root(spark: SparkSession) -> str:
    with _lock:
        cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = _create_temp_folder(spark, cache_key[1])
        return _scratch_roots[cache_key]


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent``. Only the new folder is deleted when Spark exits."""
    folder = f"{parent.rstrip('/')}/cohortcast-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def create_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    require_path_absent(rows.sparkSession, path)
    writer = rows.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
    writer.parquet(path, "errorifexists", list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def require_path_absent(spark: SparkSession, location: str) -> None:
    """Raise ``FileExistsError`` if ``location`` exists. Long-running jobs call this first to fail fast."""
    if exists(spark, location):
        raise FileExistsError(f"{location} already exists. Choose a new output.")


def save_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as the next version of the Parquet table in ``folder`` and read it back."""
    with new_version(rows.sparkSession, folder) as version:
        return create_table(rows, version.path, partition_by)


def load_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of a saved table, or an unversioned Parquet table."""
    return spark.read.parquet(current_version(spark, location))


@contextmanager
def new_version(
    spark: SparkSession, folder: str, prefix: str = ""
) -> Iterator[ManagedFolder]:
    """Yield a folder for the next version, and commit it as the current version if the block succeeds.

    Multiple outputs can share a folder by using different prefixes. Fails if ``folder`` is a file or an unversioned
    table, because its readers would not see the new version.
    """
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.isFile(path) or _glob_paths(spark, folder, "part-*-*"):
        raise FileExistsError(
            f"{folder} holds a file or table without versions. Choose a new output."
        )
    version_numbers = [
        int(match["number"]) for match in _versions(spark, folder, f"{prefix}version-*")
    ]
    version = ManagedFolder(
        spark, folder, f"{prefix}version-{max(version_numbers, default=-1) + 1}"
    )
    yield version
    write_bytes(spark, f"{version.path}/_COMPLETE", b"")


def current_version(spark: SparkSession, location: str) -> str:
    """Return the path of the latest complete version under ``location``, or ``location`` itself if there is none."""
    return current_versions(spark, location).get("", location)


def current_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of the latest complete version for each prefix."""
    return {
        match["prefix"]: match["path"]
        for match in _versions(spark, folder, "*version-*/_COMPLETE")
    }


def unused_versions(spark: SparkSession, folder: str) -> list[str]:
    """List superseded and incomplete versions. They are safe to delete while no job is using the folder."""
    current_paths = set(current_versions(spark, folder).values())
    return [
        match["path"]
        for match in _versions(spark, folder, "*version-*")
        if match["path"] not in current_paths
    ]


def _versions(spark: SparkSession, folder: str, pattern: str) -> list[re.Match]:
    matches = map(_VERSION_PATTERN.fullmatch, _glob_paths(spark, folder, pattern))
    return sorted(filter(None, matches), key=lambda match: int(match["number"]))


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics for deciding whether to broadcast the table.
    """
    return ScratchTable(rows, label).rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserves the partitioning and the row order within each partition."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ManagedFolder:
    """A new, uniquely named path under ``parent``. It never overwrites existing data, so its writer can drop it."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark, self.name = spark, unique_name(label)
        self._path = f"{parent}/{self.name}"

    @property
    def path(self) -> str:
        return self._path

    def drop(self) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(path, True)

    def publish(self, location: str) -> None:
        """Rename the finished folder to ``location``, which must not exist, so readers never see partial output."""
        require_path_absent(self._spark, location)
        file_system, path = _resolve_hadoop_path(self._spark, self._path)
        if not file_system.rename(path, _resolve_hadoop_path(self._spark, location)[1]):
            raise OSError(f"{self._path} could not be renamed to {location}.")


class ManagedTable(ManagedFolder):
    """A Parquet table stored in a :class:`ManagedFolder`."""

    def __init__(
        self, rows: DataFrame, parent: str, label: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(rows.sparkSession, parent, label)
        self.rows = create_table(rows, self.path, partition_by)


class ScratchTable(ManagedTable):
    """A temporary table that an iterative job can drop as soon as it has written the next one."""

    def __init__(self, rows: DataFrame, label: str, partition_by: Sequence[str] = ()):
        super().__init__(
            rows, _get_scratch_root(rows.sparkSession), label, partition_by
        )
        _scoped_scratch_tables.get([]).append(self)


@contextmanager
def short_lived_scratch() -> Iterator[list[ScratchTable]]:
    """Drop the scratch tables created in the block on exit, so they do not accumulate in long-running jobs.

    Yields the list of tracked tables. Remove a table from the list to keep it.
    """
    scratch_tables: list[ScratchTable] = []
    token = _scoped_scratch_tables.set(scratch_tables)
    try:
        yield scratch_tables
    finally:
        _scoped_scratch_tables.reset(token)
        for table in scratch_tables:
            table.drop()


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records held on the driver, such as a learning curve."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified absolute path, including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern. Glob characters in ``folder`` are escaped."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else ()
    return sorted(status.getPath().getName() for status in entries)


def write_bytes(
    spark: SparkSession, location: str, content: bytes, replace: bool = True
) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, replace)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_if_intact(spark: SparkSession, location: str) -> bytes:
    """Like :func:`read_bytes`, but returns empty bytes if an interrupted write left a checksum mismatch."""
    try:
        return read_bytes(spark, location)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() not in _TRUNCATED_FILE_ERRORS:
            raise
        return b""


def write_json(
    spark: SparkSession, location: str, content: Any, replace: bool = True
) -> None:
    write_bytes(spark, location, json.dumps(content, indent=1).encode(), replace)


def read_json(spark: SparkSession, location: str) -> Any:
    return json.loads(read_bytes(spark, location))


@dataclass(frozen=True)
class Journal:
    """An append-only commit log for a job or store, kept as numbered JSON files. The latest complete entry is current.

    Files are never rewritten, so an interrupted commit leaves the previous one in effect. A journal is thread-safe,
    but only one application may write to it at a time.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict | None:
        return self._last_whole(self._numbers())

    def append(self, entry: dict) -> None:
        with _journal_lock:
            self._write(self._numbers(), entry)

    def update(self, update_fn: Callable[[dict | None], dict]) -> None:
        """Append ``update_fn(latest)`` under the lock, so no other thread can commit between the read and the write."""
        with _journal_lock:
            entry_numbers = self._numbers()
            self._write(entry_numbers, update_fn(self._last_whole(entry_numbers)))

    def _numbers(self) -> list[int]:
        matches = map(
            _JOURNAL_ENTRY_PATTERN.fullmatch, list_folder(self.spark, self.folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _location(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"

    def _write(self, numbers: Sequence[int], entry: dict) -> None:
        write_bytes(
            self.spark,
            self._location(max(numbers, default=-1) + 1),
            json.dumps(entry).encode(),
            replace=False,
        )

    def _last_whole(self, numbers: Sequence[int]) -> dict | None:
        for number in reversed(numbers):
            try:
                return json.loads(read_if_intact(self.spark, self._location(number)))
            except json.JSONDecodeError:
                continue
        return None


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location. These support any storage that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
