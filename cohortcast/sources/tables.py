"""Input table schemas and readers for Parquet and CSV source folders."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.operators.grouping import union_all
from cohortcast.operators.skew import partition_count
from cohortcast.session import run_concurrently
from cohortcast.sources.bucketed_events import BucketedEvents
from cohortcast.sources.csv_files import number_lines, read_csv, require_header
from cohortcast.storage import current_version

# ``row_pos`` is a row's position in its source. It records file order, which a partitioned table does not preserve.
SCHEMAS = {
    "gender_age_train": "device_id bigint, gender string, age int, target string, row_pos bigint",
    "gender_age_test": "device_id bigint",
    "phone_brand_device_model": "row_pos bigint, device_id bigint, phone_brand string, device_model string",
    "device_events": "event_id bigint, device_id bigint, event_time timestamp_ntz, longitude double, latitude double",
    "app_events": "row_pos bigint, event_id bigint, app_id bigint, is_active int",
    "app_labels": "app_id bigint, label_id bigint",
    "label_categories": "label_id bigint, category string, row_pos bigint",
    "csv_lines": "row_pos bigint, feed string, file_name string, line string",
    "stack_devices": "device_id bigint, target string, row_pos bigint",
    "stored_predictions": (
        "row_pos bigint, device_id bigint, model string, split string, fold int, probability array<double>"
    ),
    "fit_predictions": "device_id bigint, model string, split string, fold int, bag int, probability array<double>",
}

HANDSET_SOURCES = ("gender_age_train", "gender_age_test", "phone_brand_device_model")
ALL_SOURCES = HANDSET_SOURCES + (
    "device_events",
    "app_events",
    "app_labels",
    "label_categories",
)

# Map the library's table and column names to the names used in raw extracts, where they differ.
RAW_TABLE_NAMES = {"device_events": "events"}
RAW_COLUMN_NAMES = {"target": "group", "event_time": "timestamp"}


@dataclass(frozen=True)
class Tables(ABC):
    """A folder of input tables. ``tables[name]`` reads a table with its declared schema."""

    spark: SparkSession
    folder: str
    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @abstractmethod
    def location(self, name: str) -> str:
        """Return the path of the table's file or folder."""

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Read the table. Fails if a declared column is missing."""

    @abstractmethod
    def require(self, names: Sequence[str]) -> None:
        """Fail fast if any of the tables is missing a declared column."""

    def joinable_events(self) -> tuple[DataFrame, DataFrame]:
        """Return ``app_events`` and ``device_events`` in the layout that is cheapest to join."""
        return self["app_events"], self["device_events"]

    def signatures(self, names: Sequence[str]) -> dict[str, int]:
        """Hash each table's file paths, sizes and modification times, so a resumed job can detect changed sources."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = union_all(
            reader.load(self.location(name)).withColumn("name", F.lit(name))
            for name in names
        )
        hashes_df = files_df.groupBy("name").agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        )
        return dict.fromkeys(names, 0) | dict(map(tuple, hashes_df.collect()))


@dataclass(frozen=True)
class ParquetTables(Tables):
    """Tables stored as ``NAME.parquet``, versioned or unversioned. ``elsewhere`` overrides the path per table."""

    elsewhere: Mapping[str, str] = field(default_factory=dict)
    bucketed: BucketedEvents | None = None

    def location(self, name: str) -> str:
        return current_version(
            self.spark, self.elsewhere.get(name, f"{self.folder}/{name}.parquet")
        )

    def with_bucketed_events(
        self, folder: str, n_buckets: int | None = None
    ) -> ParquetTables:
        """Return these tables, configured to join the two event tables using a bucketed copy in ``folder``.

        The copy is written first if it is missing or its sources have changed. The bucket count defaults to the number
        of shuffle partitions, or more if the size of ``app_events`` requires it.
        """
        bucketed = BucketedEvents(self.spark, folder)
        signatures = self.signatures(["app_events", "device_events"])
        if not bucketed.is_copy_of(signatures, n_buckets):
            n_buckets = n_buckets or partition_count(
                self.spark, self["app_events"].count()
            )
            bucketed.write(
                self["app_events"], self["device_events"], signatures, n_buckets
            )
        return replace(self, bucketed=bucketed)

    def joinable_events(self) -> tuple[DataFrame, DataFrame]:
        return self.bucketed.read() if self.bucketed else super().joinable_events()

    def __getitem__(self, name: str) -> DataFrame:
        self.require([name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, which also picks up files added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # A file stream needs a folder or a glob. The braces turn the path into a glob, so a single file works too.
        parent, _, basename = self.location(name).rpartition("/")
        return reader.parquet(f"{parent}/{{{basename}}}")

    def require(self, names: Sequence[str]) -> None:
        """Check for missing columns, which Parquet would read as nulls and silently turn into missing features."""
        names = [name for name in names if name not in self._checked]
        dfs = run_concurrently(
            self.spark,
            [partial(self.spark.read.parquet, self.location(name)) for name in names],
        )
        for name, df in zip(names, dfs):
            missing = [
                column
                for column in StructType.fromDDL(SCHEMAS[name]).names
                if column not in df.columns
            ]
            if missing:
                raise ValueError(
                    f"{self.location(name)} lacks these columns: {', '.join(missing)}"
                )
            self._checked.add(name)


class CsvTables(Tables):
    """Tables stored as ``NAME.csv``, with a header row and every declared column."""

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.csv"

    def __getitem__(self, name: str) -> DataFrame:
        return read_csv(self.spark, self.location(name), SCHEMAS[name])

    def require(self, names: Sequence[str]) -> None:
        checks = [
            partial(require_header, self.spark, self.location(name), self._header(name))
            for name in names
        ]
        run_concurrently(self.spark, checks)

    def _header(self, name: str) -> list[str]:
        return StructType.fromDDL(SCHEMAS[name]).names


class RawCsvTables(CsvTables):
    """Raw CSV extracts that use the source's table and column names. ``row_pos`` is derived from line order."""

    def location(self, name: str) -> str:
        return super().location(RAW_TABLE_NAMES.get(name, name))

    def __getitem__(self, name: str) -> DataFrame:
        full_schema = StructType.fromDDL(SCHEMAS[name])
        csv_schema = StructType(
            [column for column in full_schema if column.name != "row_pos"]
        )
        df = read_csv(
            self.spark,
            self.location(name),
            csv_schema,
            header_names=RAW_COLUMN_NAMES,
            with_origin=True,
        )
        return (
            number_lines(df, "row_pos") if "row_pos" in full_schema.names else df
        ).select(*full_schema.names)

    def _header(self, name: str) -> list[str]:
        return [
            RAW_COLUMN_NAMES.get(column, column)
            for column in super()._header(name)
            if column != "row_pos"
        ]
