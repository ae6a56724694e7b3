"""Bucketed storage for the two event tables, so that joining them needs no shuffle.

Their join is the largest shuffle in a feature build. Bucketing both tables on the join key incurs that cost once, at
write time. Adaptive query execution can only handle skew after a shuffle, so skewed events are salted up front: their
app rows are distributed across several salt values, the event is replicated for each, and the salt is part of the key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import storage
from cohortcast.operators.grouping import group_sizes
from cohortcast.operators.joins import lookup_join
from cohortcast.session import run_concurrently

SALT_COLUMN = "event_piece"
BUCKET_KEY = ("event_id", SALT_COLUMN)
ROWS_PER_SALT = 20_000


@dataclass(frozen=True)
class BucketedEvents:
    """Bucketed copies of ``app_events`` and ``device_events``, stored under ``folder``.

    Spark only gets bucketing metadata from the catalog, so each copy is registered as an external table when a session
    first reads it. A new version is written alongside the old one and committed once both tables are complete.
    """

    spark: SparkSession
    folder: str

    def is_copy_of(
        self, signatures: dict[str, int], n_buckets: int | None = None
    ) -> bool:
        """Return whether the latest version matches these source signatures and, if given, ``n_buckets``."""
        commit = self._commits.latest()
        return (
            commit is not None
            and commit["sources"] == signatures
            and n_buckets in (None, commit["n_buckets"])
        )

    def write(
        self,
        app_events: DataFrame,
        device_events: DataFrame,
        signatures: dict[str, int],
        n_buckets: int,
    ) -> None:
        """Write a new version. One task joins each bucket, so aim for a few hundred MB of app rows per bucket."""
        version = storage.unique_name("events").replace("-", "_")

        def write_table(name: str, df: DataFrame) -> str:
            writer = (
                df.repartition(n_buckets, *BUCKET_KEY)
                .write.bucketBy(n_buckets, *BUCKET_KEY)
                .sortBy(*BUCKET_KEY)
            )
            writer.saveAsTable(
                f"{version}_{name}", "parquet", path=self._location(version, name)
            )
            return ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)

        with storage.short_lived_scratch():
            tables = _salt_event_tables(app_events, device_events)
            schemas = run_concurrently(
                self.spark, [partial(write_table, *table) for table in tables.items()]
            )
        commit = {"version": version, "n_buckets": n_buckets, "sources": signatures}
        self._commits.append(commit | {"schemas": dict(zip(tables, schemas))})

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the app rows and events, to be joined on ``BUCKET_KEY``. Skewed events appear once per salt value."""
        commit = self._commits.latest()
        if commit is None:
            raise FileNotFoundError(f"{self.folder} holds no bucketed events.")

        def register_table(name: str) -> DataFrame:
            table = f"{commit['version']}_{name}"
            bucket_columns = ", ".join(BUCKET_KEY)
            location = (
                self._location(commit["version"], name)
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {table} ({commit["schemas"][name]}) USING parquet
                CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {commit["n_buckets"]} BUCKETS LOCATION '{location}'
            """)
            return self.spark.table(table)

        return register_table("app_events"), register_table("device_events")

    def _location(self, version: str, name: str) -> str:
        """Return the fully qualified path, since the catalog resolves relative paths against the warehouse."""
        return storage.qualify_path(self.spark, f"{self.folder}/{version}/{name}")

    @property
    def _commits(self) -> storage.Journal:
        return storage.Journal(self.spark, f"{self.folder}/commits")


def _salt_event_tables(
    app_events: DataFrame, device_events: DataFrame
) -> dict[str, DataFrame]:
    skewed_events = group_sizes(app_events, ["event_id"]).filter(
        f"n_rows > {ROWS_PER_SALT}"
    )
    salt_counts = storage.materialize(
        skewed_events.selectExpr(
            "event_id", f"int(ceil(n_rows / {ROWS_PER_SALT})) AS n_pieces"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = lookup_join(df, salt_counts, ["event_id"]).fillna(1, ["n_pieces"])
        return joined.select(*df.columns, F.expr(salt_expr).alias(SALT_COLUMN))

    return {
        "app_events": add_salt(app_events, "int(pmod(xxhash64(row_pos), n_pieces))"),
        "device_events": add_salt(device_events, "explode(sequence(0, n_pieces - 1))"),
    }
