"""Keyed prediction store that passes first-level predictions to the second level of the ensemble."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast import storage

STORE_SCHEMA = "model string, split string, device_id bigint, fold int, target string, probability array<double>"

_SAFE_NAME_PATTERN = "[a-z][a-z0-9_]{0,63}"


@dataclass(frozen=True)
class PredictionStore:
    """Parquet store partitioned by model and split. Each model can be read and overwritten independently.

    Input rows require ``model``, ``split``, ``device_id`` and ``probability``; ``fold`` and ``target`` are optional.

    Writes are atomic. Each one creates a new folder under ``versions`` and is published by a single entry in the
    ``commits`` log that maps each model to its version. After a failure at any point, readers see either the complete
    old snapshot or the complete new one, and a DataFrame read before a write stays readable. Old versions are never
    deleted: see :meth:`unused_folders`.
    """

    spark: SparkSession
    folder: str

    def read(
        self, models: Sequence[str] | None = None, split: str | None = None
    ) -> DataFrame:
        """Read the latest committed snapshot, scanning only the partitions for the given models and split."""
        manifest = self._published()
        model_keys = (
            manifest.keys()
            if models is None
            else manifest.keys() & set(map(_to_partition_key, models))
        )
        folders = [self._folder(manifest[key], key) for key in sorted(model_keys)]
        if split is not None:
            split_folders = (
                f"{folder}/split_key={_to_partition_key(split)}" for folder in folders
            )
            folders = [
                folder for folder in split_folders if storage.exists(self.spark, folder)
            ]
        if not folders:
            return storage.create_small_df(self.spark, [], STORE_SCHEMA)
        return (
            self.spark.read.schema(STORE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite all splits of every model present in ``df``, leaving other models unchanged."""
        self._publish(_cast_to_store_schema(df))

    def replace_model(self, model: str, df: DataFrame) -> DataFrame:
        """Overwrite all splits of one model and return the new rows. Different models may be replaced concurrently."""
        return self._publish(
            _cast_to_store_schema(df.withColumn("model", F.lit(model))),
            withdrawn={_to_partition_key(model)},
        )

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Upsert probabilities by model and device, and return the ``action`` taken for each input row.

        ``updates`` must have one row per model and device. Existing rows keep their other columns.
        """
        existing = self.read(
            [row["model"] for row in updates.select("model").distinct().collect()]
        )
        incoming = _cast_to_store_schema(updates).selectExpr(
            "model", "device_id", "struct(split, fold, target, probability) AS new"
        )
        merged = (
            existing.withColumn("is_stored", F.lit(True))
            .join(incoming, ["model", "device_id"], "full")
            .selectExpr(
                "model",
                "device_id",
                *(
                    f"if(is_stored, {column}, new.{column}) AS {column}"
                    for column in ("split", "fold", "target")
                ),
                "coalesce(new.probability, probability) AS probability",
                "CASE WHEN new IS NULL THEN 'kept' WHEN is_stored THEN 'updated' ELSE 'inserted' END AS action",
            )
        )
        return (
            self._publish(merged)
            .filter("action != 'kept'")
            .select("model", "split", "device_id", "action")
        )

    def model_folder(self, model: str) -> str | None:
        """Return the path to the model's committed rows, if any. The path changes with every write to the model."""
        version = self._published().get(_to_partition_key(model))
        return version and self._folder(version, _to_partition_key(model))

    def unused_folders(self) -> list[str]:
        """List version folders the latest commit does not reference. Delete them only while no job uses the store."""
        active_versions = set(self._published().values())
        return [
            f"{self._versions}/{name}"
            for name in storage.list_folder(self.spark, self._versions)
            if name not in active_versions
        ]

    def _publish(self, df: DataFrame, withdrawn: Collection[str] = ()) -> DataFrame:
        """Write and commit a new version. Models in ``withdrawn`` lose their old rows even if there are no new ones."""
        partition_columns = {
            "model_key": _partition_key_column("model"),
            "split_key": _partition_key_column("split"),
        }
        version = storage.ManagedTable(
            df.withColumns(partition_columns),
            self._versions,
            "version",
            list(partition_columns),
        )
        names = storage.list_folder(self.spark, f"{self._versions}/{version.name}")
        new_entries = {
            name.removeprefix("model_key="): version.name
            for name in names
            if name.startswith("model_key=")
        }

        def merge_manifest(manifest: dict[str, str] | None) -> dict[str, str]:
            return {
                key: model_version
                for key, model_version in (manifest or {}).items()
                if key not in withdrawn
            } | new_entries

        self._commits.update(merge_manifest)
        return version.rows.drop(*partition_columns)

    def _published(self) -> dict[str, str]:
        return self._commits.latest() or {}

    def _folder(self, version: str, model_key: str) -> str:
        return f"{self._versions}/{version}/model_key={model_key}"

    @property
    def _commits(self) -> storage.Journal:
        return storage.Journal(self.spark, f"{self.folder}/commits")

    @property
    def _versions(self) -> str:
        return f"{self.folder}/versions"


def _to_partition_key(name: str) -> str:
    """Return a path-safe name unchanged and hash any other, since file systems cannot preserve arbitrary names."""
    return (
        name
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else f"sha-{hashlib.sha256(name.encode()).hexdigest()}"
    )


def _partition_key_column(column: str) -> Column:
    """Build the column expression equivalent of :func:`_to_partition_key`."""
    digest = F.concat(F.lit("sha-"), F.sha2(column, 256))
    return F.when(
        F.col(column).rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), F.col(column)
    ).otherwise(digest)


def _cast_to_store_schema(df: DataFrame) -> DataFrame:
    return df.to(StructType.fromDDL(STORE_SCHEMA))
