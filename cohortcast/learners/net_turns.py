"""Per-epoch checkpoints of neural net training, so that another Spark application can resume it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.learners.net_shards import LINES_SCHEMA
from cohortcast.learners.stopping import CurvePoint, Progress
from cohortcast.operators.grouping import union_all
from cohortcast.storage import Journal, ManagedTable, ScratchTable


@dataclass
class FitState:
    """Training state of one fit. ``kept`` names the weights table that would be used for scoring if it ended now."""

    progress: Progress
    kept: str | None = None
    has_ended: bool = False


class FitGroup:
    """A group of fits that are trained together, with their tables of weights and Adam moments.

    With a ``checkpoint_dir``, each epoch is written there as a new table, and is committed once a journal entry records
    it along with the learning curves. A new instance on the same directory resumes from the last complete entry. An
    instance drops only tables that it wrote itself, and only after a later entry has made them obsolete. Without a
    directory, scratch tables are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        trackers: Mapping[int, Progress],
        checkpoint_dir: str | None,
    ):
        self.fits = {fit_id: FitState(tracker) for fit_id, tracker in trackers.items()}
        self.n_epochs = 0
        self._spark, self._folder = spark, checkpoint_dir
        self._journal = (
            Journal(spark, f"{checkpoint_dir}/commits") if checkpoint_dir else None
        )
        self._current: str | None = None
        self._own: dict[str, ManagedTable] = {}
        if self._journal and (checkpoint := self._journal.latest()):
            self._restore(checkpoint)

    @property
    def running(self) -> list[int]:
        return [fit_id for fit_id, fit in self.fits.items() if not fit.has_ended]

    def lines(self) -> DataFrame:
        """Return the weight lines of the running fits after ``n_epochs`` epochs. Requires at least one epoch."""
        return self._read(self._current)

    def kept_tables(self) -> dict[int, DataFrame]:
        """Return each fit's result table. Fits stored in the same table share one DataFrame object."""
        tables = {
            name: self._read(name) for name in {fit.kept for fit in self.fits.values()}
        }
        return {fit_id: tables[fit.kept] for fit_id, fit in self.fits.items()}

    def write(self, lines: DataFrame) -> ManagedTable:
        """Write ``lines`` to a new table without committing it."""
        return (
            ManagedTable(lines, self._folder, "weights")
            if self._folder
            else ScratchTable(lines, "weights")
        )

    def record(
        self, scores: Mapping[int, np.ndarray], keep_best: bool, max_epochs: int
    ) -> None:
        """Append the scores of :meth:`lines` to the curves, and end fits that stop early or reach ``max_epochs``."""
        for fit_id, metric_sums in scores.items():
            fit = self.fits[fit_id]
            if fit.progress.record(metric_sums.reshape(3, 2)) or not keep_best:
                fit.kept = self._current
            fit.has_ended = fit.progress.stalled or self.n_epochs >= max_epochs

    def advance(self, table: ManagedTable) -> None:
        """Commit a written table as the next epoch."""
        self._own[table.name], self._current = table, table.name
        self.n_epochs += 1
        self._commit()

    def close(self, weight_bytes: int) -> None:
        """Commit the final scores. If the fits ended in different epochs, compact their weights into one table."""
        table_names = sorted({fit.kept for fit in self.fits.values()})
        if len(table_names) > 1 and not self.running:
            fit_ids_per_table = (
                [fit_id for fit_id, fit in self.fits.items() if fit.kept == name]
                for name in table_names
            )
            lines_df = union_all(
                self._read(name).filter(F.col("fit").isin(fit_ids))
                for name, fit_ids in zip(table_names, fit_ids_per_table)
            )
            weights_df = lines_df.filter("line IS NOT NULL").withColumn(
                "state", F.substring("state", 1, weight_bytes)
            )
            table = self.write(weights_df)
            self._own[table.name] = table
            for fit in self.fits.values():
                fit.kept = table.name
        self._commit()

    def _commit(self) -> None:
        if self._journal:
            fit_entries = [
                {
                    "number": fit_id,
                    "kept": fit.kept,
                    "has_ended": fit.has_ended,
                    "curve": fit.progress.curve,
                }
                for fit_id, fit in self.fits.items()
            ]
            self._journal.append(
                {"n_epochs": self.n_epochs, "table": self._current, "fits": fit_entries}
            )
        referenced_tables = {fit.kept for fit in self.fits.values()} | (
            {self._current} if self.running else set()
        )
        for name in self._own.keys() - referenced_tables:
            self._own.pop(name).drop()

    def _restore(self, checkpoint: dict) -> None:
        """Restore state from a journal entry. A running fit's latest epoch is later rescored from the loaded weights."""
        self.n_epochs, self._current = checkpoint["n_epochs"], checkpoint["table"]
        for entry in checkpoint["fits"]:
            fit = self.fits[entry["number"]]
            curve = [CurvePoint(*point) for point in entry["curve"]]
            fit.kept, fit.has_ended = entry["kept"], entry["has_ended"]
            fit.progress.replay(curve if fit.has_ended else curve[: self.n_epochs - 1])

    def _read(self, name: str) -> DataFrame:
        if name in self._own:
            return self._own[name].rows
        return self._spark.read.schema(LINES_SCHEMA).parquet(f"{self._folder}/{name}")
