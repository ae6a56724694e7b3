"""Build the train and test device list and assign cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import DEVICE_KEY, TEST, TRAIN
from cohortcast.operators.folds import assign_ordered_folds, assign_shuffled_folds
from cohortcast.operators.grouping import group_sizes
from cohortcast.operators.skew import scale_shuffle_partitions
from cohortcast.sources.tables import Tables


def listed_devices(tables: Tables) -> DataFrame:
    """Union the train and test devices as ``split``, ``device_id`` and ``target``.

    Gender and age are excluded because they would leak the target.
    """
    train = tables["gender_age_train"].select(
        F.lit(TRAIN).alias("split"), "device_id", "target"
    )
    test = tables["gender_age_test"].select(F.lit(TEST).alias("split"), "device_id")
    return train.unionByName(test, allowMissingColumns=True)


def count_devices_per_split(devices: DataFrame) -> dict[str, int]:
    """Count the devices in each split. Raise on duplicates within a split, which would fan out in downstream joins."""
    duplicate_id_expr = F.expr("min(if(n_rows > 1, device_id, NULL))")
    split_stats = (
        group_sizes(devices, DEVICE_KEY)
        .groupBy("split")
        .agg(F.count("*"), duplicate_id_expr)
        .collect()
    )
    for split, _, duplicate_id in split_stats:
        if duplicate_id is not None:
            raise ValueError(
                f"Device {duplicate_id} is listed more than once in {split}."
            )
    return {split: n_devices for split, n_devices, _ in split_stats}


def assign_device_folds(
    labelled_devices: DataFrame, n_folds: int, shuffle_seed: int | None = None
) -> DataFrame:
    """Return ``device_id``, ``target`` and a stratified ``fold``.

    Folds are assigned randomly if ``shuffle_seed`` is set, and in ``row_pos`` order otherwise.
    """
    with scale_shuffle_partitions(labelled_devices):
        if shuffle_seed is not None:
            return assign_shuffled_folds(
                labelled_devices.select("device_id", "target"),
                "target",
                "device_id",
                n_folds,
                shuffle_seed,
            )
        devices_with_pos = labelled_devices.select("device_id", "target", "row_pos")
        return assign_ordered_folds(
            devices_with_pos, "target", ["row_pos"], n_folds
        ).drop("row_pos")


def attach_folds(df: DataFrame, folds: DataFrame) -> DataFrame:
    """Join ``fold`` onto the train rows. Test rows get null, even if the device is also in train."""
    return df.join(
        folds.select(F.lit(TRAIN).alias("split"), "device_id", "fold"),
        list(DEVICE_KEY),
        "left",
    )
