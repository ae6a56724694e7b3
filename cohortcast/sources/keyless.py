"""Read and write prediction files without ids, the format produced by external first-level jobs.

Each split has five sources, with columns numbered from 0, and a device list. Rows match by position: a source's nth
data line belongs to the split's nth device. The forest source holds two models and, for train, a final label column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import SPLITS, TRAIN
from cohortcast.functions.probability import spread
from cohortcast.operators.grouping import group_sizes, union_all
from cohortcast.operators.ranking import number_rows
from cohortcast.session import run_concurrently
from cohortcast.sources.csv_files import number_lines, read_csv, read_header, write_csv
from cohortcast.storage import (
    checkpoint,
    current_version,
    new_version,
    require_path_absent,
)

# The models in each source, in column order.
SOURCE_MODELS = {
    "boosted_activity": ("boosted_activity",),
    "boosted_handset": ("boosted_handset",),
    "net_activity": ("net_activity",),
    "net_handset": ("net_handset",),
    "forests": ("extra_trees", "random_forest"),
}
DEVICE_LIST = "devices"

# Maps (split, source) to a file or directory path. The device list is treated as a source.
Paths = Mapping[tuple[str, str], str]

_LABELLED_SOURCE = (TRAIN, "forests")
_SOURCES = [(split, source) for split in SPLITS for source in SOURCE_MODELS]


def build_keyless_paths(
    folder: str, name_template: str = "{split}_{source}.csv"
) -> dict[tuple[str, str], str]:
    """Build the paths for sources that share a folder and a file name template."""
    sources = [
        (split, source) for split in SPLITS for source in (*SOURCE_MODELS, DEVICE_LIST)
    ]
    return {
        (split, source): f"{folder}/{name_template.format(split=split, source=source)}"
        for split, source in sources
    }


def write_keyless(
    predictions: DataFrame, paths: Paths, n_classes: int, versioned: bool = False
) -> DataFrame:
    """Write the ten sources and two device lists in ``row_pos`` order, and return the devices with their ``row_pos``.

    ``predictions`` has ``split``, ``device_id``, ``row_pos``, ``target`` and one probability array per model. The paths
    must not exist unless ``versioned`` is set. In that case each path gets a new version, and :func:`read_keyless`
    switches to the new versions once all of them are written.
    """
    spark = predictions.sparkSession
    with ExitStack() as stack:
        if versioned:
            paths = {
                source: stack.enter_context(new_version(spark, path)).path
                for source, path in paths.items()
            }
        for path in paths.values():
            require_path_absent(spark, path)
        return _write_sources(predictions, paths, n_classes)


def _write_sources(predictions: DataFrame, paths: Paths, n_classes: int) -> DataFrame:
    sort_columns = ["row_pos", "device_id"]
    sorted_df = checkpoint(
        predictions.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
    )

    def write_source(split: str, source: str) -> None:
        df = sorted_df.filter(F.col("split") == split)
        if source == DEVICE_LIST:
            write_csv(df.select("device_id"), paths[split, source])
            return
        column_names = _positional_column_names(
            len(SOURCE_MODELS[source]) * n_classes + 1
        )
        label_columns = (
            [F.col("target").alias(column_names[-1])]
            if (split, source) == _LABELLED_SOURCE
            else []
        )
        df = df.withColumn("line", F.concat(*SOURCE_MODELS[source]))
        write_csv(
            df.select(*spread("line", column_names[:-1]), *label_columns),
            paths[split, source],
        )

    run_concurrently(
        predictions.sparkSession,
        [partial(write_source, *source) for source in build_keyless_paths("")],
    )
    return sorted_df.select("split", "device_id", "row_pos")


def read_keyless(
    spark: SparkSession, paths: Paths, devices: DataFrame | None, n_classes: int
) -> DataFrame:
    """Explode :func:`read_keyless_lines` to one row per device and ``model``, with ``target`` and ``probability``."""
    lines = read_keyless_lines(spark, paths, devices, n_classes)
    join_keys = ["split", "line_no"]
    targets = lines.filter("label IS NOT NULL").select(
        *join_keys, F.col("label").alias("target")
    )
    exploded = lines.join(targets, join_keys, "left").select(
        "*", F.inline("predictions")
    )
    return exploded.select("device_id", "model", *join_keys, "target", "probability")


def read_keyless_lines(
    spark: SparkSession, paths: Paths, devices: DataFrame | None, n_classes: int
) -> DataFrame:
    """Read each data line as ``split``, ``source``, ``header``, ``line_no``, ``device_id``, ``predictions``, ``label``.

    Device ids come from ``devices`` (``split``, ``device_id`` and the sort key ``row_pos``) if given, otherwise from
    the device lists. Raises if a source is missing or its line count differs from its split's device count, since a
    missing or extra line would match every subsequent line to the wrong device.
    """
    paths = {source: current_version(spark, path) for source, path in paths.items()}
    readers = [
        partial(_read_source, spark, paths[source], *source, n_classes)
        for source in _SOURCES
    ]
    source_dfs = run_concurrently(spark, readers)
    lines, device_index = run_concurrently(
        spark,
        [
            lambda: number_lines(union_all(source_dfs), "line_no"),
            lambda: _index_devices(spark, paths, devices),
        ],
    )
    all_lines = lines.select("split", "source").union(
        device_index.select("split", F.lit(DEVICE_LIST))
    )
    line_counts = {
        (split, source): n
        for split, source, n in group_sizes(all_lines, ["split", "source"]).collect()
    }
    for split, source in _SOURCES:
        actual = line_counts.get((split, source), 0)
        expected = line_counts.get((split, DEVICE_LIST), 0)
        if actual != expected:
            raise ValueError(
                f"{paths[split, source]} has {actual} lines for {expected} devices."
            )
    return lines.join(device_index, ["split", "line_no"])


def _index_devices(
    spark: SparkSession, paths: Paths, devices: DataFrame | None
) -> DataFrame:
    if devices is not None:
        numbered = number_rows(
            devices.select("split", "device_id", "row_pos"),
            "split",
            ["row_pos", "device_id"],
        )
        return numbered.rows.selectExpr("split", "device_id", "position AS line_no")
    read_device_list = partial(
        read_csv, spark, schema="device_id bigint", with_origin=True
    )
    device_lists = (
        read_device_list(paths[split, DEVICE_LIST]).withColumn("split", F.lit(split))
        for split in SPLITS
    )
    return number_lines(union_all(device_lists), "line_no")


def _read_source(
    spark: SparkSession, path: str, split: str, source: str, n_classes: int
) -> DataFrame:
    models = SOURCE_MODELS[source]
    *probability_columns, label_column = (
        f"`{name}`" for name in _positional_column_names(len(models) * n_classes + 1)
    )
    has_label = (split, source) == _LABELLED_SOURCE
    schema = ", ".join(
        [f"{name} double" for name in probability_columns]
        + [f"{label_column} string"] * has_label
    )
    raw_df = read_csv(spark, path, schema, line_breaks=False, with_origin=True)
    prediction_exprs = (
        f"named_struct('model', '{model}', 'probability', array({', '.join(probability_columns[start:start + n_classes])}))"
        for model, start in zip(models, range(0, len(probability_columns), n_classes))
    )
    parsed_df = raw_df.selectExpr(
        "*",
        f"'{split}' AS split",
        f"'{source}' AS source",
        f"{label_column if has_label else 'string(NULL)'} AS label",
        f"array({', '.join(prediction_exprs)}) AS predictions",
    )
    return parsed_df.drop(
        *_positional_column_names(len(probability_columns) + 1)
    ).withColumn("header", F.lit(read_header(spark, path)))


def _positional_column_names(n_columns: int) -> Sequence[str]:
    return [str(index) for index in range(n_columns)]
