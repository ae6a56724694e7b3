"""Consecutive row numbering that avoids a window function, which would sort each group in a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.storage import materialize

# The driver collects one count per sorted partition and group. Exceeding this limit means that ``group_col`` has too
# high a cardinality to be a class column.
MAX_SORTED_RUNS = 500_000


@dataclass(frozen=True)
class NumberedRows:
    """Rows with their 0-based ``position`` within their group, and the size of each group."""

    rows: DataFrame
    sizes: Mapping[str, int]


def number_rows(df: DataFrame, group_col: str, order_by: Sequence[str]) -> NumberedRows:
    """Number the rows within each of a few large groups. ``order_by`` must be unique within a group.

    The data is range-partitioned and sorted, so a large group can span many partitions. Each partition numbers its
    own rows, offset by the row counts of the preceding partitions. The sorted data is materialised first, because
    range boundaries are sampled and could change on recomputation.
    """
    sort_cols = [group_col, *order_by]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df = sorted_df.withColumns(
        {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "sorted")

    runs = (
        sorted_df.groupBy("_part", group_col)
        .agg(F.min("_id"), F.count("*"))
        .take(MAX_SORTED_RUNS + 1)
    )
    if len(runs) > MAX_SORTED_RUNS:
        raise ValueError(
            f"Column {group_col} has too many distinct values to number rows within."
        )
    runs.sort(key=lambda run: run[2])

    offsets = [0] * (runs[-1][0] + 1 if runs else 1)
    group_starts: dict[str, int] = {}
    sizes: Counter[str] = Counter()
    for (part_id, group, first_id, n_rows), rows_before in zip(
        runs, accumulate((run[3] for run in runs), initial=0)
    ):
        offsets[part_id] = rows_before - first_id
        group_starts.setdefault(group, rows_before)
        sizes[group] += n_rows

    global_index = F.expr(
        f"_id + get(array({', '.join(f'{offset}L' for offset in offsets)}), _part)"
    )
    numbered_df = sorted_df.withColumn(
        "position", global_index - map_group_to_value(group_starts, group_col)
    ).drop("_part", "_id")
    return NumberedRows(numbered_df, dict(sizes))


def map_group_to_value(mapping: Mapping[str, int], group_col: str) -> Column:
    """Look up each row's group in a small mapping."""
    keys = F.lit(list(mapping)).cast("array<string>")
    values = F.lit(list(mapping.values())).cast("array<bigint>")
    return F.try_element_at(F.map_from_arrays(keys, values), group_col)
