"""Distributed connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor (2020), "In-database connected component analysis".
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.joins import lookup_join
from cohortcast.storage import materialize

# Ranking by id contracts a star centred on its lowest node in one step. Long chains need a random ranking to shrink.
_STEPS_RANKED_BY_ID = 2


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the edges ``(a, b)``. A component's id is one of its node ids.

    Each step maps every node to the lowest-ranked node among itself and its neighbours, then drops self-loops. The
    expected number of steps is logarithmic. A step is one aggregation and two lookup joins, so there is no limit on
    node degree.
    """
    mappings = []
    for step in count():
        endpoints_df = edges_df.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.array("a", "b").alias("choices"),
        )
        candidates_df = endpoints_df.select(
            "node", F.explode("choices").alias("choice")
        )
        rank = (
            F.col("choice")
            if step < _STEPS_RANKED_BY_ID
            else F.xxhash64("choice", F.lit(step))
        )
        mappings.append(
            materialize(
                candidates_df.groupBy("node").agg(
                    F.min_by("choice", rank).alias("component")
                ),
                "moves",
            )
        )
        edges_df = materialize(
            relabel(relabel(edges_df, "a", mappings[-1]), "b", mappings[-1])
            .filter("a != b")
            .distinct(),
            "edges",
        )
        if edges_df.isEmpty():
            break
    components_df = mappings.pop()
    if not mappings:
        return components_df
    for mapping_df in reversed(mappings):
        components_df = relabel(mapping_df, "component", components_df)
    return materialize(components_df, "components")


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its component id. Isolated nodes keep their own id."""
    joined_df = lookup_join(
        df,
        components_df.select(
            F.col("node").alias(column), F.col("component").alias("_moved")
        ),
        [column],
    )
    return joined_df.withColumn(column, F.coalesce("_moved", column)).drop("_moved")
