"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Identical texts are deduplicated, and each distinct text is assigned to its neighbourhoods (see ``shingles``).
2. Each neighbourhood is partitioned into *cells* by set size band, and each cell into blocks of bounded size. A *tile*
   is one block or a pair of blocks, and is processed by a single UDF call.
3. Within a tile, popcounts bound the overlap of two sets before their sorted arrays are intersected
   (see ``jaccard_tiles``).

Texts already known to be in the same connected component are never compared. Each block is first joined with itself
and with its cell's most central text, which connects a large near-duplicate cluster in linear time. A second pass
compares the block pairs that still span different components, so no link between components is missed.

If the caller also needs the links within components, all tiles of every cell are evaluated instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortcast.llm.batches import sanitise_text
from cohortcast.llm.components import connected_components, relabel
from cohortcast.llm.corpus import create_large_scratch_table
from cohortcast.llm.jaccard_tiles import (
    MERGES_SCHEMA,
    PAIRS_SCHEMA,
    PARTNER_COUNTS_SCHEMA,
    Tile,
)
from cohortcast.llm.shingles import profile_texts
from cohortcast.operators.joins import lookup_join
from cohortcast.storage import materialize

# Bounds memory per tile: the longer the texts, the fewer of them fit in a block.
SHINGLES_PER_BLOCK = 1 << 19

_CELL = ["pivot", "band"]
# Derive a text's side and tile key when its block is paired with another block or with itself.
_BLOCK_PAIR_EXPRS = (
    "CASE WHEN block = other_block THEN text_id ELSE bigint(block < other_block) END AS side",
    "string(sort_array(array(block, other_block))) AS tile",
)


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of :func:`jaccard_join`.

    ``classes`` has one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its connected
    component) and ``original_id`` (the lowest id with identical text).

    ``links`` contains verified pairs of originals that span every component: ``doc_id``, ``other_doc_id``,
    ``n_common`` (intersection size) and ``n_either`` (union size).
    """

    classes: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class _CellIndex:
    """Profiles of the distinct texts, their cell assignments, and the number of texts per block."""

    profiles: DataFrame
    members: DataFrame
    capacity: Column
    percent: int

    def compared(
        self,
        tiles: DataFrame,
        shingle_sets: DataFrame,
        tile_fn: Callable,
        schema: pa.Schema,
    ) -> DataFrame:
        """Join ``tiles`` to ``shingle_sets`` on ``text_id`` and apply a :class:`Tile` method to each tile."""
        percent = self.percent
        grouped = lookup_join(
            tiles, shingle_sets.where("shingles IS NOT NULL"), ["text_id"], "inner"
        ).groupBy(*_CELL, "tile")
        return grouped.applyInArrow(
            lambda rows: tile_fn(Tile(rows, percent)), from_arrow_schema(schema)
        )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    texts_per_block: int = 128,
    every_link: bool = False,
) -> JaccardJoinResult:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    By default, ``links`` omits most pairs that are redundant for connectivity. With ``every_link``, it contains each
    matching pair of distinct texts once, and ``classes`` gains ``n_links``: the number of other rows that a row
    matches, including exact duplicates. Counts are aggregated within tiles, so pairs are only enumerated if ``links``
    is read. Memory stays bounded, but runtime becomes quadratic in the number of distinct texts in a near-duplicate
    cluster.

    Shingles are compared by 64-bit hash. A text that is null or has no words has an empty set and matches nothing.
    Long texts are not truncated. The threshold is inclusive. Duplicate rows each produce an output row, and rows that
    share an id are each matched on their own text. A row with a null id is assigned to its component but never
    provides the component id. Empty input gives empty results. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    cell_index = _build_cell_index(docs, width, percent, texts_per_block)
    texts, links = _find_text_components(cell_index)
    doc_digests = docs.select(
        F.col("doc_id").cast("bigint"), _text_digest().alias("digest")
    )
    id_exprs = (
        f"if(size = 0, doc_id, {name}) AS {name}"
        for name in ("component_id", "original_id")
    )
    columns = ["doc_id", "size AS n_shingles", *id_exprs]
    if every_link:
        link_counts, links = _find_all_links(
            cell_index,
            doc_digests.groupBy("digest").agg(F.count("*").alias("n_copies")),
        )
        texts = lookup_join(texts, link_counts, ["digest"])
        columns.append("if(size = 0, 0, n_links) AS n_links")
    return JaccardJoinResult(
        lookup_join(doc_digests, texts, ["digest"]).selectExpr(*columns),
        links.select(*PAIRS_SCHEMA.names),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, texts_per_block: int = 128
) -> DataFrame:
    """Keep the row with the lowest id, with all its columns, from each :func:`jaccard_join` component.

    Exactly one row is kept per component, even with duplicate rows and shared or null ids. Rows without words match
    nothing and are all kept.
    """
    texts, _ = _find_text_components(
        _build_cell_index(docs, width, percent, texts_per_block)
    )
    canonical = texts.where("size > 0 AND original_id <=> component_id")
    keys = canonical.groupBy("component").agg(
        F.min(_row_key(F.col("original_id"), F.col("digest"))).alias("key")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        _row_key(F.col("doc_id"), _text_digest()).alias("key"),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    deduplicated = (
        keyed_docs.withColumn("number", row_number)
        .where("number = 1")
        .join(keys, "key", "left_semi")
        .select("row.*")
    )
    return deduplicated.union(docs.where(~sanitise_text().rlike(r"[^\x20\x09-\x0D]")))


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitise_text(), 256))


def _row_key(doc_id: Column, digest: Column) -> Column:
    return F.concat_ws(":", doc_id.cast("bigint"), F.hex(digest))


def _max_partner_size_sql(max_overlap: str, percent: int) -> str:
    """Return SQL for the largest partner set size that can meet the threshold given ``max_overlap``."""
    return f"{max_overlap} * {100 + percent} div {percent} - size"


def _build_cell_index(
    docs: DataFrame, width: int, percent: int, texts_per_block: int
) -> _CellIndex:
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    distinct_texts = docs.groupBy(sanitise_text()).agg(
        F.min(F.col("doc_id").cast("bigint")).alias("doc_id")
    )
    profiles = profile_texts(
        distinct_texts.withColumn("digest", _text_digest()), width, percent
    ).rows
    capacity = F.expr(
        f"greatest(1, least({texts_per_block}, shiftright({SHINGLES_PER_BLOCK}, band)))"
    )
    return _CellIndex(
        profiles, _assign_cell_members(profiles, percent, capacity), capacity, percent
    )


def _find_text_components(cell_index: _CellIndex) -> tuple[DataFrame, DataFrame]:
    """Return the connected component of each distinct text, and the links found while computing them."""
    profiles = cell_index.profiles
    members = cell_index.members

    def find_links(tiles: DataFrame) -> DataFrame:
        shingle_sets = profiles.select("text_id", "doc_id", "shingles")
        return create_large_scratch_table(
            cell_index.compared(tiles, shingle_sets, Tile.merges, MERGES_SCHEMA),
            "links",
        ).rows

    links = find_links(_build_leader_tiles(members))
    components = connected_components(links.select("a", "b"))
    texts = profiles.select(
        "digest",
        "size",
        F.col("doc_id").alias("original_id"),
        F.col("text_id").alias("component"),
    )
    texts = relabel(texts, "component", components)

    multi_block_members = relabel(
        members.where("n_blocks > 1").withColumn("component", F.col("text_id")),
        "component",
        components,
    )
    tiles = _remaining_tiles(multi_block_members, cell_index.capacity)
    if tiles is not None:
        second_pass_links = find_links(tiles)
        texts = relabel(
            texts, "component", connected_components(second_pass_links.select("a", "b"))
        )
        links = links.union(second_pass_links)
    component_ids = texts.groupBy("component").agg(
        F.min("original_id").alias("component_id")
    )
    return lookup_join(texts, component_ids, ["component"]), links.dropDuplicates(
        ["doc_id", "other_doc_id", "n_common"]
    )


def _find_all_links(
    cell_index: _CellIndex, copies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_links`` per digest and all matching pairs, given ``n_copies`` per digest."""
    copies = materialize(
        lookup_join(
            cell_index.profiles.select("text_id", "digest"), copies, ["digest"]
        ),
        "copies",
    )
    reaches_expr = f"transform(max_overlaps, overlap -> {_max_partner_size_sql('overlap', cell_index.percent)}) AS reaches"
    shingle_sets = cell_index.profiles.selectExpr(
        "text_id", "doc_id", "shingles", "pivots", reaches_expr
    )
    block_exprs = (
        "pmod(xxhash64(text_id), n_blocks) AS block",
        "explode(sequence(0, n_blocks - 1)) AS other_block",
    )
    tiles = cell_index.members.selectExpr("*", *block_exprs).selectExpr(
        *_CELL, "text_id", "reach", *_BLOCK_PAIR_EXPRS
    )

    partner_counts = cell_index.compared(
        tiles,
        lookup_join(shingle_sets, copies.drop("digest"), ["text_id"]),
        Tile.partners,
        PARTNER_COUNTS_SCHEMA,
    )
    partner_totals = partner_counts.groupBy("text_id").agg(
        F.sum("n_partners").alias("n_partners")
    )
    n_links_expr = "n_copies - 1 + coalesce(n_partners, 0) AS n_links"
    link_counts = lookup_join(copies, partner_totals, ["text_id"]).selectExpr(
        "digest", n_links_expr
    )
    return link_counts, cell_index.compared(
        tiles, shingle_sets, Tile.pairs, PAIRS_SCHEMA
    )


def _assign_cell_members(
    profiles: DataFrame, percent: int, capacity: Column
) -> DataFrame:
    """Assign texts to cells, adding each cell's block count and its most central text, the ``leader``.

    A pair is compared in the size band of its smaller text. ``reach`` is the largest partner size that can meet the
    threshold given a text's maximum overlap in the neighbourhood. The smaller text of a matching pair always has
    ``reach >= size``, and such a text is called an anchor. A cell whose texts only share a passage has no anchor and
    is pruned regardless of its size.
    """

    def band_sql(size_sql: str) -> str:
        return f"length(bin({size_sql})) - 1"

    text_pivots = profiles.select(
        "text_id", "size", F.inline(F.arrays_zip("pivots", "max_overlaps"))
    )
    members = text_pivots.selectExpr(
        "text_id",
        "size",
        "pivots AS pivot",
        f"{_max_partner_size_sql('max_overlaps', percent)} AS reach",
        f"explode(sequence({band_sql(f'(size * {percent} + 99) div 100')}, {band_sql('size')})) AS band",
    )
    is_anchor = F.expr(f"reach >= size AND band = {band_sql('size')}")
    cell_stats = members.groupBy(*_CELL).agg(
        F.count("*").alias("n_texts"),
        F.min(F.when(is_anchor, F.col("size"))).alias("min_size"),
        F.max(F.when(is_anchor, F.col("reach"))).alias("max_reach"),
        F.min_by("text_id", F.when(is_anchor, F.col("size") / F.col("reach"))).alias(
            "leader"
        ),
    )
    members_with_stats = lookup_join(
        members, cell_stats.where("n_texts > 1"), _CELL, "inner"
    )
    candidates = members_with_stats.where("size <= max_reach AND reach >= min_size")
    n_blocks = F.ceil(F.col("n_texts") / capacity).alias("n_blocks")
    return materialize(
        candidates.select(*_CELL, "text_id", "size", "reach", "leader", n_blocks),
        "cells",
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the cell's leader into each."""
    tiles_expr = "if(text_id = leader, sequence(0, n_blocks - 1), array(pmod(xxhash64(text_id), n_blocks)))"
    return members.selectExpr(
        *_CELL,
        "text_id",
        "reach",
        "text_id AS component",
        "text_id AS side",
        f"explode({tiles_expr}) AS tile",
    )


def _remaining_tiles(members: DataFrame, capacity: Column) -> DataFrame | None:
    """Return the tiles of multi-block cells that could still merge two components, or ``None`` if there are none.

    Texts are repartitioned into new blocks. Each large component gets dedicated blocks, which need not be compared
    with each other, while the small components of a cell share one pool.
    """
    component_sizes = members.groupBy(*_CELL, "component").agg(
        F.count("*").alias("n_texts")
    )
    component_sizes = component_sizes.withColumn(
        "pool",
        F.when(2 * F.col("n_texts") > capacity, F.col("component")).otherwise(-1),
    )
    component_sizes = materialize(component_sizes, "cell-components")
    if component_sizes.groupBy(*_CELL).count().where("count > 1").isEmpty():
        return None
    pools = component_sizes.groupBy(*_CELL, "pool").agg(
        F.ceil(F.sum("n_texts") / capacity).alias("n_parts")
    )
    assignments = lookup_join(
        members,
        lookup_join(component_sizes, pools, [*_CELL, "pool"]),
        [*_CELL, "component"],
    )
    assignments = assignments.withColumn(
        "block",
        F.struct("pool", F.pmod(F.xxhash64("text_id"), "n_parts").alias("part")),
    )
    assignments = materialize(
        assignments.select(*_CELL, "block", "text_id", "size", "reach", "component"),
        "blocks",
    )

    # Join on pools before blocks to avoid generating the block pairs within a large component.
    blocks = assignments.groupBy(*_CELL, "block").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    blocks = blocks.withColumn("pool", F.col("block.pool"))
    other_blocks = blocks.withColumnsRenamed(
        {name: f"other_{name}" for name in ("pool", "block", "size", "reach")}
    )
    block_pool_pairs = lookup_join(
        blocks, other_blocks.select(*_CELL, "other_pool").distinct(), _CELL, "inner"
    )
    block_pairs = lookup_join(
        block_pool_pairs.where("pool != other_pool OR pool = -1"),
        other_blocks,
        [*_CELL, "other_pool"],
        "inner",
    )
    block_pairs = block_pairs.where("size <= other_reach AND other_size <= reach")
    tile_members = lookup_join(
        assignments,
        block_pairs.select(*_CELL, "block", "other_block"),
        [*_CELL, "block"],
        "inner",
    )
    return tile_members.selectExpr(
        *_CELL, "text_id", "reach", "component", *_BLOCK_PAIR_EXPRS
    )
