"""Candidate filtering and verification within a single tile of the Jaccard join.

Each shingle set is hashed into a bitmap whose width depends on the size band. A bit set in only one of two bitmaps
implies a shingle outside their intersection, so the popcount of their XOR gives an upper bound on the overlap (Sandes,
Teodoro and Melo, 2020). Only pairs that pass this filter are verified by intersecting their sorted arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortcast.llm.batches import get_byte_buffers

PAIRS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "other_doc_id", "n_common", "n_either"], pa.int64())
)
MERGES_SCHEMA = pa.schema(dict.fromkeys([*PAIRS_SCHEMA.names, "a", "b"], pa.int64()))
PARTNER_COUNTS_SCHEMA = pa.schema(dict.fromkeys(["text_id", "n_partners"], pa.int64()))


class Tile:
    """A bounded batch of texts from one cell. Texts with the same ``side`` are not compared."""

    def __init__(self, rows: pa.Table, percent: int):
        self._rows, self._percent = rows, percent
        data, byte_offsets = get_byte_buffers(rows["shingles"].combine_chunks())
        self._hashes = data.view(np.uint64)
        self._bounds = byte_offsets // 8
        self._sizes = np.diff(self._bounds)
        self._signatures = bitmap_signatures(
            self._hashes, self._sizes, n_bits=max(64, 8 << rows["band"][0].as_py())
        )
        self._reaches = rows["reach"].to_numpy()
        self._sides = rows["side"].to_numpy()

    def merges(self) -> pa.Table:
        """Return the links that connect the tile's components, skipping pairs already in the same component.

        Each link merges two components. ``a`` is the label of the merged component, and ``b`` is its final label.
        """
        components = self._rows["component"].to_numpy().copy()
        links = []
        for left in range(len(components) - 1):
            for right in self._candidates(left, among=components != components[left]):
                new_label, old_label = sorted((components[left], components[right]))
                if new_label != old_label and (
                    n_common := self._linking_overlap(left, right)
                ):
                    components[components == old_label] = new_label
                    links.append((left, right, n_common, old_label))
        left_indices, right_indices, n_common, old_label = (
            np.array(links, np.int64).reshape(-1, 4).T
        )
        return pa.table(
            [
                *self._described(left_indices, right_indices, n_common),
                old_label,
                components[left_indices],
            ],
            MERGES_SCHEMA,
        )

    def pairs(self) -> pa.Table:
        """Return all links assigned to this tile. Each link in the corpus is assigned to exactly one tile."""
        return pa.table(self._described(*self._own_links()), PAIRS_SCHEMA)

    def partners(self) -> pa.Table:
        """For each text in :meth:`pairs`, sum ``n_copies`` over the texts it is linked to."""
        left_indices, right_indices, _ = self._own_links()
        n_copies = self._rows["n_copies"].to_numpy()
        totals = np.zeros(len(self._rows), np.int64)
        np.add.at(totals, left_indices, n_copies[right_indices])
        np.add.at(totals, right_indices, n_copies[left_indices])
        return pa.table([self._rows["text_id"], totals], PARTNER_COUNTS_SCHEMA).filter(
            totals > 0
        )

    def _own_links(self) -> np.ndarray:
        """Return the left indices, right indices and intersection sizes of the links assigned to this tile.

        To avoid duplicates, a pair is assigned to the band of its smaller set and to the lowest pivot at which each
        text's ``reach`` is at least the other's size.
        """
        pivot = self._rows["pivot"][0].as_py()
        band = self._rows["band"][0].as_py()
        sizes = self._sizes.tolist()
        in_band = self._sizes >> band == 1
        pivot_reaches = zip(
            self._rows["pivots"].to_pylist(), self._rows["reaches"].to_pylist()
        )
        lower_pivot_reaches = [
            {p: reach for p, reach in zip(*row) if p < pivot} for row in pivot_reaches
        ]

        def is_covered_by_lower_pivot(left: int, right: int) -> bool:
            eligible_pivots = (
                p
                for p, reach in lower_pivot_reaches[left].items()
                if reach >= sizes[right]
            )
            return any(
                lower_pivot_reaches[right].get(p, 0) >= sizes[left]
                for p in eligible_pivots
            )

        links = [
            (left, right, n_common)
            for left in range(len(sizes) - 1)
            for right in self._candidates(left, among=in_band | in_band[left])
            if not is_covered_by_lower_pivot(left, right)
            and (n_common := self._linking_overlap(left, right))
        ]
        return np.array(links, np.int64).reshape(-1, 3).T

    def _candidates(self, left: int, among: np.ndarray) -> list[int]:
        """Return the row indices after ``left`` in the ``among`` mask that pass the size and bitmap filters."""
        sizes = self._sizes
        reaches = self._reaches
        signatures = self._signatures
        is_eligible = (
            among
            & (self._sides != self._sides[left])
            & (sizes <= reaches[left])
            & (reaches >= sizes[left])
        )
        right_indices = left + np.flatnonzero(is_eligible[left:])
        total_sizes = sizes[right_indices] + sizes[left]
        max_overlaps = overlap_upper_bounds(
            signatures[right_indices], signatures[left], total_sizes
        )
        return right_indices[
            max_overlaps * (100 + self._percent) >= self._percent * total_sizes
        ].tolist()

    def _linking_overlap(self, left: int, right: int) -> int:
        """Return the intersection size of two sets if they meet the similarity threshold, otherwise 0."""
        left_set, right_set = (
            self._hashes[self._bounds[i] : self._bounds[i + 1]] for i in (left, right)
        )
        n_common = np.count_nonzero(
            right_set.take(np.searchsorted(right_set, left_set), mode="clip")
            == left_set
        )
        return (
            n_common
            if 100 * n_common
            >= self._percent * (len(left_set) + len(right_set) - n_common)
            else 0
        )

    def _described(
        self, left_indices: np.ndarray, right_indices: np.ndarray, n_common: np.ndarray
    ) -> list:
        """Build the ``PAIRS_SCHEMA`` columns for the given pairs, with the lower id first."""
        ids = self._rows["doc_id"].take(left_indices), self._rows["doc_id"].take(
            right_indices
        )
        n_either = self._sizes[left_indices] + self._sizes[right_indices] - n_common
        return [
            pc.min_element_wise(*ids, skip_nulls=False),
            pc.max_element_wise(*ids),
            n_common,
            n_either,
        ]


def bitmap_signatures(hashes: np.ndarray, sizes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return one bitmap per set, packed into 64-bit words. Each shingle sets one bit; ``n_bits`` must be a power of two."""
    bits = np.zeros((len(sizes), n_bits), bool)
    bits[
        np.repeat(np.arange(len(sizes)), sizes), (hashes & n_bits - 1).view(np.int64)
    ] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def overlap_upper_bounds(
    signatures: np.ndarray, signature: np.ndarray, total_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size between the set of ``signature`` and each set in ``signatures``."""
    return (
        total_sizes
        - np.bitwise_count(signatures ^ signature).sum(axis=1, dtype=np.int64)
    ) // 2
