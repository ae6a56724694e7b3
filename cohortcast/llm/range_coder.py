"""An adaptive context-mixing range coder for token ids.

Ids are mapped to their frequency ranks and split into blocks. Each block starts with a fresh model and coder and has
its own checksum, so it can be decoded independently. The probability of the next rank mixes three predictions:

* order 0, the block's running counts over half-octave buckets of ranks;
* order 1, the rank that most recently followed the previous rank;
* order 2, the rank that most recently followed the previous two ranks.

The mixing weights adapt towards each prediction's share of the probability of the observed ranks. All arithmetic is
integer, so encoded data is portable across machines. Coding is sequential within a block, so it is vectorized across
blocks with NumPy: the last dimension of every array here has one entry per block.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_TOKENS = 2048
MAX_ID = (1 << 20) - 1

_COUNT_BITS = 22
_WEIGHT_BITS = 8
_TOTAL_BITS = _COUNT_BITS + _WEIGHT_BITS
_DIGIT_BITS = 32

_N_SLOTS = 512
_HASH_MULTIPLIER = 0x61C88647
_STEPS_PER_UPDATE = 64
# Extra bits of precision that shares have over weights. Their sum is capped so that every order keeps a nonzero weight.
_FRACTION_BITS = 8
_MAX_SHARE = ((1 << _WEIGHT_BITS) - 3) << _FRACTION_BITS


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to ids that match its checksum."""


@dataclass(frozen=True)
class Block:
    """An encoded block. ``crc32`` is computed over its ids as little-endian unsigned 32-bit integers."""

    n_tokens: int
    crc32: int
    payload: bytes


def encode(
    ids: np.ndarray, block_tokens: int = BLOCK_TOKENS
) -> tuple[np.ndarray, list[Block]]:
    """Encode ``ids`` and return the alphabet (distinct ids by descending frequency) and the encoded blocks."""
    if not len(ids):
        return np.empty(0, "<u4"), []
    if ids.max() > MAX_ID:
        raise ValueError(f"Ids above {MAX_ID} cannot be coded.")
    ids = ids.astype("<u4", copy=False)
    counts = np.bincount(ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(
        "<u4"
    )
    id_to_rank = np.zeros(len(counts), np.int32)
    id_to_rank[alphabet] = np.arange(len(alphabet))

    n_steps = min(block_tokens, len(ids))
    ranks = (
        np.pad(id_to_rank[ids], (0, -len(ids) % n_steps)).reshape(-1, n_steps).T.copy()
    )
    model = _MixedOrderModel(len(alphabet), ranks.shape[1])
    encoder = _RangeEncoder(*ranks.shape)
    for step_ranks in ranks:
        encoder.narrow(*model.advance(step_ranks))
    id_blocks = (ids[start : start + n_steps] for start in range(0, len(ids), n_steps))
    return alphabet, [
        Block(len(block_ids), zlib.crc32(block_ids), payload)
        for block_ids, payload in zip(id_blocks, encoder.finish())
    ]


def decode(alphabet: np.ndarray, blocks: Sequence[Block]) -> np.ndarray:
    """Decode any subset of the blocks encoded with ``alphabet``. Raises :class:`CorruptBlockError` on corruption."""
    if not blocks:
        return np.empty(0, "<u4")
    ranks = np.empty((max(block.n_tokens for block in blocks), len(blocks)), np.int32)
    model = _MixedOrderModel(len(alphabet), len(blocks))
    decoder = _RangeDecoder([block.payload for block in blocks])
    for step_ranks in ranks:
        step_ranks[:] = rank = model.rank_at(decoder.target())
        decoder.narrow(*model.advance(rank))

    id_blocks = [
        _safe_take(alphabet, block_ranks[: block.n_tokens])
        for block_ranks, block in zip(ranks.T.copy(), blocks)
    ]
    for block_index, (block_ids, block) in enumerate(zip(id_blocks, blocks)):
        if zlib.crc32(block_ids) != block.crc32:
            raise CorruptBlockError(f"Block {block_index} fails its checksum.")
    return np.concatenate(id_blocks)


class _Order0Model:
    """Order-0 frequency model. Divides ``2 ** _COUNT_BITS`` among the buckets, and uniformly within each bucket."""

    def __init__(self, n_ranks: int, n_blocks: int):
        ranks = np.arange(n_ranks)
        extra_bits = np.maximum(np.frexp(ranks)[1] - 2, 0)
        buckets = 2 * extra_bits + (ranks >> extra_bits)
        n_levels = int(buckets[-1]).bit_length()
        self._sizes = np.bincount(buckets, minlength=1 << n_levels).astype(np.int32)[
            :, None
        ]
        self._strides = [n_blocks << level for level in reversed(range(n_levels))]
        self._row_of = buckets * n_blocks
        self._lanes = np.arange(n_blocks)
        self._counts = np.tile(2 * (self._sizes > 0), n_blocks)
        self.count(self._lanes[:0])

    def cell(self, rank: np.ndarray) -> np.ndarray:
        """Return the index of a rank's bucket in the flattened tables."""
        return _safe_take(self._row_of, rank) + self._lanes

    def start(
        self, rank: np.ndarray, cell: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of a rank's interval."""
        width = _safe_take(self._widths, cell)
        return _safe_take(self._origins, cell) + width * rank, width

    def rank_at(self, target: np.ndarray) -> np.ndarray:
        cell = self._lanes.copy()
        for stride in self._strides:
            cell += (_safe_take(self._starts[stride:], cell) <= target) * stride
        return (target - _safe_take(self._origins, cell)) // _safe_take(
            self._widths, cell
        )

    def count(self, cells: np.ndarray) -> None:
        self._counts += np.bincount(cells, minlength=self._counts.size).reshape(
            self._counts.shape
        )
        available_width = (1 << _COUNT_BITS) - len(self._row_of)
        width_per_count = (available_width << 16) // (
            self._counts[:, 0].sum() * np.maximum(self._sizes, 1)
        )
        widths = 1 + (self._counts * width_per_count >> 16).astype(np.int32)
        starts = np.zeros_like(widths)
        for bucket in range(1, len(starts)):
            starts[bucket] = (
                starts[bucket - 1] + widths[bucket - 1] * self._sizes[bucket - 1]
            )
        first_ranks = np.cumsum(self._sizes, axis=0, dtype=np.int32) - self._sizes
        self._widths, self._starts = widths.ravel(), starts.ravel()
        self._origins = (starts - widths * first_ranks).ravel()


class _MixedOrderModel:
    """Context-mixing model. Maps ranks to ordered intervals in ``2 ** _TOTAL_BITS`` and widens the two predicted ones.

    Arrays with a first dimension of two hold orders 1 and 2.
    """

    def __init__(self, n_ranks: int, n_blocks: int):
        self._frequencies = _Order0Model(n_ranks, n_blocks)
        self._followers = np.zeros(2 * n_blocks * _N_SLOTS, np.min_scalar_type(n_ranks))
        self._follower_rows = (
            np.arange(2 * n_blocks, dtype=np.int32).reshape(2, n_blocks) * _N_SLOTS
        )
        self._contexts = np.zeros((2, n_blocks), np.int32)
        self._shares = np.full((2, n_blocks), _MAX_SHARE // 16)
        self._recent: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._weigh()
        self._guess()

    def advance(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the next rank's interval, and update the model with that rank."""
        cell = self._frequencies.cell(rank)
        start, width = self._frequencies.start(rank, cell)
        is_hit = self._guesses == rank
        extra_start = self._extras * (self._guesses < rank)
        extra_width = self._extras * is_hit
        start = self._rest * start + extra_start[0] + extra_start[1]
        width = self._rest * width + extra_width[0] + extra_width[1]

        self._recent.append((cell, is_hit, width))
        if len(self._recent) == _STEPS_PER_UPDATE:
            self._update()
        downcast_rank = rank.astype(self._followers.dtype)
        self._followers[self._follower_cells[0]] = self._followers[
            self._follower_cells[1]
        ] = downcast_rank
        self._contexts[1] = (self._contexts[0] * _HASH_MULTIPLIER >> 15) + rank
        self._contexts[0] = rank
        self._guess()
        return start, width

    def rank_at(self, target: np.ndarray) -> np.ndarray:
        """Return the rank whose interval contains ``target``: subtract the extra widths, then search order 0."""
        predictions = self._guesses
        offsets = (
            target
            - self._rest
            * self._frequencies.start(predictions, self._frequencies.cell(predictions))[
                0
            ]
        )
        is_swapped = predictions[1] < predictions[0]
        offsets[0] -= self._extras[1] * is_swapped
        offsets[1] -= self._extras[0] * ~is_swapped
        extra_below = np.minimum(offsets & ~offsets >> 31, self._extras)
        return self._frequencies.rank_at(
            (target - extra_below[0] - extra_below[1]) // self._rest
        )

    def _guess(self) -> None:
        self._follower_cells = (
            (self._contexts & _N_SLOTS - 1) + self._follower_rows
        ).astype(np.intp)
        self._guesses = _safe_take(self._followers, self._follower_cells).astype(
            np.int32
        )

    def _update(self) -> None:
        """Count the recent ranks and move each weight halfway towards its order's share of their probabilities."""
        cells, is_hit, widths = map(np.concatenate, zip(*self._recent))
        self._recent.clear()
        self._frequencies.count(cells)
        n_blocks = is_hit.shape[1]
        step, predictor = np.divmod(np.flatnonzero(is_hit), 2 * n_blocks)
        shares = (
            self._extras.take(predictor)
            * np.int64(_MAX_SHARE)
            // widths[step * n_blocks + predictor % n_blocks]
        )
        totals = (
            np.bincount(predictor, shares, 2 * n_blocks)
            .astype(np.int64)
            .reshape(2, n_blocks)
        )
        self._shares = (self._shares + totals // _STEPS_PER_UPDATE) // 2
        self._weigh()

    def _weigh(self) -> None:
        weights = (1 + (self._shares >> _FRACTION_BITS)).astype(np.int32)
        self._extras = weights << _COUNT_BITS
        self._rest = (1 << _WEIGHT_BITS) - weights[0] - weights[1]


def _safe_take(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up values with clipped indices, so that a corrupt block decodes fully and then fails its checksum."""
    return table.take(indices, mode="clip")


class _RangeEncoder:
    """Accumulates the interval's lower bound as a big integer of 32-bit digits, and propagates carries at the end."""

    def __init__(self, n_steps: int, n_blocks: int):
        self._low = np.zeros(n_blocks, np.int64)
        self._range = np.full(n_blocks, 1 << _DIGIT_BITS)
        self._digits = np.zeros((n_steps + 1, n_blocks), np.int64)
        self._n_digits = np.zeros(n_blocks, np.int64)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        unit = self._range >> _TOTAL_BITS
        self._low += unit * start
        self._range = unit * width
        self._shift(np.flatnonzero(self._range < 1 << _TOTAL_BITS))

    def finish(self) -> list[bytes]:
        self._shift(np.arange(len(self._low)))
        digits = self._digits[: self._n_digits.max()]
        for position in range(len(digits) - 1, 0, -1):
            digits[position - 1] += digits[position] >> _DIGIT_BITS
        return [
            block_digits[:length].tobytes()
            for block_digits, length in zip(
                digits.T.astype(">u4", order="C"), self._n_digits
            )
        ]

    def _shift(self, block_indices: np.ndarray) -> None:
        self._digits[self._n_digits[block_indices], block_indices] = self._low[
            block_indices
        ]
        self._n_digits[block_indices] += 1
        self._low[block_indices] = 0
        self._range[block_indices] <<= _DIGIT_BITS


class _RangeDecoder:
    """Mirrors the encoder, tracking the distance from the interval's lower bound to the encoded value."""

    def __init__(self, payloads: Sequence[bytes]):
        if any(not payload or len(payload) % 4 for payload in payloads):
            raise CorruptBlockError("A block is cut short.")
        lengths = np.array([len(payload) // 4 for payload in payloads])
        self._digits = np.frombuffer(b"".join(payloads), ">u4").astype(np.int64)
        self._place = np.cumsum(lengths) - lengths
        self._distance = self._digits[self._place]
        self._range = np.full(len(payloads), 1 << _DIGIT_BITS)

    def target(self) -> np.ndarray:
        return (self._distance // (self._range >> _TOTAL_BITS)).astype(np.int32)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        unit = self._range >> _TOTAL_BITS
        self._distance -= unit * start
        self._range = unit * width
        block_indices = np.flatnonzero(self._range < 1 << _TOTAL_BITS)
        self._place[block_indices] = position = self._place[block_indices] + 1
        self._distance[block_indices] = self._distance[
            block_indices
        ] << _DIGIT_BITS | _safe_take(self._digits, position)
        self._range[block_indices] <<= _DIGIT_BITS
