"""Test Strassen multiplication, window heaps and hard-negative mining against naive versions, on synthetic vectors."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortcast.llm import hard_negatives, strassen
from cohortcast.llm.hard_negatives import mine_hard_negatives
from cohortcast.llm.window_heaps import MASKED_SCORE, WindowHeaps
from cohortcast.storage import materialize, create_small_df
from tests.comparison import get_physical_plan

_random = np.random.default_rng(0)
CONTINUOUS_ROWS = [
    (3 * row - 200, _random.normal(0.05, 0.2, 67).tolist(), "abc"[row % 3])
    for row in range(300)
]
# Few distinct scores, a third of the rows sharing the same vector, and a skewed label distribution.
TIED_ROWS = [
    (
        row,
        (_random.integers(-2, 4, 3) / 256).tolist() if row % 3 else [0.01, 0.0, 0.01],
        "aaab"[row % 7 % 4],
    )
    for row in range(200)
]
EDGE_CASE_ROWS = [
    *(
        (1_000 + 10 * i, [0.01, invalid_value], "a")
        for i, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ),
    (None, [0.02] * 3, "a"),
    (1_100, None, "a"),
    (1_110, [0.02] * 3, None),
    (1_120, [], "b"),
    (1_130, [0.02], "a"),
    (1_140, [0.02] * 5_000, "b"),
    (1_150, [0.01] * 3, "alone"),
    (1_160, [-1e-9] * 3, "pair"),
    (2**63 - 1, [0.5] * 3, "pair"),
    (-(2**63), [0.012] * 3, "b"),
    *TIED_ROWS[9:12] * 2,
]


def make_embeddings_df(spark, rows):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label string"
    )
    conflicting_columns = (
        "row vector is_anchor task window rank score candidate positive_scores".split()
    )
    return materialize(
        df.withColumns(dict.fromkeys(conflicting_columns, F.lit("extra"))).repartition(
            3
        )
    )


def reference_triplets(
    rows, n_positives=5, n_negatives=3, percent_range=(50, 95), scale=256
):
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]
    (low, high), triplets = percent_range, []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % 10 == 0
    ):
        ranked = sorted(
            (-sum(map(math.prod, zip(anchor_vector, vector))), vec_id, label)
            for vec_id, vector, label in valid_rows
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[:n_positives]:
            top_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if low * positive_score <= 100 * score <= high * positive_score
            ][:n_negatives]
            triplets += [
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (negative_id, score) in enumerate(top_negatives, 1)
            ]
    return sorted(triplets)


def collect_mined_triplets(spark, rows, **options):
    return sorted(
        mine_hard_negatives(
            make_embeddings_df(spark, rows), F.col("vec_id") % 10 == 0, **options
        ).collect()
    )


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.tuples(*[st.integers(0, 70)] * 3),
    st.sampled_from([4, 16]),
    st.sampled_from([100, 2**62]),
)
def test_strassen_matches_matmul_for_any_shape(dims, leaf_size, max_value):
    left, right = (
        _random.integers(-max_value, max_value, shape) for shape in (dims[:2], dims[1:])
    )
    np.testing.assert_array_equal(
        strassen.multiply(left, right, leaf_size), left @ right
    )


@settings(max_examples=80, deadline=None, derandomize=True)
@given(
    st.tuples(*[st.integers(0, 140)] * 3),
    st.sampled_from([0, 1, 40, 2**12, 2**27]),
    st.booleans(),
)
def test_bit_packed_multiply_matches_matmul_with_tight_bound(
    dims, max_value, is_extreme
):
    left, right = (
        _random.integers(-max_value, max_value + 1, shape)
        for shape in (dims[:2], dims[1:])
    )
    if is_extreme:
        left[:], right[:] = (
            _random.choice([-max_value, max_value], (len(left), 1)),
            max_value,
        )
    expected = left @ right
    bound = int(abs(expected).max(initial=0))
    np.testing.assert_array_equal(
        strassen.multiply_bounded(left, right, bound), expected, strict=True
    )


def test_two_level_strassen_uses_49_multiplications_instead_of_64(monkeypatch):
    einsum, leaf_shapes = np.einsum, []
    monkeypatch.setattr(
        np, "einsum", lambda *args: leaf_shapes.append(args[1].shape) or einsum(*args)
    )
    strassen.multiply(np.ones((128, 64), np.int64), np.ones((64, 1_024), np.int64))
    assert leaf_shapes == [(32, 16)] * 49


def test_heap_entries_are_independent_of_candidate_partitioning():
    scores = np.array([[5, 9, 5, MASKED_SCORE, 2, 7, 5, 8, 1]])
    ids = np.arange(9) - 4

    def build_heaps(*batches):
        heaps = WindowHeaps(np.array([[2, 9, 6]]), np.array([[7, 20, 3]]), size=3)
        for batch in batches:
            heaps.offer(scores[:, batch], ids[batch])
        return heaps

    merged = build_heaps([1, 6, 7])
    merged.merge(build_heaps([2, 5, 8], [0, 3], [4]))
    for heaps in (merged, build_heaps(slice(None))):
        assert list(zip(*heaps.entries())) == [
            (0, 0, 1, 7),
            (0, 0, -4, 5),
            (0, 0, -2, 5),
            (0, 1, -3, 9),
        ]


@pytest.mark.parametrize("spread", [3, 40, 5_000])
def test_heap_pruning_matches_full_sort_when_ids_arrive_out_of_order(spread):
    scores = _random.integers(-spread, spread, (9, 900))
    ids = np.arange(900)
    lows, highs = _random.integers(-spread, spread, (2, 9, 4))
    heaps = WindowHeaps(lows, highs + spread, size=3)
    for tile in _random.permutation(ids.reshape(-1, 30)):
        heaps.offer(scores[:, tile], tile)
    expected = []
    for (anchor, window), low in np.ndenumerate(lows):
        anchor_scores, high = scores[anchor], highs[anchor, window] + spread
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(anchor_scores)
            if low <= score <= high
        )[:3]
        expected += [(anchor, window, vec_id, -score) for score, vec_id in top_k]
    assert list(zip(*heaps.entries())) == expected


@pytest.mark.parametrize(
    "rows",
    [CONTINUOUS_ROWS, TIED_ROWS + EDGE_CASE_ROWS],
    ids=["smooth", "tied and odd"],
)
def test_mining_matches_brute_force_search(spark, rows):
    expected = reference_triplets(rows)
    assert len(expected) > 200 and collect_mined_triplets(spark, rows) == expected


def test_result_is_independent_of_block_stripe_and_tile_sizes(spark, monkeypatch):
    sizes = {
        "BLOCK_COMPONENTS": 700,
        "STRIPE_COMPONENTS": 6_000,
        "TILE_ANCHORS": 4,
        "TILE_CANDIDATES": 7,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(hard_negatives, name, size)
    options = {
        "n_positives": 2,
        "n_negatives": 9,
        "percent_range": (10, 100),
        "scale": 2**27,
    }
    assert collect_mined_triplets(
        spark, CONTINUOUS_ROWS, **options
    ) == reference_triplets(CONTINUOUS_ROWS, **options)


def test_blocks_and_stripes_are_each_shuffled_once(spark):
    plan = get_physical_plan(
        mine_hard_negatives(make_embeddings_df(spark, TIED_ROWS), F.col("vec_id") < 5)
    )
    assert (
        plan.count("Exchange shufflepartitionidpassthrough") == 2
        and "hashpartitioning(task" not in plan
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "rows", [[], TIED_ROWS[1:9], EDGE_CASE_ROWS[:7], [(0, [1.0], "a"), (1, [1.0], "a")]]
)
def test_returns_no_triplets_without_rows_anchors_or_negatives(spark, rows):
    assert collect_mined_triplets(spark, rows) == []


def test_raises_when_scores_would_overflow_int64(spark):
    with pytest.raises(Exception, match="too long for exact 64-bit scores"):
        collect_mined_triplets(spark, [(0, [1e30], "a"), (1, [1.0], "a")])
