import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from cohortcast.learners.mllib import to_mllib_vector
from cohortcast.operators import encoding, ensembling, folds, grouping, metrics
from cohortcast.operators.design_matrix import one_hot_matrix
from cohortcast.operators.ranking import number_rows
from cohortcast.operators.scaling import Scaler
from cohortcast.storage import save_table, create_small_df
from tests.comparison import get_physical_plan


def make_single_column_df(spark, values, column_type):
    return create_small_df(
        spark, enumerate(values), f"row_pos int, value {column_type}"
    )


def collect_ordered_values(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.row_pos)]


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, as_if_large):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS payload", "if(id % 3 = 0, NULL, id % 5000) AS key"
    )
    sizes_df = (
        grouping.attach_group_sizes(df, ["key"], "size")
        .groupBy("key")
        .agg(F.min("size"), F.max("payload"))
    )
    assert {key: size for key, size, _ in sizes_df.collect()}[None] == 30_000
    assert "skew=true" in get_physical_plan(sizes_df)


def test_keep_first_preserves_nulls_in_first_row(spark):
    df = create_small_df(
        spark,
        [(1, 5, "later"), (1, 2, None), (2, 9, "only")],
        "key int, row_pos int, text string",
    )
    assert sorted(grouping.keep_first(df, ["key"], "row_pos").collect()) == [
        (1, 2, None),
        (2, 9, "only"),
    ]


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    rng = random.Random(0)
    records = [
        (rng.choice("aaaaaabbc"), value)
        for value in rng.sample(range(-(10**12), 10**12), 3000)
    ] + [("", 0)]
    numbered = number_rows(
        create_small_df(spark, records, "kind string, value bigint"), "kind", ["value"]
    )
    assert numbered.sizes == Counter(kind for kind, _ in records)
    actual = sorted(numbered.rows.collect())
    assert [row.position for row in actual] == [
        n for kind in sorted(numbered.sizes) for n in range(numbered.sizes[kind])
    ]


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text(max_size=3), min_size=20, max_size=60))
def test_sorted_codes_are_ranks_by_code_point(spark, values):
    df = make_single_column_df(spark, values, "string")
    ranks = {value: rank for rank, value in enumerate(sorted(set(values) - {None}))}
    vocabulary = encoding.fit_sorted(df, "value")
    assert vocabulary.size == len(ranks)
    assert collect_ordered_values(vocabulary.encode(df, "value", "code"), "code") == [
        ranks.get(value, -1) for value in values
    ]


def test_first_seen_codes_follow_the_order_column(spark):
    df = make_single_column_df(spark, [None, "b", "a", "b"], "string")
    assert collect_ordered_values(
        encoding.fit_first_seen(df, "value", "row_pos").encode(df, "value", "code"),
        "code",
    ) == [-1, 0, 1, 0]


def test_saved_vocabulary_encodes_decodes_and_flags_unseen_values(spark, tmp_path):
    encoding.fit_sorted(
        make_single_column_df(spark, [9, 10, -1, -20], "bigint"), "value"
    ).save(str(tmp_path))
    vocabulary = encoding.Vocabulary.load(spark, str(tmp_path))
    test_df = make_single_column_df(spark, [9, 10, -1, -20, 11, None], "bigint")
    encoded_df = vocabulary.encode(test_df, "value", "code")
    assert collect_ordered_values(encoded_df, "code") == [2, 3, 1, 0, None, -1]
    assert collect_ordered_values(
        vocabulary.decode(encoded_df, "code", "back"), "back"
    ) == [9, 10, -1, -20, None, None]
    with pytest.raises(Exception, match="Unseen value in column value: 11"):
        vocabulary.encode(test_df, "value", "code", strict=True).collect()


def test_high_cardinality_class_column_is_rejected(spark):
    with pytest.raises(ValueError, match="more than"):
        encoding.get_class_names(spark.range(5_000), "id")


def test_one_hot_keeps_every_level_and_appends_numeric_columns(spark):
    df = create_small_df(
        spark,
        [(0, -1, 5.5), (1, 3, -1.0), (2, 2, 0.0)],
        "row_pos int, level int, total double",
    )
    matrix = one_hot_matrix(df, ["level"], ["total"])
    assert matrix.width == 4
    assert collect_ordered_values(
        matrix.rows.withColumn("vector", to_mllib_vector(F.col("features"))), "vector"
    ) == [
        SparseVector(4, [0, 3], [1, 5.5]),
        SparseVector(4, [2, 3], [1, -1]),
        SparseVector(4, [1, 3], [1, 0]),
    ]


def test_scaler_uses_population_stddev_and_handles_constant_columns(spark):
    df = make_single_column_df(spark, [1, 2, 3], "int").withColumn("constant", F.lit(7))
    scaled_df = Scaler.fit(df, ["value", "constant"]).transform(df)
    assert collect_ordered_values(scaled_df, "value") == pytest.approx(
        [-math.sqrt(1.5), 0, math.sqrt(1.5)]
    )
    assert collect_ordered_values(scaled_df, "constant") == [0, 0, 0]


def test_scaler_detects_constant_column_across_partitions(spark):
    assert Scaler.fit(
        spark.range(98, numPartitions=2).selectExpr("-1 AS flag"), ["flag"]
    ).deviations == {"flag": 1.0}


def test_ordered_folds_assign_extra_rows_to_first_folds(spark, many_partitions):
    df = make_single_column_df(
        spark, ["seven"] * 7 + ["three"] * 3 + ["ten"] * 10, "string"
    )
    expected = [0, 0, 1, 1, 2, 3, 4] + [0, 1, 2] + [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    assert (
        collect_ordered_values(
            folds.assign_ordered_folds(df, "value", ["row_pos"], 5), "fold"
        )
        == expected
    )


def test_shuffled_folds_depend_on_the_seed_but_not_on_partitioning(
    spark, many_partitions
):
    df = make_single_column_df(spark, [i % 3 for i in range(200)], "int")
    baseline = collect_ordered_values(
        folds.assign_shuffled_folds(df, "value", "row_pos", 5, seed=0), "fold"
    )
    assert baseline == collect_ordered_values(
        folds.assign_shuffled_folds(df.repartition(3), "value", "row_pos", 5, seed=0),
        "fold",
    )
    assert baseline != collect_ordered_values(
        folds.assign_shuffled_folds(df, "value", "row_pos", 5, seed=1), "fold"
    )


def test_split_fold_uses_partition_pruning(spark, tmp_path):
    stored_df = save_table(
        spark.range(10).selectExpr("id", "int(id % 5) AS fold"),
        str(tmp_path / "sets"),
        ["fold"],
    )
    train_df, held_out_df = folds.split_fold(stored_df, 2)
    assert (train_df.count(), sorted(row.id for row in held_out_df.collect())) == (
        8,
        [2, 7],
    )
    assert "PartitionFilters: [isnotnull(fold" in get_physical_plan(held_out_df)


@pytest.mark.parametrize(
    ("probability", "expected"),
    [([1 / 12] * 12, math.log(12)), ([0.2, 0.2], math.log(2)), ([0.0, 1.0], 34.538776)],
)
def test_log_loss_clips_and_renormalises(spark, probability, expected):
    df = create_small_df(
        spark, [(0, probability)], "label int, probability array<double>"
    )
    classes = [str(code) for code in range(len(probability))]
    assert metrics.log_loss(df, "label", classes).first().log_loss == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("labels", "label_type", "first_code"),
    [
        (["a", "b", "c", None], "string", 0),
        ([0, 1, 2, -1], "bigint", 0),
        ([1, 2, 3, 0], "int", 1),
        ([[1, 0], [0, 1], [0, 0], None], "array<int>", 0),
    ],
)
def test_log_loss_accepts_string_integer_and_one_hot_labels(
    spark, labels, label_type, first_code
):
    df = make_single_column_df(spark, labels, label_type).withColumn(
        "probability", F.lit([0.25, 0.75])
    )
    expected = pytest.approx(-(math.log(0.25) + math.log(0.75)) / 2)
    for metric in (metrics.log_loss, metrics.raw_log_loss):
        score = metric(df, "value", ["a", "b"], first_code=first_code).first()
        assert (score.n_rows, score.log_loss) == (2, expected)


def test_align_predictions_flags_missing_and_duplicate_models(spark):
    records = [(1, "a"), (1, "b"), (1, "other"), (2, "a"), (3, "a"), (3, "b"), (3, "b")]
    df = create_small_df(spark, records, "key int, model string").withColumn(
        "probability", F.lit([1.0])
    )
    aligned_df = ensembling.align_predictions(df, ["key"], ["a", "b"])
    assert {row.key: row.complete for row in aligned_df.collect()} == {
        1: True,
        2: False,
        3: False,
    }
