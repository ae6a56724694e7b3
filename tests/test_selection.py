import numpy as np
import pyarrow as pa
import pytest

from cohortcast.operators import skew
from cohortcast.operators.selection import first_rows, medians, nth_smallest
from cohortcast.storage import materialize, create_small_df
from tests.comparison import get_physical_plan
from tests.tables import HIGHEST_ID, LOWEST_ID


def test_nth_smallest_matches_sorted_order(spark):
    values = [LOWEST_ID, -1, 0, 0, 1, 2**40, 2**40 + 1, HIGHEST_ID]
    df = create_small_df(
        spark, [(value,) for value in [None, *values[::-1]]], "place bigint"
    ).coalesce(2)
    assert [nth_smallest(df, "place", n) for n in range(len(values) + 2)] == [
        None,
        *values,
        None,
    ]


@pytest.mark.parametrize("n", [0, 30_000, 200_000])
def test_first_rows_pushes_down_filter_and_preserves_partitioning(spark, n):
    df = materialize(
        spark.range(100_000, numPartitions=4).selectExpr("xxhash64(id) AS row_pos")
    )
    head_df = first_rows(df, "row_pos", n)
    assert (
        sorted(head_df.toArrow()["row_pos"].to_pylist())
        == sorted(df.toArrow()["row_pos"].to_pylist())[:n]
    )
    assert not [
        node
        for node in ("Exchange", "Sort", "TakeOrdered")
        if node in get_physical_plan(head_df)
    ]
    if n == 30_000:
        assert "LessThanOrEqual(row_pos" in get_physical_plan(head_df)
        assert head_df.selectExpr("spark_partition_id()").distinct().count() == 4


@pytest.mark.parametrize("max_ordinary_rows", [0, 50, 20_000])
def test_medians_are_exact_with_and_without_hot_keys(
    spark, many_partitions, monkeypatch, max_ordinary_rows
):
    monkeypatch.setattr(skew, "MAX_ORDINARY_ROWS", max_ordinary_rows)
    rng = np.random.default_rng(0)
    keys = np.repeat(np.arange(7), [1, 2, 3, 4, 60, 2_000, 3_001])
    tied_values = pa.array(
        rng.integers(0, 4, len(keys)) / 2,
        mask=(keys == 4) | (rng.random(len(keys)) < 0.1),
    )
    table = pa.table(
        {"key": keys, "smooth": rng.normal(size=len(keys)), "tied": tied_values}
    )
    actual = (
        medians(spark.createDataFrame(table), "key", ["smooth", "tied"])
        .toPandas()
        .set_index("key")
        .sort_index()
    )
    assert actual.equals(table.to_pandas().groupby("key").median())
