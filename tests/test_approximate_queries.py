"""Compare approximate (sketch-based) query results with exact results."""

import numpy as np

from cohortcast.domain import ACTIVITY_FEATURES
from cohortcast.queries import reports
from cohortcast.queries.activity import ACTIVITY_FEATURES_SQL, DEVICE_APP_ROWS_SQL
from tests.comparison import run_sql
from tests.tables import read_table


def test_vocabulary_sizes(spark, sample_dir):
    approx = {
        row.column_name: row
        for row in reports.approx_vocabulary_sizes(spark, sample_dir).collect()
    }
    assert len(approx) == 6
    for table, columns in reports.ENCODED_COLUMNS.items():
        for column in columns:
            values = read_table(sample_dir, table)[column].drop_null()
            exact = len(values.unique())
            assert approx[column].n_values == len(values)
            assert abs(approx[column].approx_distinct - exact) <= max(0.05 * exact, 2)


def test_app_reach(spark, sample_dir):
    exact_sql = f"""
        SELECT 'app' AS kind, app_id AS item, count(DISTINCT device_id) AS n FROM ({DEVICE_APP_ROWS_SQL}) GROUP BY ALL
        UNION ALL
        SELECT 'label', label_id, count(DISTINCT device_id)
        FROM ({DEVICE_APP_ROWS_SQL}) JOIN app_labels USING (app_id) GROUP BY ALL
    """
    exact = {
        (row["kind"], row["item"]): row["n"]
        for row in run_sql(exact_sql, sample_dir).to_pylist()
    }
    approx = {
        (kind, item): n
        for kind, item, n in reports.approx_app_reach(spark, sample_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[key] - n) <= max(0.05 * n, 2) for key, n in exact.items())


def test_feature_bins(spark, sample_dir):
    features = run_sql(ACTIVITY_FEATURES_SQL, sample_dir).to_pandas()
    groups = (
        reports.approx_feature_bins(spark, sample_dir)
        .toPandas()
        .sort_values("cut_no")
        .groupby(["split", "feature"])
    )
    assert len(groups) == 2 * len(ACTIVITY_FEATURES)
    for (split, feature), cuts in groups:
        values = np.sort(features[feature][features.split == split])
        assert list(cuts.cut_no) == list(range(1, 32)) and set(cuts.n_devices) == {
            len(values)
        }
        assert (
            cuts.cut_value.is_monotonic_increasing and cuts.cut_value.isin(values).all()
        )
        assert (
            values.searchsorted(cuts.cut_value, "left") / len(values)
            <= cuts.cut_no / 32 + 0.01
        ).all()
        assert (
            values.searchsorted(cuts.cut_value, "right") / len(values)
            >= cuts.cut_no / 32 - 0.01
        ).all()


def test_heavy_hitters(spark, sample_dir):
    approx = reports.approx_heavy_hitters(spark, sample_dir).toPandas()
    for kind, table in (("app", "app_events"), ("device", "device_events")):
        counts = (
            read_table(sample_dir, table)[f"{kind}_id"]
            .drop_null()
            .to_pandas()
            .value_counts()
        )
        rows = approx[approx.kind == kind].set_index("item_id")
        total = counts.sum()
        assert (
            set(counts.index[counts >= 0.005 * total])
            <= set(rows.index)
            <= set(counts.index[counts >= 0.004 * total])
        )
        assert set(rows.n_total) == {total}
        assert ((rows.approx_rows - counts[rows.index]).abs() <= 0.001 * total).all()
