"""Helpers that compare a result with its SQL statement in DuckDB, and that show its plan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                database.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(database.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Equal column names, types and rows, in any row order. Doubles may differ in their last digits."""
    found = actual.toArrow()
    assert (found.schema.names, found.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert found.num_rows == expected.num_rows
    order = [
        (field.name, "ascending")
        for field in sorted(
            found.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    found, expected = found.sort_by(order), expected.sort_by(order)
    for field in found.schema:
        ours, theirs = found[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert ours.is_null().equals(theirs.is_null()), field.name
            np.testing.assert_allclose(
                ours.to_numpy(),
                theirs.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not ours.equals(theirs):
            row = next(row for row in range(len(ours)) if ours[row] != theirs[row])
            raise AssertionError(
                f"{found.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def get_physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    """The physical plan as text. After an action on ``rows``, it shows what adaptive execution made of it."""
    with redirect_stdout(io.StringIO()) as text:
        rows.explain(mode)
    return text.getvalue()
