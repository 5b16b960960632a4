"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the input tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive microseconds and sort by the non-float columns."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(list(zip(table.column_names, types))))
    sort_keys = [
        (f.name, "ascending") for f in table.schema if not pa.types.is_floating(f.type)
    ]
    return table.sort_by(sort_keys)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats approximately."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-13, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} is not {expected.slice(row_index, 1).to_pylist()}"
            )
