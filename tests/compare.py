"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path, **parameters) -> pa.Table:
    """Run SQL in DuckDB with each ``<table>.parquet`` in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql, params=parameters or None).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str | Path, **parameters
) -> int:
    """Assert that column names, types and rows match, ignoring row order; return the row count."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir, **parameters)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )
    return actual.num_rows
