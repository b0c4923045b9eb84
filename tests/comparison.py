"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fxspark.queries.inputs import TABLE_SCHEMAS, location


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(location(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name in expected.schema.names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(expected_column.type):
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-10, err_msg=name
            )
        elif not actual_column.equals(expected_column):
            assert actual_column.to_pylist() == expected_column.to_pylist(), name


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
