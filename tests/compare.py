"""Test helpers for running SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# The two engines may round in opposite directions near a tie at the tenth decimal place.
TOLERANCE = 2e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def run_sql_as_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(sql, data_dir).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ by ``TOLERANCE``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"

    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def _normalize_type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type_name(arrow_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls in {name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual),
            pc.list_value_length(expected),
            f"length of {name}",
        )
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-10, atol=TOLERANCE, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, name)
