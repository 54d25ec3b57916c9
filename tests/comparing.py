"""Helpers for comparing results with SQL definitions and each other, ignoring row order."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbflow.sources.catalog import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(statement).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema((field.name, _normalize_type(field.type)) for field in table.schema)
    )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(data_type.value_type)
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows of a result as dictionaries."""
    return to_arrow_table(result).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    table = _sort_table(to_arrow_table(df.select(*columns or "*")))
    return [tuple(row.values()) for row in table.to_pylist()]


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput.*", plan.getvalue())
    return [set(re.findall(r"(\w+)#\d", columns)) for columns in inputs]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, comparing floating-point values with a tolerance."""
    actual = _sort_table(to_arrow_table(actual))
    expected = _sort_table(to_arrow_table(expected))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-8, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n{actual_row}\nis not\n{expected_row}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
