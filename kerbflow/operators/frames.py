"""Helpers for applying SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Up to this row count, a table with a few narrow columns stays within tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keys."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    columns = {name: f"`{name}`" for name in df.columns}
    computed = {name: f"{sql} AS `{name}`" for name, sql in expressions.items()}
    if columns.keys().isdisjoint(computed):
        return df.selectExpr("*", *computed.values())
    return df.selectExpr(*(columns | computed).values())


def with_columns_no_pushdown(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Like :func:`with_columns`, but block predicate pushdown for expensive expressions.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference, which can parse the same text dozens of times. Passing the values through a one-row
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    names = ", ".join(f"`{name}`" for name in expressions)
    return with_columns(df, **expressions).selectExpr(
        f"* EXCEPT ({names})", f"inline(array(struct({names})))"
    )


def aggregate_by(df: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by columns or ``<expression> AS <name>`` keys and evaluate SQL aggregates."""
    return df.groupBy(*map(expr, keys)).agg(*named(aggregates))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_total_group(df: DataFrame, key: str, total_key: int = 0) -> DataFrame:
    """Duplicate each row with ``key`` set to ``total_key``, so grouping also yields a total row."""
    return with_columns(df, **{key: f"explode(array({key}, {total_key}))"})


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match a DDL schema; raise if any column is missing."""
    fields = StructType.fromDDL(schema).fields
    missing = [field.name for field in fields if field.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )


def column_or_null(df: DataFrame, column: str, sql_type: str) -> str:
    """Return SQL that casts an optional column to ``sql_type``, using null if it is missing."""
    return f"CAST({column if column in df.columns else 'NULL'} AS {sql_type})"


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, with a size known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def broadcast_if_small(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``row_count <= max_rows``; otherwise leave ``df`` to a shuffle join."""
    return broadcast(df) if row_count <= max_rows else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on the sizes of its input files."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
