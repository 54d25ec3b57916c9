"""Helpers for loading corpus tables and joining results back to documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbflow.sources.catalog import table_path


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir``, including any columns beyond the required ones.

    ``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and
    ``quality``; ``benchmark`` has ``item_id`` and ``text``; ``pages`` has ``page_id`` and ``url``.
    """
    return spark.read.parquet(table_path(data_dir, table))


def unused_column_prefix(df: DataFrame, prefix: str) -> str:
    """Append underscores to ``prefix`` until no column name in ``df`` starts with it."""
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def attach(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left", /, **join_keys: str
) -> DataFrame:
    """Join the non-key columns of ``annotations_df`` to ``docs``, replacing any of the same name.

    ``join_keys`` maps each key column of ``annotations_df`` to a SQL expression over ``docs``.
    The join is null-safe.
    """
    prefix = unused_column_prefix(docs, "fact_")
    columns = annotations_df.columns
    value_columns = [name for name in columns if name not in join_keys]
    prefixed = annotations_df.toDF(*(prefix + name for name in columns))
    conditions = [
        expr(sql).eqNullSafe(col(prefix + key)) for key, sql in join_keys.items()
    ]
    joined = docs.join(prefixed, conditions, how).drop(
        *value_columns, *(prefix + key for key in join_keys)
    )
    return joined.withColumnsRenamed({prefix + name: name for name in value_columns})


def refresh_char_count(docs: DataFrame, changed: str) -> DataFrame:
    """Recompute ``n_chars``, if present, for rows matching the ``changed`` predicate."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", expr(f"IF({changed}, length(text), n_chars)"))
