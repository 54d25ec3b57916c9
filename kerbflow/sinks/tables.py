"""Parquet table layouts and writers."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from kerbflow.errors import STORAGE_ERRORS, DataQualityError, summarize_error
from kerbflow.operators.frames import enforce_schema, estimate_size_bytes, named
from kerbflow.session import parallelism
from kerbflow.sources.files import (
    exists,
    is_write_complete,
    read_parquet,
    require_columns,
)

log = logging.getLogger(__name__)

T = TypeVar("T")

# Below this size, rebalancing would coalesce to one task that writes all partitions sequentially.
_SMALL_TABLE_BYTES = 16 << 20


@dataclass(frozen=True)
class TableLayout:
    """The schema, partitioning and sort order of a stored table.

    ``bounded`` means partition size depends on the zones and the calendar rather than on traffic
    volume, so one task can write a partition. Otherwise, partitions are split across tasks by size.
    """

    schema: str
    partition_by: tuple[str, ...] = ()
    newest_first: str | None = None
    bounded: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def arrange(self, df: DataFrame) -> DataFrame:
        """Enforce the schema, then repartition and sort to produce few, well-sized files."""
        df = enforce_schema(df, self.schema)
        if self.partition_by and (
            self.bounded or estimate_size_bytes(df) < _SMALL_TABLE_BYTES
        ):
            df = df.repartition(parallelism(df.sparkSession), *self.partition_by)
        elif self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        if self.newest_first:
            df = df.sortWithinPartitions(
                *self.partition_by, df[self.newest_first].desc()
            )
        return df


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table at a path."""

    spark: SparkSession
    path: str
    layout: TableLayout

    def is_written(self) -> bool:
        """Return whether a full write of the table has completed."""
        return is_write_complete(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table.

        Raises ``FileNotFoundError`` if the table is missing or its write is incomplete, and
        :class:`DataQualityError` if the files lack the expected columns.
        """
        if not self.is_written():
            state = "an unfinished" if exists(self.spark, self.path) else "no"
            raise FileNotFoundError(f"{state} table at {self.path}")
        df = read_parquet(self.spark, self.path, self.layout.schema)
        require_columns(df, self.path)
        return df

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the entire table and return the number of rows written."""
        row_count = self._write(df, "static", "count(*)")
        log.info("wrote %d rows to %s", row_count, self.path)
        return row_count

    def overwrite_partitions(self, df: DataFrame, agg_expr: str = "count(*)") -> Any:
        """Overwrite only the partitions present in ``df`` and return ``agg_expr`` over its rows."""
        return self._write(df, "dynamic", agg_expr)

    def verify(self, expected_rows: int) -> None:
        """Read the table back and validate its row count and schema."""
        actual_rows = self.read().count()
        if actual_rows != expected_rows:
            raise DataQualityError(
                f"{self.path} holds {actual_rows} rows, not {expected_rows}"
            )
        if actual_rows:
            actual = self._file_columns(self.spark.read.parquet(self.path).schema)
            expected = self._file_columns(StructType.fromDDL(self.layout.schema))
            if actual != expected:
                raise DataQualityError(
                    f"{self.path} has the columns {actual}, not {expected}"
                )

    def _file_columns(self, schema: StructType) -> list[str]:
        return [
            f.simpleString() for f in schema if f.name not in self.layout.partition_by
        ]

    def _write(self, df: DataFrame, overwrite_mode: str, agg_expr: str) -> Any:
        observation = Observation()
        observed = self.layout.arrange(df).observe(
            observation, *named({"value": agg_expr})
        )
        writer = observed.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, "overwrite", list(self.layout.partition_by) or None)
        return observation.get["value"]


def with_fallback(write: Callable[[], T], fallback: Callable[[], T] | None) -> T:
    """Run ``write``. On a storage error, warn and run ``fallback`` if given, or else re-raise."""
    try:
        return write()
    except STORAGE_ERRORS as error:
        if fallback is None:
            raise
        log.warning(
            "writing to the fallback, because the target failed: %s",
            summarize_error(error),
        )
        return fallback()
