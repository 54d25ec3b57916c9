"""Serving tables that hold one row per key."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.scalars import literal
from kerbflow.operators.frames import (
    with_columns,
    empty_table,
    local_table,
    union_by_name,
)
from kerbflow.operators.ordering import first_per_key
from kerbflow.sinks.tables import ParquetTable
from kerbflow.sources.files import exists, read_marker_file, read_parquet, write_note

# Compact a partition's latest runs once this many of them are at the same level.
MERGE_WIDTH = 4

# Maps each partition (its values joined by slashes) to its runs as (slot, level), oldest first.
RunsByPartition = dict[str, list[tuple[int, int]]]


class ServingTable(Protocol):
    """A table that supports upserts by key."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing stored rows with the same key."""


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned, merge-on-read Parquet table with a primary key.

    Each upsert writes only its own rows as a *run*, one directory per affected partition, and
    reads deduplicate by key. Runs are compacted in tiered levels, so a row is rewritten a
    logarithmic number of times. New runs go to unused directories and become visible only once
    committed to the manifest, so a crash at any point leaves the last committed state.

    Partition columns must be non-null and determined by the key. Those in ``derived`` are computed
    on write and dropped on read. ``precedence`` is an ORDER BY list that sorts the preferred
    version of a key first, with ties broken by the latest write. Every change is idempotent, so a
    failed batch can be retried. Concurrent writers are not supported.
    """

    store: ParquetTable
    key: tuple[str, ...]
    precedence: str | None = None
    derived: Mapping[str, str] = field(default_factory=dict)

    def required(self) -> Self:
        """Return this table, or raise ``FileNotFoundError`` if it has never been written."""
        if not self._manifest()[0]:
            raise FileNotFoundError(f"no table at {self.store.path}")
        return self

    def read(self, where: str = "true") -> DataFrame:
        """Return the current rows matching ``where``, which may reference ``derived`` columns."""
        return self._current().filter(where).drop(*self.derived)

    def upsert(self, rows: DataFrame, delete_where: str = "false") -> None:
        """Upsert rows, which must have unique keys. Delete keys that match ``delete_where``."""
        version, runs = self._manifest()
        is_deleted = f"({delete_where}) IS TRUE"
        rows = with_columns(
            rows, **self.derived, _version=str(version + 1), _deleted=is_deleted
        )
        slot, affected = self._write(rows, runs)
        runs |= {
            partition: [*runs.get(partition, []), (slot, 0)] for partition in affected
        }
        self._commit(version + 1, runs)
        while pending := {
            name: run_list[-MERGE_WIDTH:]
            for name, run_list in runs.items()
            if _needs_compaction(run_list)
        }:
            runs = self._merge(pending)

    def delete(self, where: str) -> None:
        """Physically delete rows matching ``where``, rewriting only the affected partitions."""
        affected = (
            self._current().filter(where).selectExpr(f"collect_set({self._partition})")
        )
        if partitions := affected.first()[0]:
            _, runs = self._manifest()
            self._merge({partition: runs[partition] for partition in partitions}, where)

    def _merge(
        self, selected: RunsByPartition, delete_where: str = "false"
    ) -> RunsByPartition:
        """Compact the selected latest runs into one per partition and clear the old directories."""
        version, runs = self._manifest()
        is_full_compaction = self._is_in(
            name for name in selected if selected[name] == runs[name]
        )
        rows = self._winners(selected).filter(
            f"(_deleted AND {is_full_compaction} OR {delete_where}) IS NOT TRUE"
        )
        slot, written = self._write(rows, runs)
        for name, old_runs in selected.items():
            compacted = (
                [(slot, old_runs[0][1] + (len(old_runs) > 1))]
                if name in written
                else []
            )
            runs[name] = runs[name][: -len(old_runs)] + compacted
        runs = {name: run_list for name, run_list in runs.items() if run_list}
        self._commit(version + 1, runs)

        # Dynamic overwrite needs a row per directory, so write a placeholder that is never read.
        table = self._files
        old_dirs = (
            (*name.split("/"), str(slot))
            for name in selected
            for slot, _ in selected[name]
        )
        partition_schema = ", ".join(
            f"{column} STRING" for column in table.layout.partition_by
        )
        placeholders = local_table(table.spark, old_dirs, partition_schema)
        table.overwrite_partitions(
            union_by_name(
                [placeholders, self._versions({}).drop(*placeholders.columns)]
            )
        )
        return runs

    def _write(self, rows: DataFrame, runs: RunsByPartition) -> tuple[int, list[str]]:
        """Write rows to the lowest unused slot and return the slot and the partitions written."""
        used = {slot for run_list in runs.values() for slot, _ in run_list}
        slot = min(set(range(len(used) + 1)) - used)
        agg_expr = f"collect_set({self._partition})"
        return slot, self._files.overwrite_partitions(
            with_columns(rows, run=str(slot)), agg_expr
        )

    def _current(self) -> DataFrame:
        _, runs = self._manifest()
        single_run = {
            name: run_list for name, run_list in runs.items() if len(run_list) == 1
        }
        multi_run = {
            name: run_list for name, run_list in runs.items() if len(run_list) > 1
        }
        rows = self._versions(single_run).union(self._winners(multi_run))
        return rows.filter("NOT _deleted").select(self.store.layout.columns)

    def _winners(self, runs: RunsByPartition) -> DataFrame:
        key = list(dict.fromkeys([*self.store.layout.partition_by, *self.key]))
        order_by = (
            f"{self.precedence}, _version DESC" if self.precedence else "_version DESC"
        )
        return first_per_key(self._versions(runs), key, order_by)

    def _versions(self, runs: RunsByPartition) -> DataFrame:
        if not runs:
            return empty_table(self.store.spark, self._files.layout.schema)
        run_dirs = ", ".join(
            literal(f"{name}/{slot}") for name in runs for slot, _ in runs[name]
        )
        df = read_parquet(self.store.spark, self.store.path, self._files.layout.schema)
        return df.filter(f"concat_ws('/', {self._partition}, run) IN ({run_dirs})")

    @property
    def _files(self) -> ParquetTable:
        layout = self.store.layout
        schema = f"{layout.schema}, _version BIGINT, _deleted BOOLEAN, run INT"
        layout = replace(
            layout, schema=schema, partition_by=(*layout.partition_by, "run")
        )
        return replace(self.store, layout=layout)

    @property
    def _partition(self) -> str:
        return f"concat_ws('/', {', '.join(self.store.layout.partition_by)})"

    def _is_in(self, partitions: Iterable[str]) -> str:
        return f"{self._partition} IN ({', '.join(map(literal, ['', *partitions]))})"

    def _manifest(self) -> tuple[int, RunsByPartition]:
        """Return the latest committed version and its runs."""
        spark, path = self.store.spark, self.store.path
        manifests = [
            read_marker_file(spark, f"{path}/_manifest_{index}") for index in (0, 1)
        ]
        if not any(manifests) and exists(spark, f"{path}/*=*/*.parquet"):
            raise FileExistsError(f"{path} holds a table that is not a keyed one")
        return max(
            (tuple(json.loads(text)) for text in manifests if text), default=(0, {})
        )

    def _commit(self, version: int, runs: RunsByPartition) -> None:
        """Write the manifest, alternating between two files to keep the last commit intact."""
        path = f"{self.store.path}/_manifest_{version % 2}"
        write_note(self.store.spark, path, json.dumps([version, runs]))


def _needs_compaction(runs: list[tuple[int, int]]) -> bool:
    return len(runs) >= MERGE_WIDTH and runs[-MERGE_WIDTH][1] <= runs[-1][1]


@dataclass(frozen=True)
class ConnectorTable:
    """A table in a key-value database such as Cassandra, where appends act as upserts.

    ``source`` and ``options`` configure the database's Spark connector, which must be on the
    classpath. Row expiry (TTL) is handled by the database.
    """

    spark: SparkSession
    source: str
    options: Mapping[str, str]

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.spark.read.format(self.source).options(**self.options).load()

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing stored rows with the same key."""
        rows.write.format(self.source).options(**self.options).mode("append").save()
