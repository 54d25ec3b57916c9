"""Helpers for feeding synthetic logs to streaming jobs incrementally and injecting failures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from kerbflow.sinks.keyed import ServingTable

# Progress of each shard relative to the fastest. Shard 5 delivers nothing until the very end.
SKEWED_SHARD_RATES = {0: 1.0, 1: 0.7, 5: 0.0}


class FailOnceTable:
    """Table wrapper that raises an error after applying its first upsert."""

    def __init__(self, table: ServingTable):
        self.read = table.read
        self._table = table
        self._failed = False

    def upsert(self, df: DataFrame) -> None:
        self._table.upsert(df)
        if not self._failed:
            self._failed = True
            raise ConnectionError("a failure that is made up for the test")
