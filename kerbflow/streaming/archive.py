"""Archive raw message logs as compressed files and replay them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.json_values import JsonObject
from kerbflow.functions.scalars import literal
from kerbflow.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    enforce_schema,
)
from kerbflow.session import use_utc
from kerbflow.sources.catalog import MESSAGE_SCHEMA
from kerbflow.streaming.logs import MessageSource, merged, shards_in
from kerbflow.streaming.progress import Progress

GPS_TOPIC = "raw.gps"
REQUEST_TOPIC = "raw.trips"

FILE_INTERVAL_SECONDS = 60
MAX_RECORDS_PER_FILE = 100_000

_SCHEMA = f"{MESSAGE_SCHEMA}, topic STRING, archived BOOLEAN"
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "lineSep": "\n"}


def archive_logs(
    spark: SparkSession,
    topics: Mapping[str, MessageSource],
    path: str,
    checkpoint: str,
    keep_running: bool = False,
    max_records: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Archive message logs as gzipped JSON files partitioned by topic and shard.

    Messages that are not JSON objects go to the dead-letter partition, ``archived=false``. Valid
    and dead-letter messages share one commit, so each is stored exactly once. Files roll over at
    ``max_records`` messages, and at least once a minute when ``keep_running`` is set.

    No shuffle is needed. Each task writes the file split or offset range that it read, so a hot
    shard is split across tasks by size, regardless of its ID distribution.
    """
    payload = JsonObject(source="payload", parsed="_json")
    parsed = with_columns_no_pushdown(merged(spark, topics), _json=payload.parse([]))
    classified = with_columns(parsed, archived=payload.is_well_formed()).drop("_json")
    writer = (
        classified.writeStream.format("json")
        .partitionBy("archived", "topic", "shard")
        .options(
            path=path,
            compression="gzip",
            maxRecordsPerFile=max_records,
            **_JSON_OPTIONS,
        )
    )
    Progress(checkpoint, FILE_INTERVAL_SECONDS if keep_running else None).run(writer)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all committed messages from an archive, including dead-letter messages."""
    use_utc(spark)
    return spark.read.schema(_SCHEMA).options(**_JSON_OPTIONS).json(path)


@dataclass(frozen=True)
class ArchivedLog:
    """A streaming source that replays one archived topic, including dead-letter messages."""

    path: str
    topic: str

    # Files within a commit are unordered, so they must be read in the same micro-batch.
    batch_limit = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages in the topic, starting from the earliest."""
        use_utc(spark)
        messages = (
            spark.readStream.schema(_SCHEMA).options(**_JSON_OPTIONS).json(self.path)
        )
        return enforce_schema(
            messages.filter(f"topic = {literal(self.topic)}"), MESSAGE_SCHEMA
        )

    def shards(self, spark: SparkSession) -> set[int]:
        """Return the shards that currently contain messages."""
        return shards_in(
            read_archive(spark, self.path).filter(f"topic = {literal(self.topic)}")
        )
