"""Live fleet table holding the latest position of each taxi, excluding offline taxis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.frames import with_columns, aggregate_by
from kerbflow.plans.messages.parsing import IS_AVAILABLE, IS_OFFLINE, POSITION_FORMAT
from kerbflow.sinks.keyed import KeyedTable
from kerbflow.sinks.tables import TableLayout, ParquetTable
from kerbflow.streaming.logs import MessageSource
from kerbflow.streaming.progress import Progress

_VEHICLE_SCHEMA = (
    "taxi_id STRING, zone_id BIGINT, lat DOUBLE, lon DOUBLE, status STRING, last_seen TIMESTAMP,"
    " is_available BOOLEAN"
)


def fleet_table(spark: SparkSession, path: str, num_buckets: int = 8) -> KeyedTable:
    """Return the Parquet table of on-duty taxis, keyed by taxi ID."""
    table = ParquetTable(
        spark, path, TableLayout(f"{_VEHICLE_SCHEMA}, bucket INT", ("bucket",))
    )
    return KeyedTable(
        table, ("taxi_id",), derived={"bucket": f"pmod(hash(taxi_id), {num_buckets})"}
    )


def track_fleet(
    spark: SparkSession, positions: MessageSource, fleet: KeyedTable, progress: Progress
) -> None:
    """Upsert each taxi's latest message by arrival time, or delete the taxi if it is 'offline'.

    The aggregation state retains deleted taxis, so an older message from a lagging shard cannot
    reinsert one. Partial aggregation reduces each task to one row per taxi before the shuffle.
    """
    reports = with_columns(
        POSITION_FORMAT.accepted(positions.stream(spark)),
        last_seen="event_time",
        is_available=IS_AVAILABLE,
    )
    report_struct = "struct(received_at, msg_id, zone_id, lat, lon, status, last_seen, is_available)"
    latest = aggregate_by(reports, "taxi_id", report=f"max({report_struct})").select(
        "taxi_id", "report.*"
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        fleet.upsert(changes, delete_where=IS_OFFLINE)

    progress.run(latest.writeStream.outputMode("update").foreachBatch(upsert_batch))
