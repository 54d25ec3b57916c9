"""Append-only stream of zone demand, for consumers that require immutable window results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.frames import with_columns, union_by_name, aggregate_by
from kerbflow.plans.messages.lateness import ALLOWED_DELAY_SECONDS
from kerbflow.plans.messages.parsing import POSITION_FORMAT, REQUEST_FORMAT
from kerbflow.plans.messages.windows import DEMAND_RATIO, WINDOW_SECONDS
from kerbflow.sources.files import read_parquet
from kerbflow.streaming.logs import MessageSource
from kerbflow.streaming.progress import Progress

_SCHEMA = (
    "zone_id BIGINT, window_start TIMESTAMP, active_vehicles BIGINT, pending_requests BIGINT,"
    " ratio DOUBLE"
)


def aggregate_closed_windows(positions: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate zone demand into 30-second windows, each emitted once the watermark passes it.

    The watermark follows the slower stream and advances between micro-batches; late messages for
    closed windows are dropped. Results therefore depend on batch boundaries and can differ from
    the demand job, which evaluates lateness per shard. Streaming does not support distinct counts,
    so a pre-aggregation reduces to one row per taxi, which also mitigates skew from busy zones.
    """
    position_events = positions.select("zone_id", "event_time", "taxi_id")
    request_events = requests.selectExpr(
        "origin_zone AS zone_id", "requested_at AS event_time"
    )
    delay = f"{ALLOWED_DELAY_SECONDS} seconds"
    per_taxi = aggregate_by(
        union_by_name(
            df.withWatermark("event_time", delay)
            for df in (position_events, request_events)
        ),
        f"window(event_time, '{WINDOW_SECONDS} seconds')",
        "zone_id",
        "taxi_id",
        requests="count_if(taxi_id IS NULL)",
    )
    windows = aggregate_by(
        per_taxi,
        "window",
        "zone_id",
        active_vehicles="count(taxi_id)",
        pending_requests="sum(requests)",
    )
    return with_columns(windows, window_start="window.start", ratio=DEMAND_RATIO).drop(
        "window"
    )


def append_closed_windows(
    spark: SparkSession,
    positions: MessageSource,
    requests: MessageSource,
    path: str,
    progress: Progress,
) -> DataFrame:
    """Append each closed window to a Parquet table exactly once and return the table."""
    windows = aggregate_closed_windows(
        POSITION_FORMAT.accepted(positions.stream(spark)),
        REQUEST_FORMAT.accepted(requests.stream(spark)),
    )
    progress.run(windows.writeStream.format("parquet").option("path", path))
    return read_parquet(spark, path, _SCHEMA)
