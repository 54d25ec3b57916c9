"""Point-in-time taxi availability in each request's origin zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.operators.frames import with_columns, union_by_name
from kerbflow.operators.ordering import (
    first_per_key,
    range_bucket_expr,
    with_preceding_aggregates,
)
from kerbflow.plans.messages.fleet import build_position_intervals
from kerbflow.plans.messages.parsing import IS_AVAILABLE
from kerbflow.session import run_concurrently, shuffle_partition_count
from kerbflow.workspace import checkpoint

_MAX_LONG_SQL = f"{2**63 - 1}L"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep the first request message per trip; later ones are retries or redeliveries."""
    first_requests = first_per_key(requests, ["trip_id"], "msg_id")
    return first_requests.select("trip_id", "origin_zone", "requested_at")


def compute_supply_at_requests(positions: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the available taxis in each request's zone and find the least recently seen one.

    Avoids joining requests to taxis. Each zone's timeline has a +1 event at the start of an
    availability interval and a -1 event at its end, so a running sum gives the supply as of each
    request. An interval becomes the oldest once all earlier ones have ended, so a running maximum
    identifies the least recently seen taxi.
    """
    intervals = build_position_intervals(positions).filter(IS_AVAILABLE)
    intervals = intervals.selectExpr(
        "zone_id",
        "taxi_id",
        "unix_millis(event_time) AS since",
        f"coalesce(unix_millis(next_time), {_MAX_LONG_SQL}) AS until",
    )
    intervals, unique_requests = run_concurrently(
        positions.sparkSession,
        lambda: checkpoint(intervals),
        lambda: checkpoint(deduplicate_requests(requests)),
    )
    request_events = unique_requests.selectExpr(
        "origin_zone AS zone_id", "unix_millis(requested_at) AS at", "trip_id"
    )
    intervals = with_columns(intervals, at="since")
    bucket_expr = range_bucket_expr(
        union_by_name([intervals, request_events]),
        "at",
        shuffle_partition_count(positions.sparkSession),
    )
    intervals = with_preceding_aggregates(
        intervals, ["zone_id"], "at, taxi_id", bucket_expr, elders_gone=("max", "until")
    )
    supply_events = intervals.selectExpr(
        "zone_id",
        f"stack(3, since, 1, NULL, nullif(until, {_MAX_LONG_SQL}), -1, NULL,"
        " IF(elders_gone >= until, NULL, greatest(since, elders_gone)), 0, struct(since, taxi_id))"
        " AS (at, change, new_oldest)",
    ).filter("at IS NOT NULL")
    timeline = with_preceding_aggregates(
        union_by_name([supply_events, request_events]),
        ["zone_id"],
        "at, trip_id NULLS FIRST",
        bucket_expr,
        available_taxis=("sum", "change"),
        oldest=("max", "new_oldest"),
    )
    supply_at_requests = timeline.filter("trip_id IS NOT NULL")
    return with_columns(
        supply_at_requests, oldest="IF(available_taxis > 0, oldest, NULL)"
    ).selectExpr(
        "trip_id",
        "zone_id AS origin_zone",
        "timestamp_millis(at) AS requested_at",
        "available_taxis",
        "oldest.taxi_id AS oldest_taxi_id",
        "timestamp_millis(oldest.since) AS last_seen",
    )
