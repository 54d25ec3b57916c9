"""Queries for the live dashboards."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from kerbflow.functions.scalars import literal
from kerbflow.operators.frames import (
    with_total_group,
    with_columns,
    union_by_name,
    aggregate_by,
)
from kerbflow.operators.ordering import first_per_key, top_per_key
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.serving.stores import DEMAND_RETENTION

VEHICLE_MAP_HORIZON = timedelta(seconds=30)
PRESSURE_HORIZON = timedelta(minutes=2)

PRESSURE_LEVEL_EXPR = (
    "CASE WHEN ratio < 1 THEN 'balanced' WHEN ratio < 2 THEN 'mild' ELSE 'high' END"
)

_DEMAND_COLUMNS = ("window_start", "active_vehicles", "pending_requests", "ratio")


def filter_positions(
    positions: DataFrame,
    since: datetime,
    until: datetime | None = None,
    zone_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return positions at or after ``since``, optionally filtered by end time and zone."""
    filtered = _filter_by_time_and_zone(positions, "event_time", since, until, zone_ids)
    return filtered.select("zone_id", "event_time", "taxi_id", "lat", "lon", "status")


def filter_demand(
    demand: DataFrame,
    since: datetime,
    until: datetime | None = None,
    zone_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return windows starting at or after ``since``, optionally filtered by ``until`` and zone."""
    filtered = _filter_by_time_and_zone(demand, "window_start", since, until, zone_ids)
    return filtered.selectExpr(
        "zone_id",
        *_DEMAND_COLUMNS,
        "forecast_demand",
        f"{PRESSURE_LEVEL_EXPR} AS pressure",
    )


def _filter_by_time_and_zone(
    df: DataFrame,
    time_column: str,
    since: datetime,
    until: datetime | None,
    zone_ids: Collection | None,
) -> DataFrame:
    df = df.filter(f"{time_column} >= {literal(since)}")
    if until is not None:
        df = df.filter(f"{time_column} <= {literal(until)}")
    return df if zone_ids is None else df.filter(df.zone_id.isin(*zone_ids))


def compute_daily_totals(trips: DataFrame) -> DataFrame:
    """Compute the daily count, mean fare and mean ETA of matched trips."""
    return aggregate_by(
        trips,
        "to_date(requested_at) AS request_date",
        trips="count(*)",
        mean_fare="avg(double(fare))",
        mean_eta_seconds="avg(eta_seconds)",
    )


def get_latest_trips_per_day(trips: DataFrame, limit: int = 20) -> DataFrame:
    """Return each day's most recently requested trips, ranked newest first."""
    dated = with_columns(trips, request_date="to_date(requested_at)")
    latest = top_per_key(
        dated, ["request_date"], "requested_at DESC, trip_id", limit, "recency"
    )
    return latest.select(
        "request_date",
        "recency",
        "trip_id",
        "requested_at",
        "origin_zone",
        "destination_zone",
        "taxi_id",
        "eta_seconds",
        "fare",
    )


def _filter_recent_windows(
    demand: DataFrame, now: datetime, horizon: timedelta
) -> DataFrame:
    return demand.filter(f"window_start > {literal(now - horizon)}")


def latest_windows(demand: DataFrame, now: datetime, limit: int = 100) -> DataFrame:
    """Return each zone's latest unexpired demand windows, ranked newest first."""
    retained = _filter_recent_windows(demand, now, DEMAND_RETENTION)
    latest = top_per_key(retained, ["zone_id"], "window_start DESC", limit, "recency")
    return latest.select("zone_id", "recency", *_DEMAND_COLUMNS)


def get_current_pressure(demand: DataFrame, zones: ZoneMap, now: datetime) -> DataFrame:
    """Return each zone's latest window in the last two minutes, with pressure level and centre."""
    recent = zones.known_only(_filter_recent_windows(demand, now, PRESSURE_HORIZON))
    latest = first_per_key(recent, ["zone_id"], "window_start DESC")
    zone_columns = {name: name for name in ("zone_name", "centre_lon", "centre_lat")}
    enriched = zones.attach(latest, "zone_id", **zone_columns)
    return enriched.selectExpr(
        "zone_id", *zone_columns, *_DEMAND_COLUMNS, f"{PRESSURE_LEVEL_EXPR} AS pressure"
    )


def get_most_requested_zones(
    demand: DataFrame, zones: ZoneMap, now: datetime, limit: int = 3
) -> DataFrame:
    """Return the zones with the most ride requests in the last day."""
    totals = aggregate_by(
        zones.known_only(_filter_recent_windows(demand, now, DEMAND_RETENTION)),
        "zone_id",
        pending_requests="sum(pending_requests)",
        peak_ratio="max(ratio)",
    ).filter("pending_requests > 0")
    top_zones = top_per_key(
        totals, [], "pending_requests DESC, zone_id", limit, "zone_rank"
    )
    return zones.attach(top_zones, "zone_id", zone_name="zone_name").select(
        "zone_rank", "zone_id", "zone_name", "pending_requests", "peak_ratio"
    )


def summarize_operations(
    positions: DataFrame, matches: DataFrame, zones: ZoneMap, now: datetime
) -> DataFrame:
    """Summarize stored positions, taxis and today's served trips per zone; zone 0 is citywide."""
    served_today = matches.filter(
        f"taxi_id IS NOT NULL AND to_date(requested_at) = to_date({literal(now)})"
    ).selectExpr("origin_zone AS zone_id", "eta_seconds", "fallback_rank")
    facts = union_by_name([positions.select("zone_id", "taxi_id"), served_today])
    return aggregate_by(
        union_by_name(
            [
                with_total_group(zones.known_only(facts), "zone_id"),
                zones.ids_and_total(),
            ]
        ),
        "zone_id",
        positions="count(taxi_id)",
        taxis="count(DISTINCT taxi_id)",
        trips_today="count(eta_seconds)",
        mean_eta_seconds="avg(eta_seconds)",
        in_zone_share="avg(int(fallback_rank = 0))",
    )
