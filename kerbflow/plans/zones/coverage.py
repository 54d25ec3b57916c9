"""Zone coverage metrics and the effect of overlaps and gaps on zone assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow import city
from kerbflow.functions.calendar import week_start
from kerbflow.functions.geo import point
from kerbflow.functions.scalars import ratio
from kerbflow.operators.frames import (
    with_columns,
    local_table,
    union_by_name,
    aggregate_by,
)
from kerbflow.operators.zones import ZoneMap

_TRIP_SOURCES = {"trip_origin": point("first"), "trip_dest": point("last")}
_PING_SOURCE = "gps_ping"


def compute_point_coverage(
    trips: DataFrame, pings: DataFrame, zones: ZoneMap
) -> DataFrame:
    """Count trip endpoints and pings within the zones' overall bounding box and within any zone."""
    endpoint_exprs = ", ".join(
        ", ".join(
            [f"'{source}'", *city.SOURCE_BBOX.map_onto(city.SERVICE_AREA, coords)]
        )
        for source, coords in _TRIP_SOURCES.items()
    )
    points = trips.selectExpr(
        f"stack(2, {endpoint_exprs}) AS (point_source, lon, lat)"
    ).union(pings.selectExpr(f"'{_PING_SOURCE}'", "lon", "lat"))
    sources = [(source,) for source in (*_TRIP_SOURCES, _PING_SOURCE)]
    source_placeholders = local_table(
        trips.sparkSession, sources, "point_source STRING"
    )
    in_bbox = zones.extent.contains(("lon", "lat")) if zones.count else "false"
    counts = aggregate_by(
        union_by_name(
            [zones.assign(points, ("lon", "lat"), "zone_id"), source_placeholders]
        ),
        "point_source",
        points="count(lon)",
        in_overall_box=f"count_if({in_bbox})",
        in_some_zone="count(zone_id)",
    )
    return with_columns(
        counts,
        box_share=ratio("in_overall_box", "points"),
        zone_share=ratio("in_some_zone", "points"),
    )


def assign_origin_zones(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Assign origin zones under each policy: lowest ID, smallest box and nearest centre."""
    origin = point("origin")
    trips = zones.containing(trips.select("trip_id", *origin), origin, "zone_ids")
    trips = zones.assign(trips, origin, "smallest_zone", prefer="smallest")
    trips = zones.assign(trips, origin, "resolved_zone", on_miss="nearest")
    return trips.selectExpr(
        "trip_id",
        "size(zone_ids) AS zones_containing",
        "get(zone_ids, 0) AS first_zone",
        "smallest_zone",
        "resolved_zone",
        "IF(first_zone IS NULL, 'nearest', 'bbox') AS method",
    )


def summarize_zone_activity(curated: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count departures, arrivals, and distinct taxis and weeks with a departure, per zone."""
    departure = f"origin_zone, true, taxi_id, {week_start('event_time')}"
    arrival = "dest_zone, false, NULL, NULL"
    unpivot_expr = f"stack(2, {departure}, {arrival}) AS (zone_id, leaves, taxi, week)"
    endpoints = curated.selectExpr(unpivot_expr)
    activity = aggregate_by(
        union_by_name([endpoints, zones.frame.select("zone_id")]),
        "zone_id",
        origin_trips="count_if(leaves)",
        dest_trips="count_if(NOT leaves)",
        taxis="count(DISTINCT taxi)",
        active_weeks="count(DISTINCT week)",
    )
    return with_columns(
        zones.known_only(activity), covered="origin_trips > 0 AND dest_trips > 0"
    )
