"""Build the mapped trip table: route recorded trips on city roads and add durations and fares."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from kerbflow.functions.geo import point
from kerbflow.operators.frames import with_columns, named
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.roads.network import RoadNetwork
from kerbflow.plans.roads.routing import snap_trips, compute_routes, with_routes
from kerbflow.plans.trips.audits import DEFAULT_CALL_TYPE, FLEET_SALT, fleet_id
from kerbflow.plans.trips.curation import ENDPOINTS
from kerbflow.plans.trips.pricing import with_fares, with_headings
from kerbflow.sinks.tables import TableLayout, ParquetTable, with_fallback
from kerbflow.sources.catalog import read_input, read_zones
from kerbflow.sources.files import read_with_fallback
from kerbflow.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

# Offset in seconds (3652 days) added to the recorded start time of each mapped trip.
EPOCH_SHIFT = 315_532_800
NORMAL_DAY = "A"

MAPPED_TRIPS_LAYOUT = TableLayout(
    "trip_id STRING, fleet_id INT, start_epoch BIGINT, trip_hour INT, day_type STRING,"
    " call_type STRING, origin_zone BIGINT, dest_zone BIGINT, origin_lon DOUBLE,"
    " origin_lat DOUBLE, dest_lon DOUBLE, dest_lat DOUBLE, distance_km DOUBLE,"
    " is_cbd_bound BOOLEAN, duration_sec BIGINT, fare DOUBLE, polyline STRING, n_road_points INT",
    partition_by=("day_type",),
)

_SKIP_STATUSES = ("too_short", "round_trip", "same_node", "no_path", "no_time")


def prepare_snapped_trips(raw_trips: DataFrame, roads: RoadNetwork) -> DataFrame:
    """Scan all raw trips, then snap and materialize the retained ones with the mapping columns."""
    columns = ("taxi_id", "start_epoch", "event_time", "day_type", "call_type")
    return snap_trips(raw_trips, roads, *columns)


def route_trips(snapped: DataFrame, roads: RoadNetwork, drawn: bool) -> DataFrame:
    """Add a route and ``status`` to the output of :func:`prepare_snapped_trips`.

    Route geometry is included if ``drawn`` is true. Routes are materialized first because Spark
    can split a skewed node pair across tasks only if neither side of the join is already
    partitioned by the join key.
    """
    routes = compute_routes(snapped, roads, trace=drawn)
    routes = materialize_to_parquet(roads.draw(routes) if drawn else routes, "routes")
    trips = with_routes(snapped, routes.hint("merge") if drawn else routes)
    return with_columns(
        trips, status="IF(status = 'routed' AND event_time IS NULL, 'no_time', status)"
    )


def mapped_trips(
    routed: DataFrame, roads: RoadNetwork, zones: ZoneMap, salt: str = FLEET_SALT
) -> DataFrame:
    """Build node-to-node trips from the :func:`route_trips` rows with a route and a timestamp."""
    trips = routed.filter("status = 'routed'")
    nodes = zones.assign(roads.nodes, ("lon", "lat"), "zone_id", on_miss="nearest")
    nodes = nodes.select("node_id", "lon", "lat", "zone_id")
    for endpoint in ENDPOINTS:
        trips = trips.join(
            nodes.toDF(f"{endpoint}_node", *point(endpoint), f"{endpoint}_zone"),
            f"{endpoint}_node",
        )
    return with_fares(
        with_columns(
            with_headings(trips),
            fleet_id=fleet_id(salt),
            start_epoch=f"start_epoch + {EPOCH_SHIFT}",
            trip_hour="hour(event_time)",
            day_type=f"coalesce(nullif(day_type, ''), '{NORMAL_DAY}')",
            call_type=f"coalesce(nullif(call_type, ''), '{DEFAULT_CALL_TYPE}')",
        )
    )


def map_trips(
    spark: SparkSession,
    trips_paths: Sequence[str],
    roads: RoadNetwork,
    zones_path: str,
    output_path: str,
    fallback_path: str | None = None,
    salt: str = FLEET_SALT,
) -> DataFrame:
    """Map trips from the first readable path onto the road network and return the stored table.

    Skipped trip counts are logged by reason. If writing to ``output_path`` fails, the table is
    written to ``fallback_path``, if given.
    """
    snapped = read_with_fallback(
        trips_paths,
        lambda path: prepare_snapped_trips(
            read_input(spark, "taxi_trips", path), roads
        ),
    )
    routed = route_trips(snapped, roads, drawn=True)
    zones = read_zones(spark, zones_path)

    def write_table(path: str) -> DataFrame:
        skip_metrics = Observation()
        count_exprs = named(
            {reason: f"count_if(status = '{reason}')" for reason in _SKIP_STATUSES}
        )
        table = ParquetTable(spark, path, MAPPED_TRIPS_LAYOUT)
        table.overwrite(
            mapped_trips(routed.observe(skip_metrics, *count_exprs), roads, zones, salt)
        )
        log.info("skipped trips: %s", skip_metrics.get)
        return table.read()

    fallback = (lambda: write_table(fallback_path)) if fallback_path else None
    return with_fallback(lambda: write_table(output_path), fallback)
