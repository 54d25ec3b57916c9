"""Road network and routing queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.checks import run_checks
from kerbflow.plans.roads import hot_spots, mapping, plausibility, routing
from kerbflow.plans.roads.network import NODE_PAIR_KEYS, RoadNetwork
from kerbflow.plans.trips.curation import located_trips
from kerbflow.plans.trips.pricing import with_fares
from kerbflow.sources.catalog import load, load_zones, table_path
from kerbflow.workspace import checkpoint, make_unique_path


def _load_roads(spark: SparkSession, data_dir: str) -> RoadNetwork:
    return RoadNetwork(
        load(spark, data_dir, "road_nodes"), load(spark, data_dir, "road_edges")
    )


def _load_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return road-mapped trips without street geometry."""
    roads = _load_roads(spark, data_dir)
    snapped = mapping.prepare_snapped_trips(load(spark, data_dir, "taxi_trips"), roads)
    routed = mapping.route_trips(snapped, roads, drawn=False)
    return mapping.mapped_trips(routed, roads, load_zones(spark, data_dir))


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the road network."""
    return _load_roads(spark, data_dir).components()


def road_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each trip's origin and destination to the nearest road nodes."""
    snapped = _load_roads(spark, data_dir).snap(
        located_trips(load(spark, data_dir, "taxi_trips"))
    )
    return snapped.select("trip_id", *NODE_PAIR_KEYS, "origin_snap_m", "dest_snap_m")


def road_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's routing status and shortest road distance, ignoring one-way rules."""
    roads = _load_roads(spark, data_dir)
    snapped = routing.snap_trips(load(spark, data_dir, "taxi_trips"), roads)
    trips = routing.with_routes(snapped, routing.compute_routes(snapped, roads))
    return trips.select("trip_id", *NODE_PAIR_KEYS, "status", "distance_km")


def road_route_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes and street geometry of every route used by a trip."""
    roads = _load_roads(spark, data_dir)
    snapped = routing.snap_trips(load(spark, data_dir, "taxi_trips"), roads)
    return roads.draw(routing.compute_routes(snapped, roads, trace=True))


def trip_distance_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's shortest legal distance, falling back to a detour-factor estimate."""
    raw = load(spark, data_dir, "taxi_trips")
    trips = routing.compute_driving_distances(raw, _load_roads(spark, data_dir))
    return trips.select("trip_id", "route_generated", "distance_km")


def trip_realism_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price timestamped trips by legal driving distance and run the city's realism checks."""
    raw = load(spark, data_dir, "taxi_trips")
    trips = routing.compute_driving_distances(raw, _load_roads(spark, data_dir))
    priced = with_fares(trips.filter("trip_hour IS NOT NULL"))
    return run_checks(checkpoint(priced), plausibility.REALISM_CHECKS)


def trips_map_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return road-mapped trips with their route, zones, duration and fare."""
    output_dir = make_unique_path(spark, "mapped-trips")
    return mapping.map_trips(
        spark,
        trips_paths=[table_path(data_dir, "taxi_trips")],
        roads=_load_roads(spark, data_dir),
        zones_path=table_path(data_dir, "city_zones"),
        output_path=f"{output_dir}/table",
        fallback_path=f"{output_dir}/fallback",
    )


def mapped_trip_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run plausibility checks on road-mapped trips and return a pass/fail result per check."""
    check_columns = (
        "trip_id",
        "origin_zone",
        "start_epoch",
        "distance_km",
        "duration_sec",
        "fare",
    )
    trips = checkpoint(_load_mapped(spark, data_dir).select(*check_columns))
    return run_checks(trips, plausibility.MAPPED_TRIP_CHECKS)


def trip_hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin and destination H3 cells (resolution 8) of each mapped trip."""
    return hot_spots.assign_hex_cells(
        _load_mapped(spark, data_dir), _load_roads(spark, data_dir)
    )


def hex_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mapped trips into departures, arrivals and net flow per H3 cell."""
    return hot_spots.aggregate_hex_traffic(trip_hex_cells(spark, data_dir))


def road_segment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and vehicle kilometres for each road segment used by a route."""
    roads = _load_roads(spark, data_dir)
    snapped = routing.snap_trips(load(spark, data_dir, "taxi_trips"), roads)
    return hot_spots.compute_segment_loads(
        routing.compute_routes(snapped, roads, trace=True), roads
    )
