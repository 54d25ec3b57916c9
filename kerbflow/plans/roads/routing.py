"""Road distances and street geometry for trips. Each distinct node pair is routed once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.operators.frames import with_columns
from kerbflow.plans.roads.network import NODE_PAIR_KEYS, RoadNetwork
from kerbflow.plans.trips.curation import located_trips
from kerbflow.plans.trips.paths import is_round_trip
from kerbflow.plans.trips.pricing import estimated_road_km, with_headings
from kerbflow.workspace import checkpoint

# Conditions that exclude a trip from routing; the first match takes precedence.
_SKIP_REASONS = {
    "too_short": "gps_point_count < 2",
    "round_trip": is_round_trip(),
    "same_node": "origin_node = dest_node",
}


def snap_trips(raw: DataFrame, roads: RoadNetwork, *extra_columns: str) -> DataFrame:
    """Return deduplicated trips with their nearest nodes, ``skip_reason`` and ``extra_columns``.

    The result is checkpointed because routing reads it twice: for node pairs and for trips.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in _SKIP_REASONS.items()
    )
    snapped = roads.snap(with_headings(located_trips(raw)))
    return checkpoint(
        snapped.selectExpr(
            "trip_id",
            *NODE_PAIR_KEYS,
            f"CASE {when_clauses} END AS skip_reason",
            *extra_columns,
        )
    )


def compute_routes(
    snapped: DataFrame, roads: RoadNetwork, trace: bool = False
) -> DataFrame:
    """Compute the undirected route for each connected node pair, excluding skipped trips."""
    return roads.two_way_routes(snapped.filter("skip_reason IS NULL"), trace)


def with_routes(snapped: DataFrame, routes: DataFrame) -> DataFrame:
    """Join routes to trips and add ``status``: 'routed', or the reason there is no route."""
    return with_columns(
        snapped.join(routes, NODE_PAIR_KEYS, "left"),
        status="coalesce(skip_reason, IF(distance_km IS NULL, 'no_path', 'routed'))",
        distance_km="IF(skip_reason IS NULL, distance_km, NULL)",
    )


def compute_driving_distances(raw: DataFrame, roads: RoadNetwork) -> DataFrame:
    """Compute each deduplicated trip's shortest legal distance, or an estimate if unroutable."""
    snapped = snap_trips(
        raw, roads, "straight_km", "is_cbd_bound", "hour(event_time) AS trip_hour"
    )
    return with_columns(
        snapped.join(roads.legal_routes(snapped), NODE_PAIR_KEYS, "left"),
        route_generated="distance_km IS NOT NULL",
        distance_km=f"coalesce(distance_km, {estimated_road_km()})",
    )
