"""Traffic hot spots of mapped trips, by H3 cell and road segment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.functions.geo import point
from kerbflow.operators.frames import aggregate_by
from kerbflow.operators.hexagons import with_hex_cell
from kerbflow.plans.roads.network import RoadNetwork
from kerbflow.plans.trips.curation import ENDPOINTS

# An H3 cell at this resolution covers about 0.75 square kilometres.
HEX_RESOLUTION = 8


def assign_hex_cells(
    trips: DataFrame, roads: RoadNetwork, resolution: int = HEX_RESOLUTION
) -> DataFrame:
    """Assign origin and destination H3 cells to mapped trips.

    Trip endpoints are road nodes, so cells are computed per node rather than per trip.
    """
    node_cells = with_hex_cell(roads.nodes, ("lon", "lat"), "cell", resolution).select(
        "node_id", "cell"
    )
    for endpoint in ENDPOINTS:
        trips = trips.join(
            node_cells.toDF(f"{endpoint}_node", f"{endpoint}_cell"), f"{endpoint}_node"
        )
    return trips.select(
        "trip_id", *point("origin"), *point("dest"), "origin_cell", "dest_cell"
    )


def aggregate_hex_traffic(trip_cells: DataFrame) -> DataFrame:
    """Count departures and arrivals per H3 cell. ``net_outflow`` is departures minus arrivals."""
    flows = trip_cells.selectExpr(
        "stack(2, origin_cell, 1, dest_cell, -1) AS (hex_cell, outflow)"
    )
    return aggregate_by(
        flows,
        "hex_cell",
        departures="count_if(outflow > 0)",
        arrivals="count_if(outflow < 0)",
        net_outflow="sum(outflow)",
    )


def compute_segment_loads(routes: DataFrame, roads: RoadNetwork) -> DataFrame:
    """Compute trip counts and vehicle kilometres for each road segment used by traced routes."""
    segments = routes.selectExpr(
        "trips",
        "inline(arrays_zip(slice(nodes, 1, size(nodes) - 1), slice(nodes, 2, size(nodes) - 1)))"
        " AS (start, end)",
    )
    loads = aggregate_by(
        segments,
        "least(start, end) AS tail",
        "greatest(start, end) AS head",
        trips="sum(trips)",
    )
    return loads.join(roads.shortest_pieces(), ["tail", "head"]).selectExpr(
        "edge_id",
        "tail AS low_node",
        "head AS high_node",
        "trips",
        "trips * length / 1000 AS vehicle_km",
    )
