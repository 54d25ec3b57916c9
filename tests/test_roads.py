"""Test routing and road mapping against a brute-force reference on the synthetic town."""

from __future__ import annotations

import json
import logging
import math
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pytest

from kerbflow.definitions import build_query_sql, inline_dependencies
from kerbflow.functions.travel import HOURLY_SPEED_KMH
from kerbflow.operators.hexagons import with_hex_cell
from kerbflow.plans.roads import queries
from kerbflow.plans.roads.mapping import map_trips
from kerbflow.plans.roads.network import RoadNetwork
from kerbflow.plans.trips.queries import fleet_pseudonyms
from kerbflow.sources.catalog import table_path
from tests import by_hand, made_up
from tests.comparing import collect_dicts, run_sql, collect_tuples

TRIPS_SQL = """
SELECT * FROM trips_curate JOIN road_snap USING (trip_id)
JOIN trip_lengths USING (trip_id, gps_point_count)
"""


class ReferenceRoadNetwork:
    """Reference implementation holding the town's trips and all-pairs shortest distances."""

    def __init__(self, data_dir):
        tables = made_up.town()
        self.places = {node: (lon, lat) for node, lon, lat in tables["road_nodes"]}
        self.edges = [
            (length, edge_id, tail, head, shape)
            for edge_id, tail, head, length, _, shape in tables["road_edges"]
            if {tail, head} <= self.places.keys() and 0 <= length < math.inf
        ]
        self.legal_km, self.two_way_km = self._all_distances(
            False
        ), self._all_distances(True)
        self.zones = collect_dicts(
            run_sql(build_query_sql("zones_load"), data_dir).sort_by("zone_id")
        )
        trips = collect_dicts(run_sql(inline_dependencies(TRIPS_SQL), data_dir))
        self.trips = {trip["trip_id"]: trip for trip in trips}
        for trip in self.trips.values():
            trip["pair"] = (trip["origin_node"], trip["dest_node"])
            trip["status"] = self._status(trip)
        self.routed = [
            trip for trip in self.trips.values() if trip["status"] == "routed"
        ]

    def _all_distances(self, undirected):
        nodes = list(self.places)
        dist = np.where(np.eye(len(nodes)), 0, np.inf)
        for length, _, tail, head, _ in self.edges:
            index = nodes.index(tail), nodes.index(head)
            dist[index] = min(dist[index], length / 1000)
        dist = np.minimum(dist, dist.T) if undirected else dist
        for k in range(len(nodes)):
            dist = np.minimum(dist, dist[:, [k]] + dist[[k], :])
        return {(nodes[i], nodes[j]): dist[i, j] for i, j in np.argwhere(dist < np.inf)}

    def _status(self, trip):
        reasons = {
            "too_short": trip["gps_point_count"] < 2,
            "round_trip": trip["is_round_trip"],
            "same_node": trip["origin_node"] == trip["dest_node"],
            "no_path": trip["pair"] not in self.two_way_km,
        }
        return next(
            (reason for reason, applies in reasons.items() if applies), "routed"
        )

    def shortest_edge(self, node_pair):
        return min(edge for edge in self.edges if set(edge[2:4]) == set(node_pair))

    def points_along(self, nodes):
        points = []
        for node_pair in pairwise(nodes):
            start, end = (self.places[node] for node in node_pair)
            shape = self.shortest_edge(node_pair)[4]
            if not shape or len(shape) < 2 or None in shape:
                shape = [start, end]
            elif by_hand.distance_km(shape[0], end) < by_hand.distance_km(
                shape[0], start
            ):
                shape = shape[::-1]
            points += shape[1:] if points else shape
        return [[round(lon, 6), round(lat, 6)] for lon, lat in points]

    def zone_of(self, lon, lat):
        for zone in self.zones:
            in_lon_range = zone["lon_min"] <= lon <= zone["lon_max"]
            if in_lon_range and zone["lat_min"] <= lat <= zone["lat_max"]:
                return zone["zone_id"]
        centres = {
            zone["zone_id"]: (zone["centre_lon"], zone["centre_lat"])
            for zone in self.zones
        }
        return min(centres, key=lambda zone_id: math.dist(centres[zone_id], (lon, lat)))

    def mapped(self, trip):
        origin, dest = (self.places[node] for node in trip["pair"])
        km = self.two_way_km[trip["pair"]]
        hour = trip["event_time"].hour
        bearings = (
            by_hand.bearing_deg(origin, target) for target in (dest, (-7.62, 33.588))
        )
        inbound = by_hand.bearing_difference(*bearings) < 60
        speed = HOURLY_SPEED_KMH[hour]
        if 7 <= hour <= 9:
            speed *= 0.75 if inbound else 1.05
        elif 17 <= hour <= 20:
            speed *= 1.05 if inbound else 0.8
        seconds = max(int(km / speed * 3600), 60)
        fare = (7 + 3.5 * km + seconds / 100) * (1 if 6 <= hour < 20 else 1.5)
        return {
            "start_epoch": trip["start_epoch"] + 315_532_800,
            "trip_hour": hour,
            "day_type": trip["day_type"] or "A",
            "call_type": trip["call_type"] or "B",
            "origin_zone": self.zone_of(*origin),
            "dest_zone": self.zone_of(*dest),
            **dict(zip(["origin_lon", "origin_lat"], origin, strict=True)),
            **dict(zip(["dest_lon", "dest_lat"], dest, strict=True)),
            "distance_km": km,
            "is_cbd_bound": inbound,
            "duration_sec": seconds,
            "fare": round(2 * max(fare, 10)) / 2,
        }


def straight_km(trip):
    endpoints = [(trip[f"{end}_lon"], trip[f"{end}_lat"]) for end in ("origin", "dest")]
    return by_hand.distance_km(*endpoints, radius=6371.0088)


@pytest.fixture(scope="module")
def town(town_dir):
    return ReferenceRoadNetwork(town_dir)


@pytest.fixture(scope="module")
def expected_trips(town):
    return {
        trip["trip_id"]: town.mapped(trip) for trip in town.routed if trip["event_time"]
    }


@pytest.fixture(scope="module")
def geometry(spark, town_dir):
    routes = collect_dicts(queries.road_route_geometry(spark, town_dir))
    return {(route["origin_node"], route["dest_node"]): route for route in routes}


def test_routes_report_shortest_distance_or_failure_status(spark, town_dir, town):
    routes = collect_dicts(queries.road_routes(spark, town_dir))
    assert (
        len(routes) == len(town.trips)
        and len({route["status"] for route in routes}) == 5
    )
    for route in routes:
        trip = town.trips[route["trip_id"]]
        km = town.two_way_km[trip["pair"]] if trip["status"] == "routed" else None
        assert (route["status"], route["distance_km"]) == (
            trip["status"],
            pytest.approx(km),
        )


def test_directed_distances_respect_one_way_streets(spark, town_dir, town):
    actual = collect_tuples(queries.trip_distance_fallback(spark, town_dir))
    assert len(actual) == len(town.trips) and town.legal_km != town.two_way_km
    for trip_id, has_route, km in actual:
        trip = town.trips[trip_id]
        assert has_route == (trip["pair"] in town.legal_km)
        assert km == pytest.approx(
            town.legal_km.get(trip["pair"], 1.42 * straight_km(trip))
        )


def test_realism_checks_use_directed_routes(spark, town_dir, town):
    timestamped = [trip for trip in town.trips.values() if trip["event_time"]]
    routable = [trip for trip in timestamped if trip["pair"] in town.legal_km]
    km = [
        town.legal_km.get(trip["pair"], 1.42 * straight_km(trip))
        for trip in timestamped
    ]
    detour = sum(town.legal_km[trip["pair"]] for trip in routable) / sum(
        map(straight_km, routable)
    )
    checks = {
        row[0]: row[1:]
        for row in collect_tuples(queries.trip_realism_checks(spark, town_dir))
    }
    assert checks["route_coverage"] == (
        pytest.approx(len(routable) / len(timestamped)),
        False,
    )
    assert checks["detour_factor"] == (pytest.approx(detour), 1.3 <= detour <= 1.6)
    assert checks["p95_km"][0] == pytest.approx(np.quantile(km, 0.95))
    assert checks["p5_fare"] == (10, True) and checks["p5_seconds"] == (60, True)


def test_geometry_follows_a_shortest_path(town, geometry):
    trip_counts = Counter(trip["pair"] for trip in town.routed)
    assert {pair: route["trips"] for pair, route in geometry.items()} == trip_counts
    for pair, route in geometry.items():
        nodes = route["nodes"]
        path_km = (
            sum(town.shortest_edge(node_pair)[0] for node_pair in pairwise(nodes))
            / 1000
        )
        assert (nodes[0], nodes[-1]) == pair
        assert [path_km, route["distance_km"]] == pytest.approx(
            [town.two_way_km[pair]] * 2
        )
        assert json.loads(route["polyline"]) == town.points_along(nodes)
        assert route["n_road_points"] == len(town.points_along(nodes))


def test_segment_load_aggregates_trips_per_edge(spark, town_dir, town, geometry):
    expected = Counter()
    for route in geometry.values():
        for node_pair in pairwise(route["nodes"]):
            expected[town.shortest_edge(node_pair)[1]] += route["trips"]
    loads = collect_tuples(
        queries.road_segment_load(spark, town_dir), "edge_id", "trips", "vehicle_km"
    )
    assert [load[:2] for load in loads] == sorted(expected.items())
    total_km = sum(town.two_way_km[trip["pair"]] for trip in town.routed)
    assert sum(load[2] for load in loads) == pytest.approx(total_km)


def test_map_trips_with_input_and_output_fallbacks(
    spark, town_dir, town, expected_trips, geometry, tmp_path, caplog
):
    nodes_path, edges_path, trips_path, zones_path = (
        table_path(town_dir, name)
        for name in ("road_nodes", "road_edges", "taxi_trips", "city_zones")
    )
    roads = RoadNetwork.read(spark, nodes_path, edges_path)
    sources = [str(tmp_path / "absent"), trips_path]
    with caplog.at_level(logging.INFO, "kerbflow"):
        mapped = collect_dicts(
            map_trips(spark, sources, roads, zones_path, "nowhere://out", str(tmp_path))
        )
    assert sorted(row["trip_id"] for row in mapped) == sorted(expected_trips)
    fleet_ids = dict(
        collect_tuples(fleet_pseudonyms(spark, town_dir), "taxi_id", "fleet_id")
    )
    for row in mapped:
        trip = town.trips[row.pop("trip_id")]
        assert row.pop("fleet_id") == fleet_ids.get(trip["taxi_id"])
        for column in ("polyline", "n_road_points"):
            assert row.pop(column) == geometry[trip["pair"]][column]
        expected = expected_trips[trip["trip_id"]]
        assert row == expected | {
            "distance_km": pytest.approx(expected["distance_km"], rel=1e-12)
        }
    assert {path.name for path in tmp_path.glob("day_type=*")} == {
        "day_type=A",
        "day_type=B",
    }
    no_path_count = sum(trip["status"] == "no_path" for trip in town.trips.values())
    assert f"'no_path': {no_path_count}," in caplog.text


def test_mapped_trip_checks_match_reference_metrics(spark, town_dir, expected_trips):
    km, fare, seconds, epochs, origins = (
        np.array([trip[column] for trip in expected_trips.values()])
        for column in (
            "distance_km",
            "fare",
            "duration_sec",
            "start_epoch",
            "origin_zone",
        )
    )
    checks = collect_dicts(queries.mapped_trip_checks(spark, town_dir))
    assert {
        check["check_name"]: check["measured"] for check in checks
    } == pytest.approx(
        {
            "trips": len(km),
            "repeated_ids": 0,
            "origin_zones": len(set(origins)),
            "median_km": np.median(km),
            "mean_km": km.mean(),
            "p95_km": np.quantile(km, 0.95),
            "min_km": km.min(),
            "min_fare": fare.min(),
            "mean_fare": fare.mean(),
            "min_minutes": seconds.min() / 60,
            "mean_minutes": seconds.mean() / 60,
            "share_2024": np.mean(
                [datetime.fromtimestamp(s, UTC).year == 2024 for s in epochs]
            ),
        }
    )
    failed = {check["check_name"] for check in checks if not check["passed"]}
    assert failed == {"origin_zones", "share_2024"}


def test_trip_endpoint_hex_cells_match_coordinates(spark, town_dir, expected_trips):
    cells_df = queries.trip_hex_cells(spark, town_dir)
    for end in ("origin", "dest"):
        cells_df = with_hex_cell(
            cells_df, (f"{end}_lon", f"{end}_lat"), f"{end}_direct", 8
        )
    rows = collect_tuples(
        cells_df, "trip_id", "origin_cell", "dest_cell", "origin_direct", "dest_direct"
    )
    assert [row[0] for row in rows] == sorted(expected_trips)
    assert all(row[1:3] == row[3:] and row[1].startswith("88") for row in rows)
    departures = Counter(row[1] for row in rows)
    arrivals = Counter(row[2] for row in rows)
    assert collect_tuples(queries.hex_hot_spots(spark, town_dir)) == [
        (cell, departures[cell], arrivals[cell], departures[cell] - arrivals[cell])
        for cell in sorted(departures + arrivals)
    ]
