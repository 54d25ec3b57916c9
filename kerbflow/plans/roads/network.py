"""Road network operations: point snapping, shortest-path routing and route geometry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.geo import haversine_km, point
from kerbflow.functions.polyline import format_coordinate_pairs
from kerbflow.functions.scalars import is_finite
from kerbflow.operators.frames import with_columns, estimate_size_bytes, aggregate_by
from kerbflow.operators.graph import connected_components, shortest_paths
from kerbflow.operators.nearest import SiteIndex
from kerbflow.operators.ordering import first_per_key
from kerbflow.plans.trips.curation import ENDPOINTS
from kerbflow.sources.catalog import read_input

NODE_PAIR_KEYS = ["origin_node", "dest_node"]

# Edge geometries are broadcast if the edge files do not exceed this size.
BROADCAST_EDGE_BYTES = 16 << 20


@dataclass(frozen=True)
class RoadNetwork:
    """A directed graph of junctions (nodes) and road segments (edges)."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, nodes_path: str, edges_path: str) -> RoadNetwork:
        """Read the network from its node and edge tables."""
        nodes = read_input(spark, "road_nodes", nodes_path)
        return cls(nodes, read_input(spark, "road_edges", edges_path))

    def snap(self, trips: DataFrame) -> DataFrame:
        """Snap each trip endpoint to its nearest node and add the snap distance in metres."""
        node_index = SiteIndex(self.nodes.withColumnRenamed("node_id", "site_id"))
        for endpoint in ENDPOINTS:
            trips = node_index.nearest(
                trips, point(endpoint), f"{endpoint}_node", f"{endpoint}_snap_m"
            )
        return with_columns(
            trips,
            **{
                f"{endpoint}_snap_m": f"{endpoint}_snap_m * 1000"
                for endpoint in ENDPOINTS
            },
        )

    def arcs(self, both_ways: bool) -> DataFrame:
        """Return valid edges as ``tail``-to-``head`` arcs, plus reverse arcs if ``both_ways``."""
        valid_edges = self.edges.filter(f"{is_finite('length_m')} AND length_m >= 0")
        directions = ["from_node, to_node", "to_node, from_node"][: 1 + both_ways]
        arcs = valid_edges.selectExpr(
            f"stack({len(directions)}, {', '.join(directions)}) AS (tail, head)",
            "length_m AS length",
            "edge_id",
            "shape",
        )
        for endpoint in ("tail", "head"):
            arcs = arcs.join(self.nodes.toDF(endpoint, *point(endpoint)), endpoint)
        return arcs

    def shortest_pieces(self) -> DataFrame:
        """Return the shortest arc between each pair of adjacent nodes, in both directions."""
        return first_per_key(
            self.arcs(both_ways=True), ["tail", "head"], "length, edge_id"
        )

    def legal_routes(self, trips: DataFrame) -> DataFrame:
        """Compute the shortest ``distance_km`` per trip node pair, respecting one-way streets."""
        pairs = trips.selectExpr(
            "origin_node AS source", "dest_node AS target"
        ).distinct()
        return shortest_paths(self.arcs(both_ways=False), pairs).selectExpr(
            "source AS origin_node",
            "target AS dest_node",
            "length / 1000 AS distance_km",
        )

    def two_way_routes(self, trips: DataFrame, trace: bool = False) -> DataFrame:
        """Like :meth:`legal_routes`, but treat the graph as undirected and add a ``trips`` count.

        A pair and its reverse share one search. With ``trace``, ``nodes`` holds the full path.
        """
        pairs = aggregate_by(
            trips,
            "least(origin_node, dest_node) AS source",
            "greatest(origin_node, dest_node) AS target",
            onward="count_if(origin_node <= dest_node)",
            back="count_if(origin_node > dest_node)",
        )
        routes = shortest_paths(self.arcs(both_ways=True), pairs, trace).selectExpr(
            "stack(2, source, target, onward, length / 1000, nodes,"
            " target, source, back, length / 1000, reverse(nodes))"
            " AS (origin_node, dest_node, trips, distance_km, nodes)"
        )
        return routes.filter("trips > 0")

    def draw(self, routes: DataFrame) -> DataFrame:
        """Add the ``polyline`` geometry and ``n_road_points`` to routes with distinct endpoints.

        The optimizer greatly underestimates the size of traced routes, so joins with them need a
        hint to prevent a broadcast.
        """
        passthrough_cols = [
            name for name in routes.columns if name not in NODE_PAIR_KEYS
        ]
        segments = with_columns(
            routes, step="explode(sequence(0, size(nodes) - 2))"
        ).selectExpr(
            *NODE_PAIR_KEYS,
            "step",
            "nodes[step] AS tail",
            "nodes[step + 1] AS head",
            *(f"IF(step = 0, {name}, NULL) AS {name}" for name in passthrough_cols),
        )
        can_broadcast = estimate_size_bytes(self.edges) <= BROADCAST_EDGE_BYTES
        shapes = self._step_shapes().hint("broadcast" if can_broadcast else "merge")
        segment_text = "IF(step = 0, concat(first_pair, ',', other_pairs), other_pairs)"
        polyline_parts = (
            f"sort_array(collect_list(struct(step, {segment_text} AS text))).text"
        )
        return aggregate_by(
            segments.join(shapes, ["tail", "head"]),
            *NODE_PAIR_KEYS,
            **{name: f"any_value({name}, true)" for name in passthrough_cols},
            polyline=f"concat('[', array_join({polyline_parts}, ','), ']')",
            n_road_points="int(1 + sum(other_points))",
        )

    def _step_shapes(self) -> DataFrame:
        """Return the geometry of the shortest arc between adjacent nodes, ordered tail to head."""
        all_finite = f"forall(shape, spot -> {is_finite('spot.lon')} AND {is_finite('spot.lat')})"
        start = ("shape[0].lon", "shape[0].lat")
        is_reversed = f"{haversine_km(start, point('head'))} < {haversine_km(start, point('tail'))}"
        straight_line = "struct(tail_lon AS lon, tail_lat AS lat), struct(head_lon AS lon, head_lat AS lat)"
        vertices = (
            f"IF(size(shape) >= 2 AND {all_finite}, IF({is_reversed}, reverse(shape), shape),"
            f" array({straight_line}))"
        )
        return with_columns(self.shortest_pieces(), spots=vertices).selectExpr(
            "tail",
            "head",
            f"{format_coordinate_pairs('slice(spots, 1, 1)')} AS first_pair",
            f"{format_coordinate_pairs('slice(spots, 2, size(spots))')} AS other_pairs",
            "size(spots) - 1 AS other_points",
        )

    def components(self) -> DataFrame:
        """Return each node's connected component, labelled by its lowest node ID, and its size."""
        labels = connected_components(self.nodes, self.arcs(both_ways=False))
        sizes = aggregate_by(labels, "component", component_size="count(*)")
        return labels.join(sizes, "component").select(
            "node_id", "component", "component_size"
        )
