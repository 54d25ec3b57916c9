"""Shortest paths and connected components.

A graph is a DataFrame of directed edges from ``tail`` to ``head``. Shortest paths also require a
non-negative ``length`` column.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kerbflow.operators.frames import MAX_BROADCAST_ROWS, with_columns, aggregate_by
from kerbflow.operators.ordering import first_per_key
from kerbflow.session import parallelism, shuffle_partition_count
from kerbflow.workspace import checkpoint, checkpoint_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate minimum and maximum number of edges per union-find task.
EDGES_PER_TASK = (500, 1_000_000)

_PAIR_COLUMNS = ["source", "target"]

# Lengths are rounded to binary fractions, whose sums are exact up to two million, so ties are not
# affected by floating-point error.
_LENGTH_SCALE = 2**32
_UNREACHED = (math.inf, 0, None)


def shortest_paths(
    edges: DataFrame,
    pairs: DataFrame,
    trace: bool = False,
    broadcast_arcs: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add the shortest path ``length`` to unique ``source`` and ``target`` pairs.

    Unreachable pairs are dropped. With ``trace``, ``nodes`` holds the path including both
    endpoints; otherwise it is null. Ties are broken by node count, then by the lexicographic order
    of the reversed path.

    A graph of up to ``broadcast_arcs`` edges (a large city by default) is broadcast, and the pairs
    are partitioned by source. A larger graph stays partitioned and is searched with iterative
    joins. Both strategies return the same rows.
    """
    pairs = pairs.dropna(subset=_PAIR_COLUMNS)
    rounded_length = (
        f"rint(double(length) * {_LENGTH_SCALE}) / {_LENGTH_SCALE} AS length"
    )
    edges = edges.selectExpr("tail", "head", rounded_length)
    collected_edges = edges.limit(broadcast_arcs + 1).toArrow()
    if collected_edges.num_rows <= broadcast_arcs:
        return _dijkstra_paths(collected_edges, pairs, trace)
    pairs = checkpoint(pairs)
    return pairs.join(
        _bellman_ford_paths(checkpoint(edges), pairs, trace), _PAIR_COLUMNS
    )


class _DijkstraSearch:
    """Incremental single-source Dijkstra search that pauses once the requested target is settled.

    Each node is labelled with the (length, hop count, predecessor) of its best known path.
    """

    def __init__(self, adjacency: dict[int, list[tuple[int, float]]], source: int):
        self.source = source
        self._arcs_from = adjacency
        self._labels = {source: (0.0, 0, None)}
        self._queue = [(0.0, 0, source)]
        self._settled = set()

    def length_to(self, target: int) -> float | None:
        labels = self._labels
        queue = self._queue
        settled = self._settled
        while queue and target not in settled:
            length, hops, node = heapq.heappop(queue)
            if node in settled:
                continue
            settled.add(node)
            for neighbour, weight in self._arcs_from.get(node, ()):
                if (label := (length + weight, hops + 1, node)) < labels.get(
                    neighbour, _UNREACHED
                ):
                    labels[neighbour] = label
                    heapq.heappush(queue, (length + weight, hops + 1, neighbour))
        return labels[target][0] if target in settled else None

    def nodes_to(self, target: int) -> list[int]:
        nodes = [target]
        while nodes[-1] != self.source:
            nodes.append(self._labels[nodes[-1]][2])
        return nodes[::-1]


def _iter_rows(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_numpy().tolist() for column in table.columns), strict=True)


def _dijkstra_paths(edges: pa.Table, pairs: DataFrame, trace: bool) -> DataFrame:
    adjacency = defaultdict(list)
    min_edges = edges.group_by(["tail", "head"]).aggregate([("length", "min")])
    for tail, head, length in sorted(
        _iter_rows(min_edges.select(["tail", "head", "length_min"]))
    ):
        adjacency[tail].append((head, length))
    spark = pairs.sparkSession
    graph_broadcast = spark.sparkContext.broadcast(dict(adjacency))

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for batch in batches:
            lengths, paths = [], []
            for source, target in _iter_rows(batch.select(_PAIR_COLUMNS)):
                if search is None or search.source != source:
                    search = _DijkstraSearch(graph_broadcast.value, source)
                length = search.length_to(target)
                lengths.append(length)
                paths.append(
                    search.nodes_to(target) if trace and length is not None else None
                )
            with_lengths = batch.append_column(
                "length", pa.array(lengths, pa.float64())
            )
            yield with_lengths.append_column(
                "nodes", pa.array(paths, pa.list_(pa.int64()))
            )

    by_source = pairs.repartition(
        shuffle_partition_count(spark), "source"
    ).sortWithinPartitions("source")
    schema = f"{pairs.schema.toDDL()}, length DOUBLE, nodes ARRAY<BIGINT>"
    return by_source.mapInArrow(route_partition, schema).filter("length IS NOT NULL")


def _bellman_ford_paths(edges: DataFrame, pairs: DataFrame, trace: bool) -> DataFrame:
    """Run Bellman-Ford from all sources at once, extending only the paths that just improved.

    A path is pruned once it is at least as long as the best known path to every target of its
    source, so each search explores the neighbourhood of its trips rather than the whole graph.
    """
    initial_nodes = "array(source)" if trace else "CAST(NULL AS ARRAY<BIGINT>)"
    unreached = pairs.selectExpr(
        "source",
        "target",
        "double('inf') AS length",
        "NULL AS nodes",
        "false AS fresh",
        "true",
    )
    paths = pairs.selectExpr(
        "source",
        "source AS target",
        "0D AS length",
        f"{initial_nodes} AS nodes",
        "true AS fresh",
        "false AS wanted",
    ).union(unreached)
    out_edges = edges.selectExpr("tail AS target", "head", "length AS step")
    while True:
        flagged = with_columns(
            paths, wanted="bool_or(wanted) OVER (PARTITION BY source, target)"
        )
        best_paths = first_per_key(
            flagged, _PAIR_COLUMNS, "length, size(nodes), reverse(nodes), fresh"
        )
        upper_bound = "max(IF(wanted, length, NULL)) OVER (PARTITION BY source)"
        best_paths, frontier_metrics = checkpoint_with_metrics(
            with_columns(best_paths, fresh=f"fresh AND length < {upper_bound}"),
            size="count_if(fresh)",
        )
        if not frontier_metrics["size"]:
            return best_paths.filter("wanted AND length < double('inf')").drop(
                "fresh", "wanted"
            )
        extended_paths = (
            best_paths.filter("fresh")
            .join(out_edges, "target")
            .selectExpr(
                "source",
                "head",
                "length + step",
                "concat(nodes, array(head))",
                "true",
                "false",
            )
        )
        paths = with_columns(best_paths, fresh="false").union(extended_paths)


def connected_components(
    nodes: DataFrame,
    directed_edges: DataFrame,
    edges_per_task: tuple[int, int] = EDGES_PER_TASK,
) -> DataFrame:
    """Label each ``node_id`` with the lowest id in its ``component``, ignoring edge direction.

    Each task runs union-find on its partition of the edges. Conflicting labels for the same node
    become the edges of a much smaller graph, and the process repeats until no edges remain.
    """
    labels = nodes.selectExpr("node_id", "node_id AS component")
    edges = directed_edges.selectExpr(
        "greatest(tail, head) AS high", "least(tail, head) AS low"
    )
    while True:
        edges, metrics = checkpoint_with_metrics(
            edges.filter("high <> low").distinct(), links="count(*)"
        )
        if not metrics["links"]:
            return labels
        max_tasks, min_tasks = (
            math.ceil(metrics["links"] / limit) for limit in edges_per_task
        )
        num_tasks = max(min(parallelism(edges.sparkSession), max_tasks), min_tasks)
        partitioned = (
            edges.repartitionByRange(num_tasks, "high", "low")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        roots = partitioned.mapInArrow(_local_union_find, "node BIGINT, root BIGINT")
        roots = checkpoint(with_columns(roots, share="spark_partition_id()"))
        min_roots = aggregate_by(roots, "node", low="min(root)")
        relabelled = labels.join(
            min_roots.toDF("component", "low"), "component", "left"
        )
        labels = relabelled.selectExpr(
            "node_id", "coalesce(low, component) AS component"
        )
        if num_tasks == 1:
            return labels
        with_min_root = with_columns(roots, low="min(root) OVER (PARTITION BY node)")
        local_component_min = "min(low) OVER (PARTITION BY share, root)"
        edges = with_min_root.selectExpr("low AS high", f"{local_component_min} AS low")


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, mapping each node to its local component's lowest id."""
    parents = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for edge in _iter_rows(batch):
            low, high = sorted(map(find_root, edge))
            parents[high] = low
    if parents:
        nodes = list(parents)
        yield pa.record_batch(
            {"node": nodes, "root": [find_root(node) for node in nodes]}
        )
