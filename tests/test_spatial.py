"""Tests for zone lookups, nearest-neighbour search, graph algorithms and H3 indexing."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from kerbflow import city
from kerbflow.operators.frames import local_table
from kerbflow.operators.graph import connected_components, shortest_paths
from kerbflow.operators.hexagons import with_hex_cell
from kerbflow.operators.nearest import SiteIndex
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.trips.curation import zoned_trips
from kerbflow.plans.trips.paths import points_in_all_zones
from kerbflow.sources.catalog import load
from tests import by_hand
from tests.comparing import assert_tables_equal, collect_tuples

AT = ("lon", "lat")


def points(spark, coords):
    rows = [(point_id, *point) for point_id, point in enumerate(coords)]
    return local_table(spark, rows, "id BIGINT, lon DOUBLE, lat DOUBLE")


def scattered(rng, bbox, count):
    return [
        (
            rng.uniform(bbox.lon_min, bbox.lon_max),
            rng.uniform(bbox.lat_min, bbox.lat_max),
        )
        for _ in range(count)
    ]


LOOKUPS = {
    "lowest": lambda zones, df: zones.assign(df, AT, "zone", on_miss=0),
    "smallest": lambda zones, df: zones.assign(
        df, AT, "zone", "smallest", on_miss="drop"
    ),
    "nearest": lambda zones, df: zones.assign(df, AT, "zone", on_miss="nearest"),
    "all": lambda zones, df: zones.containing(df, AT, "zones"),
    "interior": lambda zones, df: zones.containing(df, AT, "zones", edges=False),
    "centred": lambda zones, df: zones.centred_near(df, AT, "zone", 0.02),
    "attach": lambda zones, df: zones.attach(
        df, "id", name="zone_name", x="centre_lon"
    ),
    "known": lambda zones, df: zones.known_only(df, "id"),
    "proximity": lambda zones, _: zones.proximity,
}


@pytest.mark.parametrize("lookup", LOOKUPS.values(), ids=LOOKUPS)
def test_join_and_inline_zone_lookups_match(spark, town_zones, lookup):
    edge_cases = [
        (-7.5801, 33.6),
        (-7.6603, 33.5602),
        (None, 33.6),
        (math.nan, 33.6),
        (0.0, 0.0),
    ]
    df = points(spark, scattered(Random(3), city.SERVICE_AREA, 300) + edge_cases)
    assert_tables_equal(
        lookup(ZoneMap(town_zones.frame, inline_limit=2), df), lookup(town_zones, df)
    )


@pytest.mark.parametrize("job", [zoned_trips, points_in_all_zones])
def test_join_and_inline_lookups_assign_same_trip_zones(
    spark, town_dir, town_zones, job
):
    raw_df = load(spark, town_dir, "taxi_trips")
    inline_df = job(raw_df, town_zones)
    joined_df = job(raw_df, ZoneMap(town_zones.frame, inline_limit=2))
    assert_tables_equal(joined_df.select(*inline_df.columns), inline_df)


@pytest.mark.parametrize("broadcast_sites", [0, 1000])
def test_nearest_sites_are_exact_for_clustered_and_distant_sites(
    spark, broadcast_sites
):
    rng = Random(4)
    sites = [(rng.gauss(-7.7, 0.003), rng.gauss(33.52, 0.003)) for _ in range(40)]
    sites += [sites[0], (-7.3, 33.7), (20.0, -5.0), (math.nan, 33.6)]
    coords = scattered(rng, city.CITY_BBOX, 300) + city.CITY_BBOX.landmarks()
    index = SiteIndex(
        points(spark, sites).toDF("site_id", *AT), broadcast_sites=broadcast_sites
    )
    actual = collect_tuples(
        index.nearest(points(spark, coords), AT, "site", "km"), "id", "site", "km"
    )
    assert len(actual) == len(coords)
    for point_id, site_id, km in actual:
        expected = min(
            (by_hand.distance_km(coords[point_id], site), i)
            for i, site in enumerate(sites[:-1])
        )
        assert (pytest.approx(km), site_id) == expected


@pytest.mark.parametrize("broadcast_sites", [0, 1000])
def test_nearest_site_breaks_ties_by_lowest_id(spark, broadcast_sites):
    coords = [(-7.75 + i / 512, 33.5 + i / 2048) for i in range(100)]
    sign_pairs = (Random(seed).sample([-1, 1], 2) for seed in range(100))
    sites = [
        (x + sign / 4096, y)
        for (x, y), signs in zip(coords, sign_pairs)
        for sign in signs
    ]
    index = SiteIndex(
        points(spark, sites).toDF("site_id", *AT), broadcast_sites=broadcast_sites
    )
    nearest_df = index.nearest(points(spark, [*coords, (None, 33.5)]), AT, "site", "km")
    assert collect_tuples(nearest_df, "id", "site") == [
        *((i, 2 * i) for i in range(100)),
        (100, None),
    ]


@pytest.mark.parametrize("broadcast_arcs", [0, 1000])
def test_shortest_paths_break_ties_deterministically(spark, broadcast_arcs):
    arcs = [
        (0, 5, 0.1),
        (5, 3, 0.2),
        (3, 9, 0.3),
        (0, 1, 0.3),
        (1, 4, 0.2),
        (4, 9, 0.1),
    ]
    arcs += [(9, 2, 0.25), (2, 8, 0.25), (9, 8, 0.5)]
    paths_df = shortest_paths(
        local_table(spark, arcs, "tail BIGINT, head BIGINT, length DOUBLE"),
        local_table(spark, [(0, 8)], "source BIGINT, target BIGINT"),
        trace=True,
        broadcast_arcs=broadcast_arcs,
    )
    assert paths_df.first().nodes == [0, 5, 3, 9, 8]


@pytest.mark.parametrize("broadcast_arcs", [0, 1000])
def test_shortest_paths_match_floyd_warshall(spark, broadcast_arcs):
    rng, num_nodes = Random(5), 16
    randrange = rng.randrange
    arcs = [(randrange(14), randrange(15), randrange(5) / 2) for _ in range(45)]
    weights = np.full((num_nodes, num_nodes), np.inf)
    for tail, head, length in arcs:
        weights[tail, head] = min(weights[tail, head], length)
    dist = np.where(np.eye(num_nodes), 0, weights)
    for k in range(num_nodes):
        dist = np.minimum(dist, dist[:, [k]] + dist[[k], :])
    pairs = rng.sample(list(np.ndindex(num_nodes, num_nodes)), 90)
    paths_df = shortest_paths(
        local_table(spark, arcs, "tail BIGINT, head BIGINT, length DOUBLE"),
        local_table(spark, pairs, "source BIGINT, target BIGINT"),
        trace=True,
        broadcast_arcs=broadcast_arcs,
    )
    actual = collect_tuples(paths_df, "source", "target", "length", "nodes")
    assert [row[:3] for row in actual] == sorted(
        (*p, dist[p]) for p in pairs if dist[p] < np.inf
    )
    for source, target, length, nodes in actual:
        assert (nodes[0], nodes[-1]) == (source, target)
        assert sum(weights[arc] for arc in pairwise(nodes)) == length


@pytest.mark.parametrize("links_per_task", [(10, 25), (1000, 1000)])
def test_each_long_chain_forms_one_connected_component(spark, links_per_task):
    ids = Random(6).sample(range(1000), 120)
    chains = [ids[:80], ids[80:119], ids[119:]]
    arcs = [arc for chain in chains for arc in pairwise(chain)] + [(ids[119], ids[119])]
    labels_df = connected_components(
        local_table(spark, [(node,) for node in ids], "node_id BIGINT"),
        local_table(spark, arcs, "tail BIGINT, head BIGINT"),
        links_per_task,
    )
    assert collect_tuples(labels_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


@pytest.mark.parametrize(
    ("spot", "index"),
    [
        ((-122.0553238, 37.3615593), "87283472bffffff"),
        ((-122.41795063018799, 37.775938728915946), "8928308280fffff"),
        ((-74.044444, 40.689167), "8a2a1072b59ffff"),
    ],
)
def test_hex_cells_match_h3_documentation_examples(spark, spot, index):
    df = points(spark, [spot, (None, 1.0), (math.inf, 1.0)])
    cells_df = with_hex_cell(df, AT, "cell", resolution=int(index[1], 16))
    assert collect_tuples(cells_df, "id", "cell") == [(0, index), (1, None), (2, None)]


@pytest.mark.parametrize(("resolution", "width_km"), [(1, 1100), (2, 420)])
def test_hex_cells_tile_the_globe_across_faces_and_pentagons(
    spark, resolution, width_km
):
    spiral_df = spark.range(60_000).selectExpr(
        "id * 137.50776405D % 360 - 180 AS lon",
        "degrees(asin((id + 0.5D) / 30000 - 1)) AS lat",
    )
    coords_by_cell = defaultdict(list)
    for cell, *point in collect_tuples(
        with_hex_cell(spiral_df, AT, "cell", resolution), "cell", *AT
    ):
        coords_by_cell[cell].append(point)
    assert len(coords_by_cell) == 2 + 120 * 7**resolution
    max_km = max(
        by_hand.distance_km(coords[0], p)
        for coords in coords_by_cell.values()
        for p in coords
    )
    assert max_km < width_km
