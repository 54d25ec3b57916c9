"""Tests that physical plans have the structure needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from kerbflow.operators.frames import local_table
from kerbflow.operators.zones import MAX_INLINE_ZONES, ZoneMap, clean_zones
from kerbflow.plans.trips import curation
from kerbflow.plans.trips.curation import (
    located_trips,
    deduplicate_by_polyline_prefix,
    zoned_trips,
)
from kerbflow.queries import all_queries
from kerbflow.sources.catalog import SCHEMAS, load
from tests import made_up
from tests.comparing import collect_tuples

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, town_dir, capsys):
    def explain(query_name: str) -> str:
        all_queries()[query_name](spark, town_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_operator_positions(plan: str, operator: str) -> list[int]:
    """Return the positions of an operator in a formatted plan, numbered from the scan."""
    return [
        int(position)
        for position in re.findall(rf"^\((\d+)\) {operator}\b", plan, re.MULTILINE)
    ]


@pytest.mark.parametrize("name", ["trip_lengths", "ping_zones", "trips_to_pings"])
def test_trips_are_shuffled_once_after_window_group_limit(plan_of, name):
    plan = plan_of(name)
    (shuffle_position,) = find_operator_positions(plan, "Exchange")
    assert find_operator_positions(plan, "WindowGroupLimit")[0] < shuffle_position
    assert "Join" not in plan and "Python" not in plan


def test_ping_generation_does_not_sort_points_or_pings(plan_of):
    plan = plan_of("trips_to_pings")
    (window_position,) = find_operator_positions(plan, "Window")
    assert (
        max(find_operator_positions(plan, "Sort"))
        < window_position
        < max(find_operator_positions(plan, "Generate"))
    )


def test_ping_generation_avoids_interpreted_lookups_and_repacking(plan_of):
    plan = plan_of("trips_to_pings")
    assert not re.search(r"(?<!lambda )\b\w+#\d+\[[^\]]*lambda", plan)
    *_, last_generator = re.findall(r"\) Generate.*\nInput.*\nArguments: (.*)", plan)
    assert re.fullmatch(r"explode.*\[ping_index#\d+\]", last_generator)


def test_polylines_are_shuffled_only_for_tied_trips(spark, capsys):
    prefix = [[-8.611111, 41.151111]] * 3
    rows = [made_up.make_trip("copied", prefix)] * 3
    rows += [made_up.make_trip("apart", [[-8.6, lat]]) for lat in (41.12, 41.11)]
    rows += [
        made_up.make_trip("tied", [*prefix, [-8.6, lat]])
        for lat in (41.14, 41.13, 41.15)
    ]
    raw_df = local_table(spark, rows, SCHEMAS["taxi_trips"])
    deduplicated_df = deduplicate_by_polyline_prefix(raw_df)
    deduplicated_df.explain("formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert "polyline" not in shuffle_input
    assert collect_tuples(deduplicated_df.filter("is_open"), "trip_id") == [("tied",)]
    actual = collect_tuples(
        located_trips(raw_df), "trip_id", "gps_point_count", "last_lat"
    )
    assert actual == [("apart", 1, 41.11), ("copied", 3, 41.151111), ("tied", 4, 41.13)]


@pytest.mark.parametrize("folder", ["town_dir", "sample_dir"])
def test_small_and_large_input_paths_return_same_trips(
    spark, request, monkeypatch, folder
):
    raw_df = load(spark, request.getfixturevalue(folder), "taxi_trips")

    def collect_located_trips(is_small: bool) -> list[tuple]:
        monkeypatch.setattr(curation, "needs_spreading", lambda _: is_small)
        return collect_tuples(located_trips(raw_df).drop("event_time"))

    assert collect_located_trips(True) == collect_located_trips(False) != []


@pytest.mark.parametrize("name", ["position_gaps", "active_fleet_approx"])
def test_filters_do_not_duplicate_json_parsing(plan_of, name):
    """Expect one full parse, plus a type lookup for rare values in each of the three text fields."""
    plan = plan_of(name)
    assert (
        plan.count("from_json(StructField(items") == 1 and plan.count("from_json(") == 4
    )


def test_max_inline_zones_stays_under_jit_method_limit(spark, town_dir, capsys):
    zones_df = spark.range(1, MAX_INLINE_ZONES + 1).selectExpr(
        "id AS zone_id",
        "string(id) AS zone_name",
        *(
            f"double(id + {n}) AS {bound}"
            for n, bound in enumerate(["lon_min", "lon_max"])
        ),
        *(
            f"double(id + {n}) AS {bound}"
            for n, bound in enumerate(["lat_min", "lat_max"])
        ),
    )
    trips_df = zoned_trips(
        load(spark, town_dir, "taxi_trips"), ZoneMap(clean_zones(zones_df))
    )
    trips_df.collect()
    trips_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
