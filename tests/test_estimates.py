"""Tests that approximate, fitted and randomized results stay within their documented bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbflow.definitions import build_query_sql, inline_dependencies
from kerbflow.plans.flows.queries import gravity_balanced_flows
from kerbflow.plans.messages.fleet import estimate_active_fleet
from kerbflow.plans.messages.queries import active_fleet_approx
from kerbflow.plans.meters.queries import fare_quantiles_approx, meter_trips_project
from kerbflow.plans.meters.rides import project_rides
from kerbflow.plans.trips.queries import trip_sample
from kerbflow.sources.catalog import table_path
from tests import by_hand
from tests.comparing import assert_tables_equal, collect_dicts, run_sql, collect_tuples

VALID_RIDES_SQL = inline_dependencies("""
SELECT pickup_at, dropoff_at, passenger_count, pu_location_id, do_location_id, fare_amount,
       distance_km, duration_sec
FROM ride_outcomes WHERE outcome = 'kept'
""")


def cell_of(location_id):
    return location_id % 20, location_id // 20 % 20


def test_ride_projection_preserves_cell_distance_and_bearing(spark, town_dir):
    projected_df = meter_trips_project(spark, town_dir)
    valid_rides = run_sql(VALID_RIDES_SQL, town_dir)
    assert_tables_equal(projected_df.select(*valid_rides.column_names), valid_rides)
    quadrant_counts = Counter()
    bearing_quadrants = set()
    for ride in collect_dicts(projected_df):
        (x, y), (to_x, to_y) = cell_of(ride["pu_location_id"]), cell_of(
            ride["do_location_id"]
        )
        start, end = (
            (ride[f"{prefix}_lon"], ride[f"{prefix}_lat"])
            for prefix in ("pickup", "dropoff")
        )
        x_offset = (start[0] + 7.68) / 0.005 - x
        y_offset = (start[1] - 33.52) / 0.004 - y
        quadrant_counts[math.floor(2 * x_offset), math.floor(2 * y_offset)] += 1
        assert ride["pickup_cell"] == f"{x}_{y}"
        assert ride["hour_of_day"] == ride["pickup_at"].hour
        assert ride["day_of_week"] == ride["pickup_at"].isoweekday() % 7 + 1
        assert by_hand.distance_km(start, end) == pytest.approx(ride["distance_km"])
        bearing = by_hand.bearing_deg(start, end)
        if (x, y) == (to_x, to_y):
            bearing_quadrants.add(bearing // 90)
        else:
            assert (
                by_hand.bearing_difference(
                    bearing, math.degrees(math.atan2(to_x - x, to_y - y))
                )
                < 1e-6
            )
        south_of_coast = all(lat < 0.3 * lon + 35.88 for lon, lat in (start, end))
        assert ride["on_land"] == (south_of_coast and -7.75 <= end[0] <= -7.45)
    assert (
        quadrant_counts.keys() == {(0, 0), (0, 1), (1, 0), (1, 1)}
        and len(bearing_quadrants) == 4
    )
    assert min(quadrant_counts.values()) > valid_rides.num_rows / 5


def test_ride_projection_is_deterministic_and_writes_only_rides_on_land(
    spark, town_dir, tmp_path
):
    project_rides(spark, table_path(town_dir, "meter_trips"), str(tmp_path))
    on_land_df = meter_trips_project(spark, town_dir).filter("on_land")
    assert_tables_equal(spark.read.parquet(str(tmp_path)), on_land_df)


def test_fare_percentile_rank_error_is_within_one_percent(spark, town_dir):
    fares = defaultdict(list)
    for ride in collect_dicts(run_sql(VALID_RIDES_SQL, town_dir)):
        fares[ride["pu_location_id"]].append(ride["fare_amount"])
    actual = collect_tuples(fare_quantiles_approx(spark, town_dir))
    assert [row[:2] for row in actual] == [
        (loc, p) for loc in sorted(fares) for p in (5, 50, 95, 99)
    ]
    for location_id, percentile, trip_count, fare in actual:
        location_fares = np.array(fares[location_id])
        assert trip_count == len(location_fares) and fare in location_fares
        assert (
            100 * np.mean(location_fares < fare) - 1
            <= percentile
            <= 100 * np.mean(location_fares <= fare) + 1
        )


def test_small_fleets_are_counted_exactly(spark, town_dir):
    exact_sql = inline_dependencies("""
        SELECT coalesce(zone_id, 0) AS zone_id, date_trunc('hour', event_time) AS hour_start,
               count(*) AS positions, count(DISTINCT taxi_id) AS taxis
        FROM accepted_positions SEMI JOIN zones_load USING (zone_id)
        GROUP BY hour_start, ROLLUP (zone_id)
    """)
    assert_tables_equal(
        active_fleet_approx(spark, town_dir), run_sql(exact_sql, town_dir)
    )


def test_large_fleet_estimates_are_accurate_and_order_independent(spark, town_zones):
    positions_df = spark.range(60_000).selectExpr(
        "IF(id < 40000, 1L, 2L) AS zone_id",
        "timestamp_seconds(0) AS event_time",
        "string(id % 45000) AS taxi_id",
    )
    estimates = collect_tuples(
        estimate_active_fleet(positions_df.coalesce(1), town_zones), "zone_id", "taxis"
    )
    assert dict(estimates) == pytest.approx({0: 45_000, 1: 40_000, 2: 20_000}, rel=0.03)
    duplicated_df = positions_df.union(positions_df).repartition(5)
    assert (
        collect_tuples(
            estimate_active_fleet(duplicated_df, town_zones), "zone_id", "taxis"
        )
        == estimates
    )


def test_trip_sample_is_about_five_percent_of_curated_trips(spark, sample_dir):
    sample_df = trip_sample(spark, sample_dir)
    curated_rows = collect_dicts(
        run_sql(build_query_sql("trips_curate"), sample_dir).select(sample_df.columns)
    )
    sampled_rows = collect_dicts(sample_df)
    expected_count = len(curated_rows) / 20
    assert all(row in curated_rows for row in sampled_rows)
    assert abs(
        len({row["trip_id"] for row in sampled_rows}) - expected_count
    ) < 3 * math.sqrt(expected_count)


def test_balanced_flows_scale_gravity_weights_to_marginal_totals(spark, town_dir):
    od_pairs = run_sql(
        inline_dependencies("""
            SELECT trips, if(origin_zone = dest_zone, 0.05, 1) / pow(distance_km, beta) AS weight
            FROM od_matrix JOIN gravity_od_model USING (origin_zone, dest_zone)
            ORDER BY origin_zone, dest_zone
        """),
        town_dir,
    )
    trips, weight = (
        np.reshape(column, (6, 6)) for column in od_pairs.to_pydict().values()
    )
    balanced = np.array(collect_tuples(gravity_balanced_flows(spark, town_dir)))
    _, _, observed, flow = balanced.T.reshape(4, 6, 6)
    assert (observed == trips).all() and not trips.sum(1).all()
    for axis in (0, 1):
        assert flow.sum(axis) == pytest.approx(trips.sum(axis), rel=1e-9)
    assert np.linalg.matrix_rank(flow / weight, tol=1e-6) == 1
