"""Test batch queries on a few synthetic trips against hand-computed expected values."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from kerbflow.queries import all_queries
from tests import made_up
from tests.comparing import collect_tuples

# The centre of the source bounding box maps to the centre of the city, (-7.605, 33.5775).
MIDDLE = [-8.6, 41.15]
SOUTH_WEST = [-8.7, 41.1]
FAR_NORTH_EAST = [0, 50]
SUNDAY_NIGHT = int(datetime(2013, 7, 7, 23, 45, tzinfo=UTC).timestamp())


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    def build_trip(trip_id, points, offset_min, **overrides):
        return made_up.make_trip(
            trip_id, points, start_epoch=SUNDAY_NIGHT + 60 * offset_min, **overrides
        )

    tables = {
        "city_zones": [
            (3, " Centre ", -7.60, -7.61, 33.57, 33.58),
            (8, "Wide", -7.73, -7.60, 33.51, 33.60),
            (9, "Unbounded", None, -7.0, 33.0, 34.0),
        ],
        "taxi_trips": [
            build_trip("a", [MIDDLE, MIDDLE, SOUTH_WEST], 0),
            build_trip("a", [SOUTH_WEST], 0, call_type="B"),
            build_trip("b", [MIDDLE, FAR_NORTH_EAST], 15),
            build_trip("c", [MIDDLE], 44),
            build_trip("d", [SOUTH_WEST, MIDDLE], 45),
            build_trip("e", [FAR_NORTH_EAST, MIDDLE], 0),
            build_trip("lost", [MIDDLE], 0, missing_data=True),
            build_trip("empty", [], 0),
        ],
        "trip_estimates": [
            ("a", "team", 33.0, 41.1, -8.7),
            ("b", "team", 11.0, 51.0, 0.0),
            ("lost", "team", 1.0, 1.0, 1.0),
            (None, "team", 1.0, 1.0, 1.0),
        ],
    }
    data_dir = made_up.write_dataset(tmp_path_factory.mktemp("worked"), tables)
    return lambda name, *columns: collect_tuples(
        all_queries()[name](spark, data_dir), *columns
    )


def test_curation(result):
    columns = (
        "trip_id",
        "gps_point_count",
        "origin_zone_name",
        "dest_zone",
        "zone_type",
    )
    rows = result("trips_curate", *columns, "dest_lon", "dest_lat")
    assert [row[:5] for row in rows] == [
        ("a", 3, "Centre", 8, "commercial"),
        ("b", 2, "Centre", 0, "commercial"),
        ("c", 1, "Centre", 3, "commercial"),
        ("d", 2, "Wide", 3, "residential"),
        ("e", 2, "Out-of-bounds", 3, "out_of_bounds"),
    ]
    dest_coords = [coordinate for row in rows[:3] for coordinate in row[5:]]
    assert dest_coords == pytest.approx([-7.73, 33.51, -7.48, 33.645, -7.605, 33.5775])


def test_rollup_weeks_end_on_sunday(result):
    first_week = date(2013, 7, 1)
    second_week = date(2013, 7, 8)
    assert result(
        "kpi_hourly_rollup", "week_start", "zone_id", "hour_of_day", "trip_count"
    ) == [
        (first_week, 0, 23, 1),
        (first_week, 3, 23, 1),
        (second_week, 0, 0, 3),
        (second_week, 3, 0, 2),
        (second_week, 8, 0, 1),
    ]


def test_half_hour_window_start_is_inclusive(result):
    assert result("zone_slot_counts", "zone_id", "slot_start", "trip_count") == [
        (3, datetime(2013, 7, 7, 23, 30), 1),
        (3, datetime(2013, 7, 8), 2),
        (8, datetime(2013, 7, 8, 0, 30), 1),
    ]


def test_estimate_scores_compute_rmse_and_mean_distance_error(result):
    # Duration errors are 3 and 4 seconds; one destination is off by one degree of latitude.
    (scores,) = result(
        "estimate_scores", "estimates", "unknown_trips", "rmse_sec", "mean_error_km"
    )
    assert scores == pytest.approx((4, 2, 12.5**0.5, 111.19493 / 2))
