"""Boundary tests for the scalar SQL expressions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from kerbflow import city
from kerbflow.functions import calendar, geo, polyline, scalars, travel
from kerbflow.functions.geo import point_literal
from kerbflow.functions.scalars import literal
from tests import by_hand, made_up
from tests.comparing import collect_dicts


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(*expressions: str) -> list:
        columns = ", ".join(
            f"{sql} AS c{index}" for index, sql in enumerate(expressions)
        )
        return list(collect_dicts(spark.sql(f"SELECT {columns}"))[0].values())

    return evaluate_expressions


def test_literals_round_trip(evaluate):
    values = ["it's \\ {x} ${y}", 1e-9, -7.6, math.inf, 2**40, True, date(2014, 1, 1)]
    assert evaluate(*map(literal, values)) == values


def test_numeric_guards(evaluate):
    numbers = [f"double({literal(n)})" for n in (None, math.nan, -math.inf, 0.0, 2.0)]
    assert evaluate(*map(scalars.is_finite, numbers)) == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert evaluate(*map(scalars.positive_or_null, numbers)) == [
        None,
        None,
        None,
        None,
        2.0,
    ]
    assert evaluate(*(scalars.clamp(n, 0.5, 1.0) for n in numbers[::2])) == [
        None,
        0.5,
        1.0,
    ]
    assert evaluate(scalars.ratio("1", "0"), scalars.ratio("1", "0", 0)) == [None, 0.0]


def test_bins_include_lower_edge(evaluate):
    bins = evaluate(
        *(scalars.bin_index(str(number), [2, 4, 5]) for number in range(1, 7))
    )
    assert bins == [0, 1, 1, 2, 3, 3]


def test_sunday_ends_week_except_in_legacy_reports(evaluate):
    days = [literal(date(2013, 7, day)) for day in (6, 7, 8)]
    assert [monday.day for monday in evaluate(*map(calendar.week_start, days))] == [
        1,
        1,
        8,
    ]
    legacy_starts = evaluate(
        *(calendar.week_start(day, sunday_looks_ahead=True) for day in days)
    )
    assert [monday.day for monday in legacy_starts] == [1, 8, 8]


def test_out_of_range_epochs_are_null(evaluate):
    min_epoch = calendar.MIN_EPOCH_SECONDS
    max_epoch = calendar.MAX_EPOCH_SECONDS
    epochs = (min_epoch - 1, min_epoch, max_epoch, max_epoch + 1)
    timestamps = evaluate(
        *(calendar.from_epoch_seconds(f"{epoch}L") for epoch in epochs)
    )
    assert timestamps == [
        None,
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
    ]


def test_slot_start_floors_pre_epoch_timestamps(evaluate):
    slot = calendar.slot_start("timestamp_millis(-1)", 30)
    assert evaluate(slot) == [datetime(1969, 12, 31, 23, 59, 30)]


def test_service_area_includes_boundary(evaluate):
    inside = [(-7.6, 33.6), (-7.8, 33.4), (-7.4, 33.7)]
    outside = [(-7.81, 33.6), (-7.39, 33.6), (-7.6, 33.39), (-7.6, 33.71)]
    actual = evaluate(
        *(
            city.SERVICE_AREA.contains(point_literal(*point))
            for point in inside + outside
        )
    )
    assert actual == [True] * 3 + [False] * 4


@pytest.mark.parametrize(
    "end", [(-7.5, 33.7), (-8.6, 41.1), (172.0, -30.0), (-7.6, 33.0)]
)
def test_distance_bearing_and_destination_agree(evaluate, end):
    start = (-7.6, 33.6)
    km = geo.haversine_km(point_literal(*start), point_literal(*end))
    bearing = geo.bearing_deg(point_literal(*start), point_literal(*end))
    destination = geo.destination_point(
        point_literal(*start), f"radians({bearing})", km
    )
    expected = [by_hand.distance_km(start, end), by_hand.bearing_deg(start, end), *end]
    assert evaluate(km, bearing, *destination) == pytest.approx(expected)


def test_is_polyline_rejects_malformed_input(evaluate):
    malformed = (f"string({literal(text)})" for text in made_up.MALFORMED_POLYLINES)
    assert not any(evaluate(*map(polyline.is_polyline, malformed)))


@pytest.mark.parametrize("pair", ["[-8.5,41.25]", " [ -85e-1 ,\t41.25 ] "])
def test_long_polylines_are_parsed_without_truncation(evaluate, pair):
    text = f"concat('[[1.5,2.5],', repeat({literal(pair + ',')}, 20000), '[3.5,4.5]]')"
    interior_point = polyline.point_at(polyline.parse_coordinates(text), "20000")
    endpoints = (*polyline.first_point(text), *polyline.last_point(text))
    actual = evaluate(
        polyline.is_polyline(text),
        polyline.point_count(text),
        *endpoints,
        *interior_point,
    )
    assert actual == [True, 20_002, 1.5, 2.5, 3.5, 4.5, -8.5, 41.25]


def test_day_night_and_minimum_fares(evaluate):
    rides = [
        ("2D", "300", "12"),
        ("2D", "300", "22"),
        ("2D", "300", "5"),
        ("0.1D", "60", "6"),
    ]
    assert evaluate(*(travel.CITY_TARIFF.fare(*ride) for ride in rides)) == [
        17.0,
        25.5,
        25.5,
        10.0,
    ]


def test_fare_rounding_breaks_ties_to_whole_number(evaluate):
    fares = (travel.CITY_TARIFF.fare(km, "0", "12") for km in ("1.5D", "2.5D"))
    assert evaluate(*fares) == [12.0, 16.0]


def test_travel_time_is_clamped_to_minimum(evaluate):
    seconds = (
        travel.travel_seconds(km, "25", 10) for km in ("0D", "1D", "double(NULL)")
    )
    assert evaluate(*seconds) == [10, 144, 10]
