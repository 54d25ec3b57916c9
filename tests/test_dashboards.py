"""Tests for dashboard queries on the stored demand and trip tables, with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from kerbflow import cli
from kerbflow.operators.frames import local_table
from kerbflow.plans.serving import dashboards
from kerbflow.streaming.matcher import TRIP_SCHEMA, trip_table
from tests.comparing import collect_tuples

MIDNIGHT = datetime(2026, 3, 6)


def at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def trips(spark, tmp_path_factory):
    def make_row(trip_id, requested_sec, matched_sec, eta, fare):
        request_fields = (trip_id, "rider", at(requested_sec), 1, 2)
        return (
            *request_fields,
            "matched",
            "taxi",
            1,
            eta,
            Decimal(fare),
            True,
            at(matched_sec),
        )

    rows = [
        make_row("a", -1, 1, 10, 10),
        make_row("b", 5, 4, 20, 10),
        make_row("c", 5, 6, 30, 13),
    ]
    table = trip_table(spark, str(tmp_path_factory.mktemp("trips")))
    schema = f"{TRIP_SCHEMA}, matched_at TIMESTAMP"
    table.upsert(local_table(spark, [*rows, make_row("d", 0, 5, 70, 10)], schema))
    return table


def test_daily_totals(trips):
    assert collect_tuples(dashboards.compute_daily_totals(trips.read())) == [
        (date(2026, 3, 5), 1, 10.0, 10.0),
        (date(2026, 3, 6), 3, 11.0, 40.0),
    ]


def test_latest_trips_per_day_breaks_ties(trips):
    latest_df = dashboards.get_latest_trips_per_day(trips.read(), limit=2)
    assert collect_tuples(latest_df, "trip_id", "recency") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_day_report_covers_only_requested_day(trips, capsys):
    assert (
        cli.main(["day-report", "--trips", trips.store.path, "--day", "2026-03-05"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "PASS" in stdout and "2026-03-06" not in stdout
