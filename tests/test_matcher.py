"""Tests for the trip matcher against an event-by-event reference replay of the synthetic town."""

from __future__ import annotations

import heapq
import json
import os
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from kerbflow.definitions import build_query_sql
from kerbflow.operators.frames import local_table
from kerbflow.plans.dispatch import sequential
from kerbflow.plans.dispatch.rule import Dispatcher, EventKind
from kerbflow.plans.dispatch.sequential import (
    END_OF_TIME,
    build_availability_intervals,
    replay_dispatch,
)
from kerbflow.streaming import matcher
from kerbflow.workspace import ScratchTable, checkpoint
from tests import by_hand
from tests.comparing import collect_dicts, run_sql, get_shuffle_columns, collect_tuples

POSITION, RETRY, REQUEST = range(3)
LOG_TABLES = ("position_messages", "request_messages")
STEP_SCHEMA = (
    "kind INT, at BIGINT, msg_id BIGINT, zone_id BIGINT, until BIGINT, event_time TIMESTAMP,"
    " taxi_id STRING"
)
PASSTHROUGH_COLUMNS = (
    "trip_id",
    "rider_id",
    "requested_at",
    "origin_zone",
    "destination_zone",
)


@pytest.fixture(scope="module")
def expected(town_dir):
    def run_query(query_name):
        return collect_dicts(run_sql(build_query_sql(query_name), town_dir))

    centres = {
        z["zone_id"]: (z["centre_lon"], z["centre_lat"])
        for z in run_query("zones_load")
    }
    zone_pairs = sorted(
        run_query("zone_proximity"), key=lambda pair: pair["proximity_rank"]
    )
    events = sorted(
        (message["received_at"], kind, message["msg_id"], message)
        for kind, query_name in (
            (POSITION, "position_parse"),
            (REQUEST, "request_parse"),
        )
        for message in run_query(query_name)
        if not message["reject_reason"]
    )
    fleet, outcomes = {}, {}

    def get_available_taxis(zone, now):
        available = (
            taxi
            for taxi in fleet.values()
            if (taxi["zone_id"], taxi["status"].lower()) == (zone, "available")
            and taxi["held"] < now
        )
        return sorted(available, key=lambda taxi: (taxi["event_time"], taxi["taxi_id"]))

    while events:
        now, kind, msg_id, message = heapq.heappop(events)
        if kind == POSITION:
            fleet[message["taxi_id"]] = message | {"held": datetime.min}
            continue
        if kind == REQUEST and message["trip_id"] in outcomes:
            continue
        origin = message["origin_zone"]
        neighbours = [
            pair["other_zone"] for pair in zone_pairs if pair["zone_id"] == origin
        ]
        search_zones = neighbours if kind == RETRY else [origin]
        candidates = [
            taxi for zone in search_zones for taxi in get_available_taxis(zone, now)
        ]
        outcome = ("unmatched", None, None, None, None, False)
        if candidates:
            taxi = candidates[0]
            taxi["held"] = now + timedelta(seconds=10)
            location = (taxi["lon"], taxi["lat"])
            eta = max(
                int(
                    by_hand.distance_km(location, centres.get(origin, location))
                    / 25
                    * 3600
                ),
                10,
            )
            is_immediate = kind == REQUEST
            outcome = (
                "matched",
                taxi["taxi_id"],
                taxi["zone_id"],
                eta,
                Decimal(10),
                is_immediate,
            )
        elif kind == REQUEST:
            heapq.heappush(events, (now + timedelta(seconds=5), RETRY, msg_id, message))
        outcomes[message["trip_id"]] = (
            *(message[column] for column in PASSTHROUGH_COLUMNS),
            *outcome,
        )
    outcome_types = {(row[5], row[-1]) for row in outcomes.values()}
    assert outcome_types == {
        ("matched", True),
        ("matched", False),
        ("unmatched", False),
    }
    return sorted(outcomes.values())


def test_availability_intervals_end_at_next_position_across_blocks(spark):
    """One taxi ID has half of the positions, and many are duplicates or share an arrival time."""
    rng = Random(4)
    taxis = ["shared"] * 40 + [f"taxi {n}" for n in range(39)] + [None]
    positions = [
        (rng.choice(taxis), rng.randrange(-50, 50) ** 7, msg_id, rng.random() < 0.6)
        for msg_id in range(400)
    ]
    schema = "taxi_id STRING, at BIGINT, msg_id BIGINT, is_available BOOLEAN"
    df = local_table(spark, positions + positions[:40], schema)
    deduplicated = {
        (taxi, ts): (msg_id, is_available)
        for taxi, ts, msg_id, is_available in positions
    }
    intervals = [
        (
            msg_id,
            min(
                [
                    END_OF_TIME,
                    *(t for other, t in deduplicated if other == taxi and t > ts),
                ]
            ),
        )
        for (taxi, ts), (msg_id, is_available) in deduplicated.items()
        if is_available
    ]
    assert collect_tuples(
        build_availability_intervals(df), "msg_id", "until"
    ) == sorted(intervals)
    assert build_availability_intervals(df.limit(0)).isEmpty()
    assert (
        sum(
            "msg_id" in columns
            for columns in get_shuffle_columns(build_availability_intervals(df))
        )
        == 1
    )


def test_event_burst_is_split_across_tasks(spark, town_zones):
    """One zone has many taxis and few requests, and another has few taxis and many requests."""
    rng, second = Random(2), 1_000_000
    steps = []
    for msg_id in range(1500):
        ts = rng.randrange(60 * second)
        event_time = datetime(2026, 1, 1, 0, rng.randrange(60))
        zone = 1 if msg_id % 50 else 2
        steps.append(
            (
                EventKind.POSITION,
                ts,
                msg_id,
                zone,
                ts + 40 * second,
                event_time,
                f"taxi {msg_id}",
            )
        )
    for msg_id in range(200):
        ts, zone = rng.randrange(60 * second), rng.choice([1, 2, 2])
        steps.append((EventKind.REQUEST, ts, msg_id, zone, 0, datetime(2026, 1, 1), ""))
    steps_df = local_table(spark, steps, STEP_SCHEMA)
    results_df = replay_dispatch(
        steps_df, town_zones, END_OF_TIME, slice_steps=(1, 450)
    )

    neighbours = [
        (0, EventKind.NEIGHBOUR, 0, 0, zone, 0, 0, "", other_zone)
        for zone, other_zones in collect_tuples(
            town_zones.search_orders, "zone_id", "other_zones"
        )
        for other_zone in other_zones
    ]
    sorted_steps = [
        (0, *step, 0) for step in sorted(steps, key=lambda step: (step[1], step[0]))
    ]
    single_pass = Dispatcher().decide(neighbours + sorted_steps, END_OF_TIME)
    assert collect_tuples(results_df, "msg_id", "value") == sorted(
        result[2:] for result in single_pass
    )
    assert len(set(collect_tuples(results_df, "slice"))) == 4


def test_holds_propagate_across_all_slices(spark, town_zones):
    """With one taxi position and a request per second, each slice's speculative result needs correcting."""
    second = 1_000_000
    steps = [(EventKind.POSITION, 0, 0, 99, END_OF_TIME, datetime(2026, 1, 1), "taxi")]
    steps += [
        (EventKind.REQUEST, n * second, n, 99, None, None, None) for n in range(300)
    ]
    steps_df = local_table(spark, steps, STEP_SCHEMA)
    results_df = replay_dispatch(steps_df, town_zones, END_OF_TIME, slice_steps=(1, 60))
    assert collect_tuples(results_df, "msg_id", "value") == [
        (n, None if n % 11 else 0) for n in range(300)
    ]


def test_dependent_slices_are_prepared_once_and_run_at_most_three_times(
    spark, town_zones, monkeypatch
):
    second = 1_000_000
    rows_read = spark.sparkContext.accumulator(0)
    attempted_slices = []
    original_attempt = sequential._SliceRunner.attempt

    def record_attempt(runner, slices):
        attempted_slices.extend(slices)
        original_attempt(runner, slices)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(sequential._SliceRunner, "attempt", record_attempt)
    steps = [(EventKind.POSITION, 0, 0, 99, END_OF_TIME, datetime(2026, 1, 1), "taxi")]
    steps += [
        (EventKind.REQUEST, n * second, n, 99, None, None, None) for n in range(359)
    ]
    steps_df = local_table(spark, steps, STEP_SCHEMA).mapInArrow(
        count_rows, STEP_SCHEMA
    )
    results_df = replay_dispatch(steps_df, town_zones, END_OF_TIME, slice_steps=(1, 60))
    assert collect_tuples(results_df, "msg_id", "value") == [
        (n, None if n % 11 else 0) for n in range(359)
    ]
    assert max(map(attempted_slices.count, attempted_slices)) == 3
    assert rows_read.value <= 3 * len(steps)


def test_taxis_remain_candidates_when_earlier_slices_hold_higher_ranked_taxis(
    spark, town_zones
):
    """Two replays share a scratch table, and the second must not read the first one's steps."""
    scratch = ScratchTable(spark, "slices")
    event_time = datetime(2026, 1, 1)
    for request_count in (24, 12):
        steps = [
            (EventKind.POSITION, -1, n, 99, END_OF_TIME, event_time, f"taxi {n:02}")
            for n in range(30)
        ]
        steps += [(EventKind.HOLD, 1000, n, None, None, None, None) for n in range(3)]
        steps += [
            (EventKind.REQUEST, n, n, 99, None, None, None)
            for n in range(request_count)
        ]
        steps_df = local_table(spark, steps, STEP_SCHEMA)
        results_df = replay_dispatch(steps_df, town_zones, END_OF_TIME, (1, 7), scratch)
        assert collect_tuples(results_df, "msg_id", "value") == [
            (n, n + 3) for n in range(request_count)
        ]
