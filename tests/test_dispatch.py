"""Tests that skewed ticks and long zone lists change the batched dispatch plan, not its matches."""

from __future__ import annotations

import pytest

from kerbflow.definitions import build_query_sql
from kerbflow.operators import ordering
from kerbflow.operators.frames import with_columns, local_table
from kerbflow.operators.zones import ZoneMap, clean_zones
from kerbflow.plans.dispatch import batched
from kerbflow.plans.messages.parsing import load_positions, load_requests
from kerbflow.session import setting
from kerbflow.sources.catalog import SCHEMAS
from kerbflow.workspace import checkpoint
from tests.comparing import (
    assert_tables_equal,
    run_sql,
    get_shuffle_columns,
    collect_tuples,
)


@pytest.fixture(scope="module")
def logs(spark, town_dir):
    return load_positions(spark, town_dir), load_requests(spark, town_dir)


def test_match_in_zone_handles_skewed_ticks(logs, town_dir):
    matches_df = batched.match_in_zone(*logs, requests_per_task=10)
    assert_tables_equal(
        matches_df, run_sql(build_query_sql("match_same_zone"), town_dir)
    )


def test_match_across_zones_handles_skewed_ticks(logs, town_dir, town_zones):
    matches_df = batched.match_across_zones(*logs, town_zones, requests_per_task=10)
    assert_tables_equal(
        matches_df, run_sql(build_query_sql("match_with_fallback"), town_dir)
    )


def test_match_across_zones_handles_multi_pass_search(
    logs, town_dir, town_zones, monkeypatch
):
    monkeypatch.setattr(batched, "STEPS_PER_PASS", 2)
    matches_df = batched.match_across_zones(
        *logs, ZoneMap(town_zones.frame, inline_limit=2)
    )
    assert_tables_equal(
        matches_df, run_sql(build_query_sql("match_with_fallback"), town_dir)
    )


@pytest.mark.parametrize(
    ("requests_per_task", "stays_crowded"), [(3, False), (2, True)]
)
def test_excess_requests_in_skewed_tick_are_pruned_by_count(
    spark, monkeypatch, requests_per_task, stays_crowded
):
    zone_rows = [
        (zone, None, lon, lon + 1, 0, 1) for zone, lon in [(1, 0), (2, 1), (3, 3)]
    ]
    zones = ZoneMap(clean_zones(local_table(spark, zone_rows, SCHEMAS["city_zones"])))
    taxis = [("a", 1), ("b", 2), ("c", 2), ("d", 3)]
    positions_df = with_columns(
        local_table(spark, taxis, "taxi_id STRING, zone_id BIGINT"),
        msg_id="0L",
        event_time="timestamp_millis(0)",
        status="'available'",
        lon="0D",
        lat="0D",
    )
    requests = [(f"west{n}", 1, 10 * n) for n in range(40)] + [
        ("east0", 3, 5),
        ("east1", 3, 15),
    ]
    requests_df = with_columns(
        local_table(
            spark, requests, "trip_id STRING, origin_zone BIGINT, msg_id BIGINT"
        ),
        requested_at="timestamp_millis(msg_id)",
    )
    calls, original_queue_up = [], batched._queue_up

    def spy_queue_up(df, zone_by_rank, split):
        calls.append((df.filter("trip_id IS NOT NULL").count(), split))
        return original_queue_up(df, zone_by_rank, split)

    monkeypatch.setattr(batched, "_queue_up", spy_queue_up)
    matches_df = batched.match_across_zones(
        positions_df, requests_df, zones, requests_per_task
    )
    actual = collect_tuples(matches_df, "trip_id", "taxi_id", "fallback_rank")
    assert calls == [(42, True), (3, stays_crowded)] and len(actual) == 42
    expected = [
        ("east0", "d", 0),
        ("east1", "c", 1),
        ("west0", "a", 0),
        ("west1", "b", 1),
    ]
    assert [match for match in actual if match[1:] != (None, None)] == expected


def create_dispatch_inputs(spark, taxis, requests):
    """Build position and request DataFrames from (id, zone, second) rows; taxis add a status."""
    time_expr = "timestamp_seconds(msg_id)"
    taxis = local_table(
        spark, taxis, "taxi_id STRING, zone_id LONG, msg_id LONG, status STRING"
    )
    requests = local_table(
        spark, requests, "trip_id STRING, origin_zone LONG, msg_id LONG"
    )
    return with_columns(taxis, event_time=time_expr, lon="0D", lat="0D"), with_columns(
        requests, requested_at=time_expr
    )


def test_slot_numbering_does_not_reshuffle_requests(logs, town_zones, monkeypatch):
    shuffles = []

    def spy_checkpoint(df):
        shuffles.extend(get_shuffle_columns(df))
        return checkpoint(df)

    monkeypatch.setattr(batched, "checkpoint", spy_checkpoint)
    with setting(logs[0].sparkSession, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        batched.match_across_zones(*logs, town_zones)
    assert not any("trip_id" in columns for columns in shuffles)


def test_availability_intervals_shuffle_only_required_columns(logs):
    *_, tick_shuffle_cols, taxi_shuffle_cols = get_shuffle_columns(
        batched._build_availability_intervals(logs[0])
    )
    assert taxi_shuffle_cols == {"taxi_id", "event_time", "zone_id", "lon", "lat"}
    assert tick_shuffle_cols == taxi_shuffle_cols | {"tick", "msg_id"}


@pytest.mark.parametrize(("rows_per_task", "is_crowded"), [(5000, False), (1200, True)])
def test_ranking_uses_range_partitioning_only_for_skewed_ticks(
    spark, monkeypatch, rows_per_task, is_crowded
):
    taxis = [(f"{n:04}", 1, 0, "available") for n in range(2000)]
    requests = [(f"{n:04}", 1, 1) for n in range(1100)]
    partitioned_row_counts = []
    original_in_ranges = ordering.in_ranges

    def spy_in_ranges(df, order):
        partitioned_row_counts.append(df.count())
        return original_in_ranges(df, order)

    monkeypatch.setattr(ordering, "in_ranges", spy_in_ranges)
    matches_df = batched.match_in_zone(
        *create_dispatch_inputs(spark, taxis, requests), rows_per_task
    )
    assert collect_tuples(matches_df, "trip_id", "taxi_id") == [
        (row[0], row[0]) for row in requests
    ]
    assert sum(partitioned_row_counts) == len(taxis) * is_crowded


def test_handles_nulls_duplicates_and_empty_inputs(spark, town_zones):
    taxis = [("a", 1, 0, "AVAILABLE")] * 2 + [
        ("b", 2, 1, "available"),
        ("c", 2, 2, "available"),
    ]
    taxis += [("lost", 1, 0, "available"), ("lost", None, 10, "available")]
    taxis += [("mute", 1, 0, "available"), ("mute", 1, 10, None)]
    requests = [("near", 1, 20)] * 2 + [(None, 1, 21), ("far", 1, 22), ("late", 1, 23)]
    requests += [("nowhere", None, 20)]
    positions_df, requests_df = create_dispatch_inputs(spark, taxis, requests)
    matches_df = batched.match_across_zones(positions_df, requests_df, town_zones)
    expected = [("far", "c"), ("late", None), ("near", "a"), ("nowhere", None)]
    assert collect_tuples(matches_df, "trip_id", "taxi_id") == expected
    assert batched.match_across_zones(
        positions_df.limit(0), requests_df.limit(0), town_zones
    ).isEmpty()
