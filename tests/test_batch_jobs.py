"""Tests for batch job inputs, outputs and data quality checks."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbflow.definitions import build_query_sql
from kerbflow.errors import DataQualityError
from kerbflow.operators.frames import with_columns
from kerbflow.plans.chain import run_batch_chain
from kerbflow.plans.demand.profiles import count_by_local_week_hour
from kerbflow.plans.kpis import publishing
from kerbflow.plans.messages.parsing import load_positions
from kerbflow.plans.serving import audits
from kerbflow.plans.trips import audits as trip_audits
from kerbflow.plans.trips.curation import (
    curate_trips,
    deduplicate_trips,
    read_curated,
    store_curated,
)
from kerbflow.plans.trips.paths import resample_pings
from kerbflow.plans.trips.scoring import score_submissions
from kerbflow.sinks.keyed import ConnectorTable
from kerbflow.sources.catalog import read_input, table_path
from tests import made_up
from tests.comparing import assert_tables_equal, run_sql, collect_tuples
from tests.made_up import make_trip

IN_TOWN = [[-8.61, 41.17]]
BEYOND_FRAME = [[-8.9, 41.11]]
IN_NO_ZONE = [[-8.592, 41.11]]


@pytest.fixture
def write_trips(tmp_path):
    return lambda rows: made_up.write_table(
        tmp_path / f"{len(rows)}.parquet", "taxi_trips", rows
    )


@pytest.fixture(scope="module")
def curated_path(spark, town_dir):
    return store_curated(spark, town_dir)


def write_csv(data_dir: Path, table: str, rows: list[tuple]) -> str:
    path = data_dir / f"{table}.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        header = [column.upper() for column in made_up.TABLE_SCHEMAS[table]]
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([header, *rows])
    return str(path)


def as_csv_cell(value):
    """Normalize a value for trip CSVs, which have one line per row and use empty cells for null."""
    return (value.replace("\n", " ") or None) if isinstance(value, str) else value


def test_csv_and_parquet_inputs_give_same_results(spark, tmp_path):
    tables = {
        table: [tuple(map(as_csv_cell, row)) for row in made_up.town()[table]]
        for table in ("taxi_trips", "city_zones", "trip_estimates")
    }
    parquet_dir = made_up.write_dataset(tmp_path, tables)
    trips_csv, zones_csv, estimates_csv = (
        write_csv(tmp_path, *table) for table in tables.items()
    )
    curated_df = curate_trips(spark, trips_csv, zones_csv, str(tmp_path / "curated"))
    assert_tables_equal(
        curated_df, run_sql(build_query_sql("trips_curate"), parquet_dir)
    )
    assert (tmp_path / "curated" / "year_month=2014-01").is_dir()
    scores_df = score_submissions(spark, estimates_csv, trips_csv)
    assert_tables_equal(
        scores_df, run_sql(build_query_sql("estimate_scores"), parquet_dir)
    )


def test_quality_gate_warns_and_preserves_table_on_failure(
    spark, town_dir, write_trips, tmp_path, caplog
):
    zones_path = table_path(town_dir, "city_zones")
    output_path = str(tmp_path / "curated")
    polylines = [IN_TOWN] * 5 + [BEYOND_FRAME] * 2 + [IN_NO_ZONE] * 4
    rows = [make_trip(str(index), points) for index, points in enumerate(polylines)]
    curate_trips(spark, write_trips(rows[:10]), zones_path, output_path)
    assert "20.0% of origin points were clamped" in caplog.text
    with pytest.raises(DataQualityError, match="36.4% of origin points lie in no zone"):
        curate_trips(spark, write_trips(rows), zones_path, output_path)
    assert read_curated(spark, output_path).count() == 10


def test_batch_chain_is_idempotent(spark, town_dir, tmp_path):
    expected = run_sql(build_query_sql("batch_chain_run"), town_dir)
    for _ in range(2):
        assert_tables_equal(run_batch_chain(spark, town_dir, str(tmp_path)), expected)
    weekly_table = publishing.weekly_table(spark, str(tmp_path / "weekly_kpis"))
    assert_tables_equal(
        weekly_table.read(), run_sql(build_query_sql("kpi_weekly"), town_dir)
    )


def test_quality_gate_failure_aborts_batch_chain(spark, tmp_path):
    tables = {
        "city_zones": made_up.ZONES,
        "taxi_trips": [make_trip("lost", IN_NO_ZONE)],
    }
    with pytest.raises(DataQualityError):
        run_batch_chain(
            spark, made_up.write_dataset(tmp_path, tables), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_kpis_fall_back_to_files_when_table_writes_fail(
    spark, town_dir, curated_path, tmp_path
):
    failing_table = ConnectorTable(spark, "absent.connector", {})
    weekly_df, hourly_df = publishing.publish_kpis(
        spark,
        curated_path,
        weekly=failing_table,
        hourly=failing_table,
        fallback_path=str(tmp_path),
    )
    assert_tables_equal(weekly_df, run_sql(build_query_sql("kpi_weekly"), town_dir))
    assert_tables_equal(
        hourly_df, run_sql(build_query_sql("kpi_hourly_rollup"), town_dir)
    )
    assert len(list(tmp_path.glob("weekly/kpi_name=*"))) == 4


def test_incremental_refresh_overwrites_only_weeks_with_new_trips(
    spark, town_dir, curated_path, tmp_path
):
    curated_df = read_curated(spark, curated_path)
    table = publishing.hourly_table(spark, str(tmp_path / "hourly"), with_runs=True)
    publishing.refresh_weeks(
        curated_df.filter("year(event_time) < 2014"), table, run_id=1
    )
    publishing.refresh_weeks(curated_df, table, run_id=2, since=date(2014, 1, 1))
    stored_df = table.read()
    assert_tables_equal(
        stored_df.drop("written_by_run"),
        run_sql(build_query_sql("kpi_hourly_rollup"), town_dir),
    )
    runs_df = stored_df.selectExpr(
        "written_by_run", "week_start >= DATE '2013-12-30'"
    ).distinct()
    assert collect_tuples(runs_df) == [(1, False), (2, True)]


def test_ping_count_uses_duration_then_falls_back_to_distance(spark, write_trips):
    rows = [
        make_trip(trip_id, [[-8.6, 41.15], [-8.6, 41.16]])
        for trip_id in ("both", "km", "neither")
    ]
    trips_df = with_columns(
        deduplicate_trips(read_input(spark, "taxi_trips", write_trips(rows))),
        duration_sec="IF(trip_id = 'both', 90, 0)",
        distance_km="IF(trip_id = 'neither', NULL, 5)",
    )
    counts_df = resample_pings(trips_df).groupBy("trip_id").count()
    assert collect_tuples(counts_df) == [("both", 7), ("km", 49), ("neither", 15)]


def test_resample_pings_handles_long_stationary_and_invalid_trips(spark, tmp_path):
    zigzag_path = [[-8.69 + n / 5000, 41.15 + n % 3 / 9000] for n in range(900)]
    point_a, point_b = [-8.6, 41.15], [-8.6, 41.16]
    rows = [
        make_trip(f"{count} points", zigzag_path[:count])
        for count in (0, 1, 2, 257, 258, 900)
    ]
    rows += [
        make_trip("to and fro", [point_a, point_b] * 600),
        make_trip("standing", [point_a] * 3),
    ]
    rows += [
        make_trip(
            "halting", [point_a] * 300 + [point_b] * 2 + [point_a] * 3, taxi_id=None
        )
    ] * 2
    rows += [
        make_trip("beyond the frame", [[-9, 42], [-10, 43]]),
        make_trip("no path", None),
    ]
    rows += [make_trip("no time", [point_a, point_b], start_epoch=None)]
    data_dir = made_up.write_dataset(tmp_path, made_up.town() | {"taxi_trips": rows})
    raw_df = read_input(spark, "taxi_trips", table_path(data_dir, "taxi_trips"))
    assert_tables_equal(
        resample_pings(deduplicate_trips(raw_df)),
        run_sql(build_query_sql("trips_to_pings"), data_dir),
    )
    assert resample_pings(deduplicate_trips(raw_df.limit(0))).isEmpty()


def test_local_hour_counts_respect_time_zone_and_require_timestamps(spark, write_trips):
    # Sunday 30 March 2014, one second before and at the start of daylight saving time in Europe.
    rows = [
        make_trip("t", IN_TOWN, start_epoch=epoch)
        for epoch in (1_396_141_199, 1_396_141_200, None)
    ]
    raw_df = read_input(spark, "taxi_trips", write_trips(rows))
    assert collect_tuples(count_by_local_week_hour(raw_df).filter("trips > 0")) == [
        (6, 0, 1),
        (6, 2, 1),
    ]
    assert collect_tuples(
        count_by_local_week_hour(raw_df, "America/Lima").filter("trips > 0")
    ) == [(5, 19, 1), (5, 20, 1)]
    with pytest.raises(DataQualityError):
        count_by_local_week_hour(raw_df.filter("start_epoch IS NULL"))


def test_pseudonyms_are_evenly_distributed_and_depend_on_salt(spark):
    raw_df = spark.range(6001).selectExpr("string(nullif(id div 2, 3000)) AS taxi_id")
    registry = collect_tuples(trip_audits.build_fleet_registry(raw_df))
    fleet_ids = {fleet_id for _, _, fleet_id in registry}
    assert len(registry) == 3000 and {row_count for _, row_count, _ in registry} == {2}
    assert len(fleet_ids) > 2100 and fleet_ids <= set(range(1, 5001))
    assert set(
        collect_tuples(trip_audits.build_fleet_registry(raw_df.filter("taxi_id < 9")))
    ) < set(registry)
    assert (
        len(
            set(collect_tuples(trip_audits.build_fleet_registry(raw_df, salt="other")))
            & set(registry)
        )
        < 10
    )


def test_privacy_audit_reports_counts_and_pass_status(spark, town_dir, town_zones):
    positions_df = load_positions(spark, town_dir)
    audit = audits.audit_privacy(positions_df, town_zones)
    assert (audit.checked, audit.leaking) == (positions_df.count(), audit.leaks.count())
    compliant_df = positions_df.join(audit.leaks, "msg_id", "anti")
    assert not audit.passed and audits.audit_privacy(compliant_df, town_zones).passed
