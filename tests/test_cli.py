"""End-to-end tests for running jobs through the CLI."""

from __future__ import annotations

import pytest

from kerbflow import cli
from kerbflow.plans.kpis.publishing import hourly_table
from kerbflow.sources.catalog import SCHEMAS, table_path
from tests.comparing import collect_tuples

FIRST_MINUTE = "--since 2026-03-06T00:00:00 --until 2026-03-06T00:00:59"


@pytest.fixture
def run(spark, town_dir, tmp_path):
    paths = {table: table_path(town_dir, table) for table in SCHEMAS}
    return lambda command: cli.main(
        command.format(data=town_dir, out=tmp_path, **paths).split()
    )


def test_every_job_prints_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert "usage: kerbflow" in capsys.readouterr().out


def test_vehicles_command_lists_stored_positions(spark, run, tmp_path):
    assert (
        run("store-positions --positions {position_messages} --store {out}/store") == 0
    )
    command = f"vehicles --store {{out}}/store {FIRST_MINUTE} --zone-ids 7 9 --output {{out}}/list"
    assert run(command) == run(f"{command} --replace") == 0
    rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/list"), "zone_id", "event_time"
    )
    assert {zone for zone, _ in rows} == {7, 9}
    assert {(time.hour, time.minute) for _, time in rows} == {(0, 0)}


def test_dashboards_read_streaming_demand_table(spark, run, town_dir, tmp_path):
    input_args = "--positions {position_messages} --requests {request_messages}"
    assert (
        run(f"demand {input_args} --output {{out}} --checkpoint {{out}}/progress") == 0
    )
    query_args = f"{FIRST_MINUTE} --zone-ids 7 9 --output {{out}}/list"
    assert run(f"demand-windows --demand {{out}}/demand {query_args}") == 0
    rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/list"), "zone_id", "window_start"
    )
    assert [(zone, time.second) for zone, time in rows] == [
        (7, 0),
        (7, 30),
        (9, 0),
        (9, 30),
    ]

    path_args = "--demand {out}/demand --zones {city_zones} --output {out}/panels"
    assert run(f"demand-panels {path_args} --now 2026-03-06T00:00:45") == 0
    panel_rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/panels/pressure"), "zone_id", "window_start"
    )
    assert set(rows[1::2]) < set(panel_rows)
    assert spark.read.parquet(f"{tmp_path}/panels/top_zones").count() == 3
    assert run(f"demand-windows --demand {{out}}/absent {FIRST_MINUTE}") == 1


def test_query_command_writes_result(spark, run, tmp_path):
    assert run("query --name zones_load --data {data} --output {out}/zones") == 0
    assert spark.read.parquet(f"{tmp_path}/zones").count() == 6


def test_failures_log_error_and_return_nonzero_exit_code(run, caplog):
    assert (
        run("curate --trips {out}/absent --zones {city_zones} --output {out}/curated")
        == 1
    )
    assert run("privacy --positions {position_messages} --zones {city_zones}") == 1
    assert "no table at" in caplog.text and "are no zone centre" in caplog.text
