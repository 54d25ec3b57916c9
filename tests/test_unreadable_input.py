"""Test that unreadable input raises rather than yielding an empty table. Corruption is simulated."""

from __future__ import annotations

from pathlib import Path

import pytest

from kerbflow.errors import DataQualityError
from kerbflow.plans.forecast.features import build_features
from kerbflow.plans.kpis.publishing import hourly_table, publish_kpis, weekly_table
from kerbflow.plans.roads.mapping import map_trips
from kerbflow.plans.roads.network import RoadNetwork
from kerbflow.sources.catalog import read_input, table_path
from tests import made_up
from tests.comparing import collect_tuples

UNREADABLE_INPUT_ERRORS = (FileNotFoundError, DataQualityError)


@pytest.fixture(scope="module")
def damaged(tmp_path_factory, town_dir):
    """Return trip table paths that are missing, incomplete, corrupt or have the wrong schema."""
    base_dir = tmp_path_factory.mktemp("damaged")
    (base_dir / "empty").mkdir()
    (base_dir / "begun/_temporary").mkdir(parents=True)
    (base_dir / "half/_temporary").mkdir(parents=True)
    made_up.write_table(
        base_dir / "half/0.parquet", "taxi_trips", [made_up.make_trip("t", [[1, 2]])]
    )
    (base_dir / "garbage.parquet").write_text("not Parquet at all")
    (base_dir / "narrow.csv").write_text("id,name\n1,a\n")
    names = ("absent", "empty", "begun", "half", "garbage.parquet", "narrow.csv")
    return [
        *(str(base_dir / name) for name in names),
        table_path(town_dir, "meter_trips"),
    ]


def test_read_input_rejects_unreadable_tables(spark, damaged):
    for path in damaged:
        with pytest.raises(UNREADABLE_INPUT_ERRORS):
            read_input(spark, "taxi_trips", path)


def test_map_trips_falls_back_and_preserves_output_on_failure(
    spark, town_dir, damaged, tmp_path
):
    nodes_path, edges_path, trips_path, zones_path = (
        table_path(town_dir, name)
        for name in ("road_nodes", "road_edges", "taxi_trips", "city_zones")
    )
    valid_bytes = Path(trips_path).read_bytes()
    corrupt_path = tmp_path / "sound-footer.parquet"
    corrupt_path.write_bytes(valid_bytes[:4] + b"\xff" * 2000 + valid_bytes[2004:])
    bad_paths = ["nowhere://bucket/trips", *damaged, str(corrupt_path)]
    roads = RoadNetwork.read(spark, nodes_path, edges_path)
    output = str(tmp_path / "mapped")
    mapped = collect_tuples(
        map_trips(spark, [*bad_paths, trips_path], roads, zones_path, output), "trip_id"
    )
    with pytest.raises(FileNotFoundError):
        map_trips(spark, bad_paths, roads, zones_path, output)
    assert mapped and collect_tuples(spark.read.parquet(output), "trip_id") == mapped


def test_downstream_jobs_require_a_complete_curated_table(
    spark, town_dir, damaged, tmp_path
):
    raw_path = table_path(town_dir, "taxi_trips")
    wrong_schema_path = str(tmp_path / "foreign")
    spark.read.parquet(raw_path).write.parquet(wrong_schema_path)
    inputs = table_path(town_dir, "city_zones"), table_path(town_dir, "weather_hours")
    output = tmp_path / "out"
    kpi_tables = weekly_table(spark, f"{output}/weekly"), hourly_table(
        spark, f"{output}/hourly"
    )
    for path in (*damaged, raw_path, wrong_schema_path):
        with pytest.raises(UNREADABLE_INPUT_ERRORS):
            build_features(
                spark, path, *inputs, f"{output}/weather", f"{output}/features"
            )
        with pytest.raises(UNREADABLE_INPUT_ERRORS):
            publish_kpis(spark, path, *kpi_tables)
    assert not output.exists()
