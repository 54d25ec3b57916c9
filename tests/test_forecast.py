"""Tests for the feature job and demand model on six weeks of synthetic trips with daily seasonality."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from kerbflow.operators.frames import with_columns, local_table, union_by_name
from kerbflow.plans.forecast import model, queries
from kerbflow.plans.forecast.features import (
    FEATURES_LAYOUT,
    Period,
    build_features,
    read_features,
)
from kerbflow.plans.forecast.weather import get_or_create_weather_table
from kerbflow.plans.trips import curation
from kerbflow.plans.trips.curation import store_curated
from kerbflow.sinks.tables import ParquetTable
from kerbflow.sources.catalog import table_path
from tests import made_up
from tests.comparing import assert_tables_equal, collect_dicts, collect_tuples

PERIOD = Period(date(2014, 3, 28), date(2014, 5, 8))
QUICK_SEARCH = model.TuningConfig(iterations=5, depths=(1, 4))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = Random(8)
    start = int(datetime(2014, 3, 28, tzinfo=UTC).timestamp())
    trips = [
        made_up.make_trip(
            f"{slot}-{i}", [[-8.61, 41.17]], start_epoch=start + slot * 1800
        )
        for slot in range(len(PERIOD.slots))
        for i in range(rng.randrange(4) + (6 if 34 <= slot % 48 < 40 else 0))
    ]
    town = made_up.town()
    tables = {
        "taxi_trips": trips,
        **{name: town[name] for name in ("city_zones", "weather_hours")},
    }
    return made_up.write_dataset(tmp_path_factory.mktemp("rhythm"), tables)


@pytest.fixture(scope="module")
def features_path(spark, data_dir):
    zones_path = table_path(data_dir, "city_zones")
    readings_path = table_path(data_dir, "weather_hours")
    curated_path = store_curated(spark, data_dir)
    output_path = f"{data_dir}/features"
    build_features(
        spark,
        curated_path,
        zones_path,
        readings_path,
        f"{data_dir}/weather",
        output_path,
        PERIOD,
    )
    return output_path


@pytest.fixture(scope="module")
def trained(spark, data_dir, features_path):
    artifacts = model.ModelArtifacts(spark, f"{data_dir}/model")
    return artifacts, model.train_model(
        spark, features_path, artifacts.path, search=QUICK_SEARCH
    )


def test_features_are_partitioned_by_month(features_path):
    months = {path.name for path in Path(features_path).glob("year=2014/month=*")}
    assert months == {"month=3", "month=4", "month=5"}


def test_build_features_requires_curated_trips(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="curated"):
        build_features(
            spark, *(str(tmp_path / name) for name in ("curated", "z", "r", "w", "out"))
        )


def test_existing_weather_table_is_reused_without_source_readings(
    spark, town_dir, tmp_path
):
    weather_path = str(tmp_path / "weather")
    weather_df = get_or_create_weather_table(
        spark, table_path(town_dir, "weather_hours"), weather_path
    )
    assert_tables_equal(
        get_or_create_weather_table(spark, str(tmp_path / "absent"), weather_path),
        weather_df,
    )


def test_model_beats_weekly_lag_and_mean_baselines_on_holdout(trained):
    artifacts, predictions_df = trained
    zone, actual, baseline, predicted, depth = np.array(
        collect_tuples(predictions_df.drop("slot_start"))
    ).T
    assert len(actual) == 6 * 8 * 48 and set(depth) == {4}
    for score in collect_dicts(artifacts.scores.read()):
        zone_mask = (zone == score["zone_id"]) | (score["zone_id"] == 0)
        errors = (predicted - actual)[zone_mask]
        assert score["model_rmse"] == pytest.approx(np.sqrt(np.mean(errors**2)))
        assert score["model_mae"] == pytest.approx(np.abs(errors).mean())
        baseline_errors = (baseline - actual)[zone_mask]
        assert score["baseline_rmse"] == pytest.approx(
            np.sqrt(np.mean(baseline_errors**2))
        )
        if score["zone_id"] == 0:
            assert (
                score["improvement_pct"] > 15 and score["model_rmse"] < actual.std() / 2
            )


def test_reloaded_model_reproduces_predictions(spark, trained, features_path):
    artifacts, predictions_df = trained
    _, holdout_df = model.split_features(spark, features_path)
    columns = ("zone_id", "slot_start", "prediction")
    assert_tables_equal(
        artifacts.load().transform(holdout_df).select(*columns),
        predictions_df.select(*columns),
    )


def test_holdout_rows_do_not_leak_into_training(
    spark, trained, features_path, tmp_path
):
    features_df = ParquetTable(spark, features_path, FEATURES_LAYOUT).read()
    altered_table = ParquetTable(spark, str(tmp_path / "features"), FEATURES_LAYOUT)
    altered_table.overwrite(
        with_columns(features_df, trip_count="IF(month = 5, 99, trip_count)")
    )
    predictions_df = model.train_model(
        spark, altered_table.path, str(tmp_path / "model"), search=QUICK_SEARCH
    )
    assert_tables_equal(
        predictions_df.drop("trip_count"), trained[1].drop("trip_count")
    )


def test_feature_importances_are_ranked_and_sum_to_one(trained):
    ranking = collect_tuples(
        trained[0].importances.read(), "importance_rank", "feature", "importance"
    )
    ranks, names, importances = zip(*ranking, strict=True)
    assert ranks == tuple(range(1, 15)) and set(names) == set(model.INPUT_COLUMNS)
    assert sum(importances) == pytest.approx(1) and list(importances) == sorted(
        importances, reverse=True
    )


def test_forecast_uses_only_preceding_week(spark, data_dir, trained, features_path):
    midnight = datetime(2014, 5, 5)
    zones_path = table_path(data_dir, "city_zones")
    day = midnight.date()
    forecast = collect_dicts(
        model.forecast_day(spark, trained[0].path, features_path, zones_path, day)
    )
    history = collect_tuples(
        read_features(spark, features_path), "zone_id", "slot_start", "trip_count"
    )
    prior_week = {
        (z, ts): n
        for z, ts, n in history
        if midnight - timedelta(days=7) <= ts < midnight
    }
    assert len(forecast) == 6 * 48
    for row in forecast:
        zone, slot = row["zone_id"], row["slot_start"]
        assert row["demand_lag_1d"] == prior_week[zone, slot - timedelta(days=1)]
        assert row["demand_lag_7d"] == prior_week[zone, slot - timedelta(days=7)]
        assert (
            row["rolling_7d_mean"]
            == sum(n for (z, _), n in prior_week.items() if z == zone) / 336
        )
    total = sum(row["predicted_demand"] for row in forecast)
    assert total == pytest.approx(sum(prior_week.values()) / 7, rel=0.2)


def test_forecast_rows_matches_forecast_day(spark, data_dir, trained, features_path):
    paths = trained[0].path, features_path, table_path(data_dir, "city_zones")
    daily_df = union_by_name(
        model.forecast_day(spark, *paths, date(2014, 5, day)) for day in (2, 12)
    )
    requests_df = daily_df.selectExpr(
        "zone_id",
        "slot_start + INTERVAL 29 MINUTES AS at",
        "predicted_demand AS expected",
    )
    invalid_rows = [(404, datetime(2014, 5, 2), None), (1, None, None)]
    requests_df = requests_df.union(
        local_table(
            spark, invalid_rows, "zone_id BIGINT, at TIMESTAMP, expected DOUBLE"
        )
    )
    rows = collect_dicts(model.forecast_rows(requests_df, *paths))
    assert len(rows) == 2 * 6 * 48 + 2
    assert [row["predicted_demand"] for row in rows] == [
        row["expected"] for row in rows
    ]


def test_production_tuning_config_learns_daily_seasonality(
    spark, features_path, tmp_path
):
    predictions_df = model.train_model(spark, features_path, str(tmp_path))
    artifacts = model.ModelArtifacts(spark, str(tmp_path))
    assert artifacts.load().stages[-1].getNumTrees == 50
    assert predictions_df.first().max_depth in (5, 7)
    assert (
        dict(
            collect_tuples(artifacts.importances.read(), "feature", "importance_rank")
        )["hour_of_day"]
        <= 5
    )
    assert artifacts.scores.read().filter("zone_id = 0").first().improvement_pct > 0


def test_queries_on_same_data_dir_share_one_model(spark, town_dir, monkeypatch):
    train_spy = Mock(
        side_effect=partial(
            model.train_model, search=model.TuningConfig(2, depths=(2,))
        )
    )
    monkeypatch.setattr(model, "train_model", train_spy)
    scores = collect_tuples(
        queries.demand_model_scores(spark, town_dir), "zone_id", "slots"
    )
    assert scores[0] == (0, 6 * 61 * 48) and len(scores) == 7
    assert queries.demand_feature_importance(spark, town_dir).count() == 14
    forecast = collect_dicts(queries.demand_forecast_score(spark, town_dir))
    assert {row["slot_start"].date() for row in forecast} == {date(2014, 7, 1)}
    for row in collect_dicts(queries.departure_forecasts(spark, town_dir)):
        assert (row["predicted_demand"] is None) != bool(row["zone_id"] and row["at"])
    assert len(forecast) == 6 * 48 and train_spy.call_count == 1


@pytest.fixture
def curations(spark, tmp_path, monkeypatch):
    """Return a spy that counts curation passes over the raw trips, starting with no trained model."""
    train = partial(model.train_model, search=model.TuningConfig(1, depths=(1,)))
    monkeypatch.setattr(model, "train_model", train)
    monkeypatch.setattr(
        queries, "application_folder", lambda *_: str(tmp_path / "model")
    )
    monkeypatch.setattr(
        curation, "located_trips", Mock(side_effect=curation.located_trips)
    )
    return curation.located_trips


def test_training_and_forecasting_curate_trips_once(spark, town_dir, curations):
    assert queries.demand_forecast_score(spark, town_dir).count() == 6 * 48
    assert curations.call_count == 1


def test_departure_forecasts_and_training_share_curated_trips(
    spark, town_dir, curations
):
    forecasts_df = queries.departure_forecasts(spark, town_dir).drop("predicted_demand")
    assert curations.call_count == 1
    trips_df = curation.load_departures(spark, town_dir)
    assert collect_tuples(forecasts_df) == collect_tuples(
        trips_df, "trip_id", "origin_zone", "event_time"
    )


def test_forecast_requires_trained_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train one first"):
        model.forecast_day(spark, str(tmp_path), "features", "zones", date(2014, 7, 1))
