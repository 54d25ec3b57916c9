"""Demand forecast queries over a data directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.forecast import features, model
from kerbflow.plans.forecast.scores import evaluate_baseline
from kerbflow.plans.forecast.weather import (
    classify_weather,
    get_or_create_weather_table,
)
from kerbflow.plans.trips.curation import load_departures, read_curated, store_curated
from kerbflow.sources.catalog import load, load_zones, table_path
from kerbflow.sources.files import compute_fingerprint
from kerbflow.workspace import application_folder, make_unique_path

_MODEL_INPUT_TABLES = ("taxi_trips", "city_zones", "weather_hours")


def _store_features(
    spark: SparkSession, data_dir: str, curated_path: str | None = None
) -> str:
    output_dir = make_unique_path(spark, "features")
    features.build_features(
        spark,
        curated_path=curated_path or store_curated(spark, data_dir),
        zones_path=table_path(data_dir, "city_zones"),
        readings_path=table_path(data_dir, "weather_hours"),
        weather_path=f"{output_dir}/weather",
        output_path=f"{output_dir}/features",
    )
    return f"{output_dir}/features"


def _locate_model_artifacts(spark: SparkSession, data_dir: str) -> model.ModelArtifacts:
    """Locate this application's model artifacts, keyed by the current input files' fingerprint."""
    fingerprint = compute_fingerprint(
        spark, [table_path(data_dir, table) for table in _MODEL_INPUT_TABLES]
    )
    return model.ModelArtifacts(
        spark, application_folder(spark, f"demand-model-{fingerprint}")
    )


def _get_or_train_model(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> model.ModelArtifacts:
    """Return the artifacts saved by :func:`demand_model_train`, training first if there are none.

    Pass ``features_path`` if the features are already materialized, to avoid rereading the trips.
    """
    artifacts = _locate_model_artifacts(spark, data_dir)
    if not artifacts.is_saved():
        model.train_model(
            spark, features_path or _store_features(spark, data_dir), artifacts.path
        )
    return artifacts


def weather_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the hourly weather dimension with its rain flag and temperature bucket."""
    readings_path = table_path(data_dir, "weather_hours")
    return get_or_create_weather_table(
        spark, readings_path, make_unique_path(spark, "weather")
    )


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize trip counts per zone and half hour with calendar, weather and lag features."""
    return features.read_features(spark, _store_features(spark, data_dir))


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each month of the materialized feature table for completeness."""
    zones = load_zones(spark, data_dir)
    weather = load(spark, data_dir, "weather_hours")
    return features.check_monthly_completeness(
        demand_features(spark, data_dir), zones, weather
    )


def naive_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seasonal naive baseline (last week's demand) on the holdout set."""
    zones = load_zones(spark, data_dir)
    weather = classify_weather(load(spark, data_dir, "weather_hours"))
    features_df = features.compute_features(
        load_departures(spark, data_dir, zones), zones, weather
    )
    return evaluate_baseline(
        features_df.filter(f"slot_start >= DATE '{model.HOLDOUT_START}'")
    )


def demand_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the demand model, and return its predictions for the holdout set."""
    artifacts = _locate_model_artifacts(spark, data_dir)
    return model.train_model(spark, _store_features(spark, data_dir), artifacts.path)


def demand_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-zone and overall metrics for the saved model and the seasonal naive baseline."""
    return _get_or_train_model(spark, data_dir).scores.read()


def demand_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's features, ranked by importance."""
    return _get_or_train_model(spark, data_dir).importances.read()


def demand_forecast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's forecast for the day after the history period ends."""
    features_path = _store_features(spark, data_dir)
    return model.forecast_day(
        spark,
        model_path=_get_or_train_model(spark, data_dir, features_path).path,
        features_path=features_path,
        zones_path=table_path(data_dir, "city_zones"),
        day=features.HISTORY_PERIOD.last_day + timedelta(days=1),
    )


def departure_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's demand forecast for each trip's origin zone and departure time."""
    curated_path = store_curated(spark, data_dir)
    features_path = _store_features(spark, data_dir, curated_path)
    trips = read_curated(spark, curated_path)
    return model.forecast_rows(
        trips.selectExpr("trip_id", "origin_zone AS zone_id", "event_time AS at"),
        model_path=_get_or_train_model(spark, data_dir, features_path).path,
        features_path=features_path,
        zones_path=table_path(data_dir, "city_zones"),
    )
