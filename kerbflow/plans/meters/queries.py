"""Taximeter queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.statistics import profile_columns
from kerbflow.plans.meters import rides, summaries
from kerbflow.sources.catalog import load, table_path
from kerbflow.workspace import make_unique_path

NUMERIC_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "tip_amount")


def meter_trips_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid taximeter rides onto the city grid, with an ``on_land`` flag."""
    records_path = table_path(data_dir, "meter_trips")
    return rides.project_rides(
        spark, records_path, make_unique_path(spark, "projected-rides")
    )


def meter_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taximeter records by month and data quality outcome."""
    return rides.count_quality_outcomes(load(spark, data_dir, "meter_trips"))


def meter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the raw taximeter records."""
    return profile_columns(load(spark, data_dir, "meter_trips"), NUMERIC_COLUMNS)


def cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taximeter rides by grid cell, weekday and hour, with mean distance and fare."""
    records_path = table_path(data_dir, "meter_trips")
    zones_path = table_path(data_dir, "city_zones")
    return summaries.publish_cell_demand(
        spark, records_path, zones_path, make_unique_path(spark, "cell-demand")
    )


def fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare percentiles for each pickup location."""
    return summaries.estimate_fare_quantiles(
        rides.filter_valid_rides(load(spark, data_dir, "meter_trips"))
    )
