"""Historical demand queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.demand import history, profiles
from kerbflow.plans.trips.curation import load_departures
from kerbflow.sources.catalog import load, load_zones


def zone_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and distinct taxis per zone and half-hour slot."""
    return history.count_trips_by_slot(load_departures(spark, data_dir))


def zone_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average daily trip count for each zone."""
    return history.compute_daily_rates(load_departures(spark, data_dir))


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled trip counts by weekday and hour, per zone and citywide."""
    zones = load_zones(spark, data_dir)
    return history.build_weekday_hour_grid(
        load_departures(spark, data_dir, zones), zones
    )


def peak_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether demand shows the expected evening peak and Friday noon dip."""
    return history.check_demand_patterns(load_departures(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five origin zones by trip count."""
    return history.get_busiest_zones(load_departures(spark, data_dir))


def hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand profile by local hour of day."""
    return profiles.build_hourly_profile(
        profiles.count_by_local_week_hour(load(spark, data_dir, "taxi_trips"))
    )


def demand_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and planned demand for every hour of the week, in local time."""
    return profiles.with_planned_demand(
        profiles.count_by_local_week_hour(load(spark, data_dir, "taxi_trips"))
    )
