"""Zone queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.zones import clean_zones
from kerbflow.plans.messages.parsing import GPS_FORMAT
from kerbflow.plans.trips.curation import load_curated, located_trips
from kerbflow.plans.zones import coverage
from kerbflow.plans.zones.profile import profile_zones
from kerbflow.sources.catalog import load, load_zones


def zones_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid zones as cleaned bounding boxes with centres."""
    return clean_zones(load(spark, data_dir, "city_zones"))


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's population, area, density, POI count and attractiveness."""
    residents = load(spark, data_dir, "zone_residents")
    pois = load(spark, data_dir, "points_of_interest")
    return profile_zones(load_zones(spark, data_dir), residents, pois)


def zone_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank other zones by distance from each zone, the order dispatch searches for idle taxis."""
    return load_zones(spark, data_dir).proximity


def zone_assignment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's origin zone under every policy for resolving overlaps and gaps."""
    trips = located_trips(load(spark, data_dir, "taxi_trips"))
    return coverage.assign_origin_zones(trips, load_zones(spark, data_dir))


def spatial_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure zone coverage of trip endpoints and GPS pings."""
    trips = located_trips(load(spark, data_dir, "taxi_trips"))
    pings = GPS_FORMAT.accepted(load(spark, data_dir, "gps_messages"))
    return coverage.compute_point_coverage(trips, pings, load_zones(spark, data_dir))


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which zones the curated trips cover, with taxi and active week counts."""
    zones = load_zones(spark, data_dir)
    return coverage.summarize_zone_activity(load_curated(spark, data_dir, zones), zones)
