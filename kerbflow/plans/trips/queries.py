"""Trip queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.ordering import with_row_number
from kerbflow.operators.sampling import hash_sample
from kerbflow.plans.trips import audits, paths, pricing, scoring
from kerbflow.plans.trips.curation import (
    DEFAULT_QUALITY_GATE,
    curate_trips,
    deduplicate_trips,
    load_curated,
    load_departures,
    located_trips,
)
from kerbflow.sources.catalog import load, load_zones, table_path
from kerbflow.workspace import make_unique_path


def trips_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated trip table: clean, deduplicate, map to the city and assign zones."""
    trips_path = table_path(data_dir, "taxi_trips")
    zones_path = table_path(data_dir, "city_zones")
    return curate_trips(
        spark, trips_path, zones_path, make_unique_path(spark, "curated-trips")
    )


def trips_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clamped and unzoned trip endpoints and report the quality gate result."""
    return DEFAULT_QUALITY_GATE.audit(load_curated(spark, data_dir))


def trips_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trip rows by cleaning outcome: kept, or the reason they were dropped."""
    return audits.count_cleaning_outcomes(load(spark, data_dir, "taxi_trips"))


def fleet_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stable pseudonym for each taxi."""
    return audits.build_fleet_registry(load(spark, data_dir, "taxi_trips"))


def call_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of dispatched, taxi stand and street-hail trips."""
    return audits.compute_call_type_shares(load(spark, data_dir, "taxi_trips"))


def trip_points_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw GPS point in the service area with all zones that contain it."""
    trips = table_path(data_dir, "taxi_trips")
    zones = table_path(data_dir, "city_zones")
    return paths.export_trip_points(
        spark, trips, zones, make_unique_path(spark, "trip-points")
    )


def trip_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's path length and flag trips that end where they started."""
    return paths.compute_path_lengths(
        deduplicate_trips(load(spark, data_dir, "taxi_trips"))
    )


def trips_to_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each trip into evenly spaced, timestamped pings."""
    return paths.resample_pings(deduplicate_trips(load(spark, data_dir, "taxi_trips")))


def ping_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GPS point of the curated trips with its timestamp, zone and speed."""
    deduplicated = deduplicate_trips(load(spark, data_dir, "taxi_trips"))
    return paths.build_zoned_pings(deduplicated, load_zones(spark, data_dir))


def grid_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GPS points, trips and trip starts per grid cell."""
    return paths.build_heat_map(deduplicate_trips(load(spark, data_dir, "taxi_trips")))


def trip_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's straight-line distance and bearing, and flag CBD-bound trips."""
    trips = pricing.with_headings(located_trips(load(spark, data_dir, "taxi_trips")))
    return trips.select(
        "trip_id", "event_time", "straight_km", "bearing_deg", "is_cbd_bound"
    )


def trip_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trip's road distance, duration and fare."""
    priced = pricing.price_trips(located_trips(load(spark, data_dir, "taxi_trips")))
    return priced.select("trip_id", "trip_hour", "distance_km", "duration_sec", "fare")


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize priced trips by origin zone and overall."""
    return pricing.summarize_prices(
        pricing.price_trips(load_departures(spark, data_dir))
    )


def trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of trip distance, duration and fare."""
    return pricing.compute_price_quantiles(trip_tariff(spark, data_dir))


def trip_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to trips in event-time order, starting at 1."""
    trips = deduplicate_trips(load(spark, data_dir, "taxi_trips")).select(
        "trip_id", "event_time"
    )
    return with_row_number(trips, [], "event_time NULLS LAST, trip_id", "sequence_id")


def trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of trips for calibration, capped at about 120,000 rows."""
    columns = ("trip_id", "event_time", "origin_zone", "dest_zone", "gps_point_count")
    trips = load_curated(spark, data_dir).select(*columns)
    return hash_sample(trips, "trip_id", fraction=0.05, row_budget=120_000, seed=42)


def estimate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time and destination error metrics for each submission."""
    estimates = table_path(data_dir, "trip_estimates")
    trips = table_path(data_dir, "taxi_trips")
    return scoring.score_submissions(spark, estimates, trips)
