"""Distance and flow queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.flows import distances, gravity
from kerbflow.plans.meters.rides import filter_valid_rides
from kerbflow.plans.trips.curation import load_curated
from kerbflow.plans.trips.queries import trip_lengths
from kerbflow.plans.zones.queries import zone_profile
from kerbflow.sources.catalog import load, load_zones


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip length histogram on linear and logarithmic scales."""
    return distances.build_length_histogram(trip_lengths(spark, data_dir))


def decay_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance decay exponent fitted to the trip lengths."""
    return distances.fit_decay(trip_lengths(spark, data_dir))


def distance_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded and taximeter distances with a Kolmogorov-Smirnov test."""
    rides = filter_valid_rides(load(spark, data_dir, "meter_trips"))
    return distances.compare_with_meters(trip_lengths(spark, data_dir), rides)


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete origin-destination matrix of the curated trips."""
    zones = load_zones(spark, data_dir)
    flows = gravity.count_observed_flows(load_curated(spark, data_dir, zones), zones)
    return gravity.label_flows(flows, zones)


def gravity_od_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin zone's destination probabilities under the calibrated gravity model."""
    profile = zone_profile(spark, data_dir)
    decay = decay_exponent(spark, data_dir)
    return gravity.compute_destination_probabilities(
        load_zones(spark, data_dir), profile, decay
    )


def gravity_balanced_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doubly constrained gravity model's flows alongside the observed flows."""
    zones = load_zones(spark, data_dir)
    flows = gravity.count_observed_flows(load_curated(spark, data_dir, zones), zones)
    return gravity.balance_flows(flows, zones, decay_exponent(spark, data_dir))
