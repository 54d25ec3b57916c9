"""Dispatch replay queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.dispatch import batched
from kerbflow.plans.dispatch.availability import compute_supply_at_requests
from kerbflow.plans.messages.parsing import load_positions, load_requests
from kerbflow.sources.catalog import load_zones


def vehicle_state_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxi availability in each ride request's origin zone as of the request time."""
    return compute_supply_at_requests(
        load_positions(spark, data_dir), load_requests(spark, data_dir)
    )


def match_same_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests to the least recently seen taxis in their origin zone, every ten seconds."""
    return batched.match_in_zone(
        load_positions(spark, data_dir), load_requests(spark, data_dir)
    )


def match_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests in their origin zone, then to spare taxis in other zones, nearest first."""
    positions = load_positions(spark, data_dir)
    requests = load_requests(spark, data_dir)
    return batched.match_across_zones(positions, requests, load_zones(spark, data_dir))


def match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatch match rates and mean ETA per day and origin zone."""
    return batched.compute_daily_match_rates(match_with_fallback(spark, data_dir))
