"""Batch queries over the message logs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.messages import fleet
from kerbflow.plans.messages.parsing import (
    GPS_FORMAT,
    POSITION_FORMAT,
    REQUEST_FORMAT,
    load_positions,
)
from kerbflow.sources.catalog import load, load_zones
from kerbflow.workspace import checkpoint, make_unique_path


def gps_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw GPS messages into typed pings, with a reject reason for invalid ones."""
    messages = load(spark, data_dir, "gps_messages")
    return GPS_FORMAT.parse_and_quarantine(
        messages, make_unique_path(spark, "gps-quarantine")
    )


def position_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse position messages, resolving key aliases and giving invalid ones a reject reason."""
    messages = load(spark, data_dir, "position_messages")
    return POSITION_FORMAT.parse_and_quarantine(
        messages, make_unique_path(spark, "position-quarantine")
    )


def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ride requests, resolving key aliases and giving invalid ones a reject reason."""
    messages = load(spark, data_dir, "request_messages")
    return REQUEST_FORMAT.parse_and_quarantine(
        messages, make_unique_path(spark, "request-quarantine")
    )


def active_fleet_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly distinct count of active taxis, per zone and citywide."""
    return fleet.estimate_active_fleet(
        load_positions(spark, data_dir), load_zones(spark, data_dir)
    )


def position_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 90 seconds between each taxi's position reports."""
    return fleet.find_reporting_gaps(load_positions(spark, data_dir))
