"""Outputs of the streaming jobs after they fully consume the logs in a data directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.serving import audits, dashboards
from kerbflow.sources.catalog import load, load_zones, table_path
from kerbflow.streaming import archive
from kerbflow.streaming.closed_windows import append_closed_windows
from kerbflow.streaming.fleet import fleet_table, track_fleet
from kerbflow.streaming.matcher import MatcherSinks, TripMatcher, union_all_requests
from kerbflow.workspace import make_unique_path
