"""KPI queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.kpis import publishing
from kerbflow.plans.kpis.weekly import aggregate_hourly_trips, get_latest_kpis
from kerbflow.plans.trips.curation import read_curated, store_curated
from kerbflow.workspace import make_unique_path


def kpi_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return weekly trip count, mean duration, peak hours and coverage gap per zone."""
    hourly_trips = aggregate_hourly_trips(
        read_curated(spark, store_curated(spark, data_dir))
    )
    output_dir = make_unique_path(spark, "weekly-kpis")
    table = publishing.weekly_table(spark, f"{output_dir}/table")
    return publishing.publish_weekly(hourly_trips, table, f"{output_dir}/fallback")


def kpi_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return trip counts per week, zone and hour of day, with citywide totals."""
    hourly_trips = aggregate_hourly_trips(
        read_curated(spark, store_curated(spark, data_dir))
    )
    output_dir = make_unique_path(spark, "hourly-kpis")
    table = publishing.hourly_table(spark, f"{output_dir}/table")
    return publishing.publish_hourly(hourly_trips, table, f"{output_dir}/fallback")


def kpi_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 rows of each published weekly KPI."""
    return get_latest_kpis(kpi_weekly(spark, data_dir))
