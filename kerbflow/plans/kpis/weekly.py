"""Weekly zone KPIs, rolled up from a shared aggregate of trips by week, zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow import city
from kerbflow.functions.calendar import week_start
from kerbflow.functions.scalars import bucket
from kerbflow.operators.frames import with_total_group, with_columns, aggregate_by
from kerbflow.operators.ordering import top_per_key
from kerbflow.plans.trips.curation import filter_demand_trips

PEAK_HOURS = 3

# Vehicles on duty in commercial, residential and outer zones, respectively.
VEHICLE_SUPPLY = (3.0, 1.5, 0.8)
WEEKLY_TRIPS_PER_VEHICLE = 100

# A zone is under-served when its vehicle supply is low and its weekly trip count is high.
UNDER_SERVED = "supply < 2 AND trips > 50"

_ZONE_WEEK_KEYS = ("week_start", "zone_id")


def aggregate_hourly_trips(
    curated: DataFrame, sunday_in_next_week: bool = False
) -> DataFrame:
    """Count trips and GPS points per week, origin zone and hour of day."""
    return aggregate_by(
        filter_demand_trips(curated),
        f"{week_start('event_time', sunday_in_next_week)} AS week_start",
        "zone_id",
        "coalesce(origin_zone_name, 'Unknown') AS zone_name",
        "hour(event_time) AS hour_of_day",
        trip_count="count(*)",
        points="sum(gps_point_count)",
    )


def weekly_kpis(hourly_trips: DataFrame) -> DataFrame:
    """Compute trip count, mean duration, peak hours and coverage gap per zone and week.

    The result is in long format, with one row per metric value.
    """

    def build_kpi_struct(
        name: str, value: str, rank: str = "1", hour: str = "int(NULL)"
    ) -> str:
        return (
            f"struct('{name}' AS kpi_name, {rank} AS kpi_rank, {hour} AS hour_of_day,"
            f" double({value}) AS metric_value)"
        )

    weekly_trips = aggregate_by(
        hourly_trips,
        *_ZONE_WEEK_KEYS,
        "zone_name",
        trips="sum(trip_count)",
        points="sum(points)",
        hours="sort_array(collect_list(struct(-trip_count AS rarity, hour_of_day)))",
    )
    weekly_trips = with_columns(
        weekly_trips, supply=bucket("zone_id", city.ZONE_RING_LIMITS, VEHICLE_SUPPLY)
    )
    coverage_gap = (
        f"IF({UNDER_SERVED}, trips - {WEEKLY_TRIPS_PER_VEHICLE} * supply, NULL)"
    )
    summary_kpis = (
        build_kpi_struct("trips_per_zone", "trips"),
        build_kpi_struct(
            "avg_trip_duration", f"points * {city.PING_INTERVAL_SECONDS} / 60 / trips"
        ),
        build_kpi_struct("coverage_gap", coverage_gap),
    )
    peak_kpi = build_kpi_struct(
        "peak_demand_hours", "-busy.rarity", "place + 1", "busy.hour_of_day"
    )
    peak_kpis = f"transform(slice(hours, 1, {PEAK_HOURS}), (busy, place) -> {peak_kpi})"
    return weekly_trips.selectExpr(
        *_ZONE_WEEK_KEYS,
        "zone_name",
        f"inline(array({', '.join(summary_kpis)}) || {peak_kpis})",
    ).filter("metric_value IS NOT NULL")


def hourly_kpis(hourly_trips: DataFrame) -> DataFrame:
    """Count trips per week, zone and hour of day, with citywide totals as zone 0."""
    keys = (*_ZONE_WEEK_KEYS, "hour_of_day")
    return aggregate_by(
        with_total_group(hourly_trips, "zone_id"), *keys, trip_count="sum(trip_count)"
    )


def get_latest_kpis(kpis: DataFrame, rows_per_kpi: int = 50) -> DataFrame:
    """Return the top ``rows_per_kpi`` rows of each KPI in dashboard order, latest week first."""
    order_by = "week_start DESC, zone_id, kpi_rank"
    latest_kpis = top_per_key(
        kpis, ["kpi_name"], order_by, rows_per_kpi, "list_position"
    )
    return latest_kpis.select(
        "kpi_name",
        "list_position",
        *_ZONE_WEEK_KEYS,
        "kpi_rank",
        "zone_name",
        "metric_value",
    )
