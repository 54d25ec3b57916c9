"""Per-zone demand aggregations over the curated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow import city
from kerbflow.functions.calendar import slot_start
from kerbflow.functions.scalars import literal, ratio
from kerbflow.operators.frames import (
    with_total_group,
    with_columns,
    union_by_name,
    aggregate_by,
)
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.trips.curation import NO_ZONE, filter_demand_trips

FRIDAY = 4

# Plausibility thresholds: evening trip volume should be at least 4 times the night volume, and
# Friday noon volume should be less than 0.6 times that of the previous hour.
MIN_PEAK_RATIO = 4.0
FRIDAY_DIP_RATIO = 0.6


def count_trips_by_slot(
    curated_trips: DataFrame, slot_seconds: int = city.SLOT_SECONDS
) -> DataFrame:
    """Count trips and distinct taxis per origin zone and time slot, omitting empty slots."""
    return aggregate_by(
        filter_demand_trips(curated_trips),
        "zone_id",
        f"{slot_start('event_time', slot_seconds)} AS slot_start",
        trip_count="count(*)",
        taxis="count(DISTINCT taxi_id)",
    )


def compute_daily_rates(curated_trips: DataFrame) -> DataFrame:
    """Compute each zone's average trips per active day, plus the legacy rate (total trips / 7)."""
    daily_counts = aggregate_by(
        filter_demand_trips(curated_trips),
        "zone_id",
        "to_date(event_time) AS day",
        n="count(*)",
    )
    zone_totals = aggregate_by(
        daily_counts, "zone_id", trips="sum(n)", active_days="count(*)"
    )
    return with_columns(
        zone_totals, daily_rate="trips / active_days", legacy_rate="trips / 7"
    )


def build_weekday_hour_grid(curated_trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count trips for every zone, weekday (Monday = 0) and hour, with citywide totals as zone 0."""
    group_keys = ("zone_id", "weekday", "hour_of_day")
    counts = aggregate_by(
        filter_demand_trips(curated_trips),
        "zone_id",
        "weekday(event_time) AS weekday",
        "hour(event_time) AS hour_of_day",
        trips="count(*)",
    )
    zero_counts = (
        zones.ids_and_total()
        .selectExpr("zone_id", "explode(sequence(0, 6)) AS weekday")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day", "0L AS trips")
    )
    return aggregate_by(
        union_by_name([with_total_group(counts, "zone_id"), zero_counts]),
        *group_keys,
        trips="sum(trips)",
    )


def check_demand_patterns(curated_trips: DataFrame) -> DataFrame:
    """Return one row that checks the evening-to-night and Friday noon-to-morning trip ratios."""
    trip_times = curated_trips.selectExpr(
        "hour(event_time) AS hour", "weekday(event_time) AS weekday"
    )
    counts = aggregate_by(
        trip_times,
        evening_trips="count_if(hour BETWEEN 17 AND 19)",
        night_trips="count_if(hour BETWEEN 1 AND 4)",
        friday_noon_trips=f"count_if(weekday = {FRIDAY} AND hour = 12)",
        friday_morning_trips=f"count_if(weekday = {FRIDAY} AND hour = 11)",
    )
    return counts.selectExpr(
        "evening_trips",
        "night_trips",
        "evening_trips / greatest(night_trips, 1) AS peak_ratio",
        f"peak_ratio >= {literal(MIN_PEAK_RATIO)} AS peak_passed",
        "friday_noon_trips",
        "friday_morning_trips",
        f"{ratio('friday_noon_trips', 'friday_morning_trips')} AS friday_ratio",
        f"friday_ratio < {literal(FRIDAY_DIP_RATIO)} AS friday_passed",
    )


def get_busiest_zones(curated_trips: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top origin zones by trip count, with each one's share of trips across all zones."""
    counts = aggregate_by(
        curated_trips.filter(f"origin_zone <> {NO_ZONE}"),
        "origin_zone AS zone_id",
        "origin_zone_name AS zone_name",
        trips="count(*)",
    )
    return counts.selectExpr(
        "row_number() OVER (ORDER BY trips DESC, zone_id) AS zone_rank",
        "*",
        "trips / sum(trips) OVER () AS share",
    ).filter(f"zone_rank <= {limit}")
