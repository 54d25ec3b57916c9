"""Trip headings, duration estimates and fare calculation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow import city
from kerbflow.functions.geo import (
    MEAN_EARTH_RADIUS_KM,
    bearing_deg,
    point_literal,
    haversine_km,
    is_heading_towards,
    point,
)
from kerbflow.functions.scalars import literal
from kerbflow.functions.travel import (
    CITY_TARIFF,
    Tariff,
    traffic_speed_kmh,
    travel_seconds,
)
from kerbflow.operators.frames import (
    with_total_group,
    with_columns,
    local_table,
    union_by_name,
    aggregate_by,
)
from kerbflow.operators.statistics import unpivot_measures, describe_distribution

MIN_TRIP_SECONDS = 60
ALL_TRIPS_ZONE_ID = -1
QUANTILES = {"p5": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def with_headings(trips: DataFrame) -> DataFrame:
    """Add straight-line distance, bearing and a flag for trips heading to the business district."""
    origin, dest = point("origin"), point("dest")
    return with_columns(
        trips,
        straight_km=haversine_km(origin, dest, MEAN_EARTH_RADIUS_KM),
        bearing_deg=bearing_deg(origin, dest),
        is_cbd_bound=is_heading_towards(
            origin, dest, point_literal(*city.BUSINESS_DISTRICT)
        ),
    )


def estimated_road_km() -> str:
    """Return SQL that estimates road distance as ``straight_km`` times the detour factor."""
    return f"{literal(city.DETOUR_FACTOR)} * straight_km"


def with_fares(trips: DataFrame, tariff: Tariff = CITY_TARIFF) -> DataFrame:
    """Add ``duration_sec`` and ``fare`` based on each trip's distance, hour and heading."""
    speed = traffic_speed_kmh("trip_hour", "is_cbd_bound")
    with_duration = with_columns(
        trips, duration_sec=travel_seconds("distance_km", speed, MIN_TRIP_SECONDS)
    )
    return with_columns(
        with_duration, fare=tariff.fare("distance_km", "duration_sec", "trip_hour")
    )


def price_trips(trips: DataFrame, tariff: Tariff = CITY_TARIFF) -> DataFrame:
    """Price trips by estimated road distance, dropping those without an event time."""
    timestamped = with_headings(trips.filter("event_time IS NOT NULL"))
    with_distance = with_columns(
        timestamped, trip_hour="hour(event_time)", distance_km=estimated_road_km()
    )
    return with_fares(with_distance, tariff)


def summarize_prices(priced: DataFrame) -> DataFrame:
    """Compute trip count and mean distance, duration and fare per origin zone (-1 for all)."""
    trips = with_total_group(
        with_columns(priced, zone_id="origin_zone"), "zone_id", ALL_TRIPS_ZONE_ID
    )
    total_placeholder = local_table(
        priced.sparkSession, [(ALL_TRIPS_ZONE_ID,)], "zone_id BIGINT"
    )
    return aggregate_by(
        union_by_name([trips, total_placeholder]),
        "zone_id",
        trips="count(trip_id)",
        mean_km="avg(distance_km)",
        mean_minutes="avg(duration_sec / 60)",
        mean_fare="avg(fare)",
        cbd_share="avg(int(is_cbd_bound))",
    )


def compute_price_quantiles(priced: DataFrame) -> DataFrame:
    """Compute exact quantiles of distance, duration and fare."""
    measures = ["distance_km", "duration_sec", "fare"]
    samples = unpivot_measures(priced, {name: name for name in measures})
    stats = describe_distribution(samples, measures, QUANTILES)
    return stats.selectExpr("measure", "samples AS trips", *QUANTILES)
