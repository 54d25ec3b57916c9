"""Daily and weekly demand profiles of the raw trips, in the source's local time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow import city
from kerbflow.errors import DataQualityError
from kerbflow.functions.calendar import from_epoch_seconds, to_local_time
from kerbflow.operators.frames import with_columns, union_by_name, aggregate_by
from kerbflow.workspace import checkpoint_with_metrics

# Planned demand relative to a normal day, reduced on Sunday and Friday midday. Monday is weekday 0.
DAY_FACTOR = (
    "CASE WHEN weekday = 6 THEN 0.6D"
    " WHEN weekday = 4 AND local_hour BETWEEN 12 AND 14 THEN 0.7D ELSE 1D END"
)


def count_by_local_week_hour(
    raw_trips: DataFrame, time_zone: str = city.SOURCE_TIME_ZONE
) -> DataFrame:
    """Count raw trips for each of the 168 hours of the week, in local time.

    Raises :class:`DataQualityError` if no row has a valid start time.
    """
    local_time_expr = to_local_time(from_epoch_seconds("start_epoch"), time_zone)
    trip_starts = raw_trips.selectExpr(f"{local_time_expr} AS at").selectExpr(
        "weekday(at) AS weekday", "hour(at) AS local_hour", "1 AS trips"
    )
    zero_counts = raw_trips.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) AS weekday", "int(id % 24) AS local_hour", "0 AS trips"
    )
    combined_df = union_by_name(
        [trip_starts.filter("weekday IS NOT NULL"), zero_counts]
    )
    week_hour_counts = aggregate_by(
        combined_df, "weekday", "local_hour", trips="sum(trips)"
    )
    week_hour_counts, metrics = checkpoint_with_metrics(
        week_hour_counts, trips="sum(trips)"
    )
    if not metrics["trips"]:
        raise DataQualityError("no trip has a usable start time")
    return week_hour_counts


def build_hourly_profile(week_hour_counts: DataFrame) -> DataFrame:
    """Roll up the output of :func:`count_by_local_week_hour` by hour of day.

    Adds each hour's share of all trips and its ratio to the peak hour.
    """
    hourly_counts = aggregate_by(
        week_hour_counts,
        "local_hour",
        trips="sum(trips)",
        weekend_trips="sum(IF(weekday >= 5, trips, 0))",
    )
    return with_columns(
        hourly_counts,
        share="trips / sum(trips) OVER ()",
        multiplier="trips / max(trips) OVER ()",
    )


def with_planned_demand(week_hour_counts: DataFrame) -> DataFrame:
    """Add planned demand to the output of :func:`count_by_local_week_hour`.

    The observed trip total is redistributed according to the planning profile.
    """
    factors_df = with_columns(
        week_hour_counts,
        in_hour="sum(trips) OVER (PARTITION BY local_hour)",
        day_factor=DAY_FACTOR,
    )
    levels_df = with_columns(
        factors_df, planned_level="day_factor * (in_hour / max(in_hour) OVER ())"
    )
    planned_trips_expr = (
        "planned_level * sum(trips) OVER () / sum(planned_level) OVER ()"
    )
    return with_columns(levels_df, planned_trips=planned_trips_expr).drop("in_hour")
