"""Fleet metrics from the position log: active fleet size and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.functions.calendar import seconds_between, time_slot_index
from kerbflow.operators.frames import with_total_group, aggregate_by
from kerbflow.operators.ordering import first_per_key, with_lead_values
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.messages.parsing import IS_OFFLINE

MAX_NORMAL_GAP_SECONDS = 90

# A theta sketch retains the 2**SKETCH_BITS smallest hashes. It is exact up to that many taxis,
# has about 0.8% error above that, and is unaffected by input order or duplicates.
SKETCH_BITS = 14


def build_position_intervals(positions: DataFrame) -> DataFrame:
    """Keep the latest message per taxi and ``event_time``, and add the taxi's ``next_time``.

    Rows are sorted in one-minute buckets so that a skewed ID, shared by many trackers, is not
    sorted in a single task. Timestamps have millisecond precision, so after deduplication a bucket
    has at most 60,000 rows per ID.
    """
    deduplicated = first_per_key(positions, ["taxi_id", "event_time"], "msg_id DESC")
    minute_bucket = time_slot_index("event_time", 60)
    return with_lead_values(
        deduplicated, ["taxi_id"], "event_time", minute_bucket, next_time="event_time"
    )


def find_reporting_gaps(
    positions: DataFrame, threshold_seconds: int = MAX_NORMAL_GAP_SECONDS
) -> DataFrame:
    """Find each taxi's reporting gaps above the threshold, flagging those after it went offline."""
    return (
        build_position_intervals(positions)
        .selectExpr(
            "taxi_id",
            "event_time AS gap_start",
            "next_time AS gap_end",
            f"{seconds_between('event_time', 'next_time')} AS gap_seconds",
            "zone_id AS last_zone",
            f"{IS_OFFLINE} AS signed_off",
        )
        .filter(f"gap_seconds > {threshold_seconds}")
    )


def estimate_active_fleet(positions: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count positions and estimate distinct taxis per zone and hour.

    Zone 0 holds the citywide total, computed by merging the sketches of all zones.
    """
    sketches = aggregate_by(
        zones.known_only(positions),
        "zone_id",
        "date_trunc('hour', event_time) AS hour_start",
        positions="count(*)",
        taxis=f"theta_sketch_agg(taxi_id, {SKETCH_BITS})",
    )
    return aggregate_by(
        with_total_group(sketches, "zone_id"),
        "zone_id",
        "hour_start",
        positions="sum(positions)",
        taxis=f"theta_sketch_estimate(theta_union_agg(taxis, {SKETCH_BITS}))",
    )
