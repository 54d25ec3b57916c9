"""Batched dispatch in independent ten-second windows (ticks).

At the end of each tick, requests are ordered by arrival and each zone's available taxis are queued
least recently seen first. Each request is assigned a zone and a position in its taxi queue (a
*seat*) using counts alone. Taxis are then looked up only for the few assigned positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from kerbflow import city
from kerbflow.functions.calendar import time_slot_index
from kerbflow.functions.geo import haversine_km, point
from kerbflow.functions.scalars import literal, ratio
from kerbflow.functions.travel import travel_seconds
from kerbflow.operators.frames import (
    broadcast_if_small,
    with_columns,
    union_by_name,
    aggregate_by,
)
from kerbflow.operators.intervals import IntervalIndex
from kerbflow.operators.ordering import (
    first_per_key,
    with_row_number,
    with_running_total,
)
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.dispatch.availability import deduplicate_requests
from kerbflow.plans.messages.parsing import IS_AVAILABLE
from kerbflow.session import run_concurrently, shuffle_partition_count
from kerbflow.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
)

TICK_SECONDS = 10
MIN_ETA_SECONDS = 10

# Skew threshold: a tick with more requests or taxis than this is sorted across multiple tasks.
REQUESTS_PER_TASK = 1_000_000

# Number of steps of the nearest-first fallback search that run in a single Spark stage.
STEPS_PER_PASS = 16

_QUEUE_KEYS = ["tick", "zone_id"]
_ARRIVAL_ORDER = "requested_at, trip_id"


def with_eta(matches: DataFrame, zones: ZoneMap) -> DataFrame:
    """Add the ETA in seconds from the taxi's ``lon`` and ``lat`` to the origin zone's centre."""
    enriched_df = zones.attach(
        matches, "origin_zone", origin_lon="centre_lon", origin_lat="centre_lat"
    )
    distance_expr = haversine_km(("lon", "lat"), point("origin"))
    eta_expr = travel_seconds(
        distance_expr, literal(city.CRUISING_SPEED_KMH), MIN_ETA_SECONDS
    )
    return with_columns(
        enriched_df, eta_seconds=f"IF(taxi_id IS NULL, NULL, int({eta_expr}))"
    )


def match_in_zone(
    positions: DataFrame,
    requests: DataFrame,
    requests_per_task: int = REQUESTS_PER_TASK,
) -> DataFrame:
    """Match each request to an available taxi in its origin zone, keeping unmatched requests."""
    tick_data = _TickData(positions, requests, requests_per_task)
    return tick_data.with_taxis(tick_data.seats_in_own_zone()).select(
        "trip_id", "origin_zone", "requested_at", "round_at", "taxi_id", "last_seen"
    )


def match_across_zones(
    positions: DataFrame,
    requests: DataFrame,
    zones: ZoneMap,
    requests_per_task: int = REQUESTS_PER_TASK,
) -> DataFrame:
    """Match as in :func:`match_in_zone`, falling back to other zones, nearest first."""
    tick_data = _TickData(positions, requests, requests_per_task)
    return with_eta(
        tick_data.with_taxis(*tick_data.seats_by_proximity(zones)), zones
    ).selectExpr(
        "trip_id",
        "origin_zone",
        "requested_at",
        "round_at",
        "taxi_id",
        "IF(taxi_id IS NULL, NULL, zone_id) AS matched_zone",
        "fallback_rank",
        "eta_seconds",
    )


def compute_daily_match_rates(matches: DataFrame) -> DataFrame:
    """Compute match counts, in-zone share, unmatched rate and mean ETA per day and origin zone."""
    daily_stats = aggregate_by(
        matches,
        "to_date(requested_at) AS request_date",
        "origin_zone",
        requests="count(*)",
        matched="count(taxi_id)",
        matched_in_zone="count_if(fallback_rank = 0)",
        mean_eta_seconds="avg(eta_seconds)",
    )
    return daily_stats.selectExpr(
        "* EXCEPT (mean_eta_seconds)",
        f"{ratio('matched_in_zone', 'matched')} AS in_zone_share",
        "(requests - matched) / requests AS unmatched_rate",
        "mean_eta_seconds",
    )


def _build_availability_intervals(positions: DataFrame) -> DataFrame:
    """Build the tick intervals during which each taxi is available in a zone.

    Positions are deduplicated to the latest per taxi and tick before sorting, which bounds the
    window partition size even when many trackers share an id. Location columns are set to null for
    unavailable taxis to reduce shuffle size.
    """
    location_exprs = {
        name: f"IF({IS_AVAILABLE}, {name}, NULL)" for name in ("zone_id", "lon", "lat")
    }
    tick_positions = with_columns(
        positions, tick=time_slot_index("event_time", TICK_SECONDS), **location_exprs
    )
    latest_positions = first_per_key(
        tick_positions, ["taxi_id", "tick"], "event_time DESC, msg_id DESC"
    )
    next_time_expr = "lead(event_time) OVER (PARTITION BY taxi_id ORDER BY event_time)"
    intervals = with_columns(
        with_columns(latest_positions, next_time=next_time_expr).filter(
            "zone_id IS NOT NULL"
        ),
        from_tick=time_slot_index("event_time", TICK_SECONDS),
        until_tick=time_slot_index("next_time", TICK_SECONDS),
        last_seen="event_time",
    )
    return intervals.select(
        "zone_id", "from_tick", "until_tick", "taxi_id", "last_seen", "lon", "lat"
    )


class _TickData:
    """Checkpointed requests and taxi supply for all ticks."""

    def __init__(
        self, positions: DataFrame, requests: DataFrame, requests_per_task: int
    ):
        tick_expr = time_slot_index("requested_at", TICK_SECONDS)
        unique_requests = with_columns(
            deduplicate_requests(requests), tick=tick_expr, zone_id="origin_zone"
        )
        availability_df = _build_availability_intervals(positions)
        (intervals, fleet_metrics), (self._asks, request_metrics) = run_concurrently(
            positions.sparkSession,
            lambda: checkpoint_with_metrics(
                availability_df, size="approx_count_distinct(taxi_id)"
            ),
            lambda: checkpoint_with_metrics(
                unique_requests, first="min(tick)", last="max(tick)", count="count(*)"
            ),
        )
        self._supply = IntervalIndex(
            intervals,
            "zone_id",
            request_metrics["first"] or 0,
            request_metrics["last"] or 0,
        )
        self._requests_per_task = requests_per_task
        self._split = request_metrics["count"] > requests_per_task and self._has_crowd(
            self._asks
        )
        self._split_taxis = self._split or (
            fleet_metrics["size"] > requests_per_task
            and self._has_crowd(self._supply.single_ticks)
        )

    def with_taxis(
        self, assignments: DataFrame, starts: DataFrame | None = None
    ) -> DataFrame:
        """Left join each request to the taxi at its assigned queue position.

        Queue positions are offset by the queue's ``start``, which is 0 if ``starts`` is omitted.
        """
        assigned_df = assignments.filter("place IS NOT NULL")
        rows = (
            with_columns(assigned_df, start="0")
            if starts is None
            else union_by_name([assigned_df, starts])
        )
        queues = aggregate_by(
            rows, *_QUEUE_KEYS, wanted="max(place) - max(start)", start="max(start)"
        )
        queues_with_demand = queues.filter("wanted > 0")
        taxis = self._supply.first(
            queues_with_demand, "last_seen, taxi_id", self._split_taxis
        )
        taxis = with_columns(taxis, place="start + rank").drop("start", "rank")
        matches = assignments.join(taxis, [*_QUEUE_KEYS, "place"], "left")
        return with_columns(
            matches, round_at=f"timestamp_seconds((tick + 1) * {TICK_SECONDS})"
        )

    def seats_in_own_zone(self) -> DataFrame:
        """Assign each request a queue position in its origin zone, regardless of taxi supply."""
        return with_row_number(
            self._asks, _QUEUE_KEYS, _ARRIVAL_ORDER, "place", self._split
        )

    def seats_by_proximity(self, zones: ZoneMap) -> tuple[DataFrame, DataFrame]:
        """Assign each request a zone, ``fallback_rank`` and queue position, if any zone has capacity.

        Each queue starts with a capacity row whose ``worth`` is its number of unassigned taxis.
        Each request subtracts one and is assigned while the running balance is non-negative. The
        first pass covers the origin zone. Later passes process only unmatched requests and the
        queues in their ticks that still have capacity. If many requests are unmatched, those that
        cannot be served are first pruned using counts.

        A queue's last taxi has ``place`` 0, so requests do not need to look up the queue length.
        Also returns each queue's ``start`` offset, the position just before its first taxi.
        """
        capacity_df = with_columns(
            self._supply.count(self._all_queues(zones), "worth"), fallback_rank="-1"
        )
        rows = union_by_name([with_columns(self._asks, worth="-1L"), capacity_df])
        rows, unmatched_count = _queue_up(rows, {0: "zone_id"}, self._split)
        starts = rows.filter("fallback_rank < 0").selectExpr(
            *_QUEUE_KEYS, "-worth AS start"
        )
        resolved_dfs, split = [], False
        if unmatched_count > self._requests_per_task:
            unservable_df, rows = _split_unservable_requests(rows)
            resolved_dfs.append(unservable_df)
            split = self._split and self._has_crowd(
                rows.filter("fallback_rank IS NULL")
            )
        for ranks in batched(range(1, zones.count), STEPS_PER_PASS):
            if not unmatched_count:
                break
            unmatched_df = _with_nearby_zones(
                rows.filter("fallback_rank IS NULL"), zones, ranks
            )
            resolved_dfs += [
                rows.filter("fallback_rank >= 0"),
                unmatched_df.filter("nearby IS NULL"),
            ]
            rows, unmatched_count = _queue_up(
                union_by_name(
                    [unmatched_df.filter("nearby IS NOT NULL"), _reopen_queues(rows)]
                ),
                {rank: f"nearby[{index}]" for index, rank in enumerate(ranks)},
                split,
            )
        requests = union_by_name([*resolved_dfs, rows.filter("trip_id IS NOT NULL")])
        place_expr = "IF(fallback_rank IS NULL, NULL, -balance) AS place"
        return (
            checkpoint(
                requests.selectExpr(*self._asks.columns, "fallback_rank", place_expr)
            ),
            starts,
        )

    def _all_queues(self, zones: ZoneMap) -> DataFrame:
        """Return the candidate zones for each tick's requests; may contain duplicates."""
        origin_per_tick = aggregate_by(
            zones.known_only(self._asks), "tick", zone_id="min(zone_id)"
        )
        fallback_zones = origin_per_tick.join(zones.search_orders, "zone_id")
        fallback_queues = fallback_zones.selectExpr("tick", "explode(other_zones)")
        return self._asks.select(*_QUEUE_KEYS).union(fallback_queues)

    def _has_crowd(self, rows: DataFrame) -> bool:
        tick_sizes = aggregate_by(rows, "tick", size="count(*)")
        return not tick_sizes.filter(f"size > {self._requests_per_task}").isEmpty()


def _queue_up(
    rows: DataFrame, zone_by_rank: Mapping[int, str], split: bool
) -> tuple[DataFrame, int]:
    """Try each candidate zone in rank order, queuing unmatched requests behind assigned ones.

    Also returns the number of requests still unmatched. Every step stays within a tick, so all
    steps share one shuffle unless a skewed tick must be ``split`` across tasks.
    """
    if not split:
        rows = rows.repartition(shuffle_partition_count(rows.sparkSession), "tick")
    queue_order = f"fallback_rank NULLS LAST, {_ARRIVAL_ORDER}"
    for rank, zone_expr in zone_by_rank.items():
        rows = with_columns(
            rows, zone_id=f"IF(fallback_rank IS NULL, {zone_expr}, zone_id)"
        )
        rows = with_running_total(
            rows, _QUEUE_KEYS, queue_order, "worth", "balance", split
        )
        rows = with_columns(
            rows, fallback_rank=f"nvl(fallback_rank, IF(balance < 0, NULL, {rank}))"
        )
    rows, metrics = checkpoint_with_metrics(
        rows.drop("nearby"), waiting="count_if(balance < 0)"
    )
    return rows, metrics["waiting"]


def _split_unservable_requests(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows after in-zone matching into requests no other zone can serve and all other rows.

    Requests with the same origin try the same zones and keep their relative order. A request whose
    position in that backlog exceeds the tick's total spare capacity can therefore never be matched.
    """
    spare_capacity = materialize_to_parquet(
        aggregate_by(_reopen_queues(rows), "tick", spare="sum(worth)"), "spare-taxis"
    )
    joined_df = rows.join(spare_capacity, "tick", "left")
    within_capacity = "balance + coalesce(spare, 0) >= 0"
    return joined_df.filter(f"NOT {within_capacity}").drop("spare"), joined_df.filter(
        within_capacity
    ).drop("spare")


def _with_nearby_zones(
    requests: DataFrame, zones: ZoneMap, ranks: Sequence[int]
) -> DataFrame:
    """Add an array of the zones at the consecutive proximity ``ranks``; null for unknown origins."""
    nearby_zones = zones.search_orders.selectExpr(
        "zone_id AS origin_zone",
        f"slice(other_zones, {ranks[0]}, {len(ranks)}) AS nearby",
    )
    nearby_zones = broadcast_if_small(nearby_zones, zones.count * len(ranks))
    return requests.join(nearby_zones, "origin_zone", "left")


def _reopen_queues(rows: DataFrame) -> DataFrame:
    """Build new capacity rows for queues with spare taxis in ticks that have unmatched requests."""
    queues = aggregate_by(rows, *_QUEUE_KEYS, worth="min(balance)")
    queues = with_columns(
        queues, lowest="min(worth) OVER (PARTITION BY tick)", fallback_rank="-1"
    )
    return queues.filter("worth > 0 AND lowest < 0").drop("lowest")
