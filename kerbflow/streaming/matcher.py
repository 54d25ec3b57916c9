"""Trip matcher: assigns an available taxi to each ride request or publishes it as unmatched."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from kerbflow.errors import DataQualityError
from kerbflow.functions.scalars import literal
from kerbflow.operators.frames import (
    with_columns,
    empty_table,
    enforce_schema,
    local_table,
    union_by_name,
    aggregate_by,
)
from kerbflow.operators.ordering import first_per_key
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.dispatch.batched import with_eta
from kerbflow.plans.dispatch.rule import EventKind
from kerbflow.plans.dispatch.sequential import (
    END_OF_TIME,
    IS_CARRYOVER,
    build_availability_intervals,
    replay_dispatch,
)
from kerbflow.plans.messages.parsing import (
    ENVELOPE_COLUMNS,
    IS_AVAILABLE,
    POSITION_FORMAT,
    REQUEST_FORMAT,
)
from kerbflow.session import run_concurrently
from kerbflow.sinks.keyed import KeyedTable, ServingTable
from kerbflow.sinks.tables import TableLayout, ParquetTable
from kerbflow.sources.files import exists, touch
from kerbflow.streaming.logs import MessageLog, MessageSource, open_log
from kerbflow.streaming.progress import Progress
from kerbflow.workspace import ScratchTable, checkpoint

BOOKING_FARE = "10.00"

TRIP_SCHEMA = (
    "trip_id STRING, rider_id STRING, requested_at TIMESTAMP, origin_zone BIGINT,"
    " destination_zone BIGINT, status STRING, taxi_id STRING, matched_zone BIGINT,"
    " eta_seconds INT, fare DECIMAL(10,2), matched_within_sla BOOLEAN"
)

_STEP_SCHEMA = (
    "kind INT, at BIGINT, msg_id BIGINT, shard BIGINT, zone_id BIGINT,"
    " taxi_id STRING, event_time TIMESTAMP, lat DOUBLE, lon DOUBLE, is_available BOOLEAN,"
    " trip_id STRING, rider_id STRING, destination_zone BIGINT, requested_at TIMESTAMP,"
    " call_type STRING"
)
_NEW_STEP_SCHEMA = f"{_STEP_SCHEMA}, topic STRING"
_WATERMARK_SCHEMA = "topic STRING, shard BIGINT, at BIGINT"

# Key of the watermark that records how far the logs have been replayed.
_REPLAY_WATERMARK_KEY = (None, None)


def trip_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the Parquet table of matched trips and match times, partitioned by request date."""
    schema = f"{TRIP_SCHEMA}, matched_at TIMESTAMP, request_date DATE"
    return KeyedTable(
        ParquetTable(
            spark, path, TableLayout(schema, ("request_date",), "requested_at")
        ),
        key=("request_date", "trip_id"),
        derived={"request_date": "to_date(requested_at)"},
    )


@dataclass(frozen=True)
class MatcherSinks:
    """Output sinks for matched trips and unmatched requests."""

    trips: ServingTable
    unmatched: MessageLog

    @classmethod
    def under(
        cls, spark: SparkSession, base_dir: str, publish_to: str | None = None
    ) -> Self:
        """Create both sinks under ``base_dir``; ``publish_to`` overrides the unmatched log."""
        trips = trip_table(spark, f"{base_dir}/trips")
        return cls(trips, open_log(publish_to or f"{base_dir}/unmatched"))


def union_all_requests(trips: DataFrame, unmatched_events: DataFrame) -> DataFrame:
    """Union the stored trips and published unmatched requests using the trip schema."""
    unmatched = with_columns(
        REQUEST_FORMAT.accepted(unmatched_events),
        status="'unmatched'",
        matched_within_sla="false",
    )
    return enforce_schema(union_by_name([trips, unmatched]), TRIP_SCHEMA)


class TripMatcher:
    """Replays both logs in arrival order, applying :mod:`kerbflow.plans.dispatch.rule`.

    Logs and shards advance independently, so each micro-batch replays only up to the minimum shard
    watermark. Later messages carry over to the next batch, along with available taxis, their holds
    and pending retries. This makes the result independent of batch boundaries.

    The matcher waits for the declared shards, defaulting to those present when the run starts.
    Any message advances its shard's watermark, so idle shards should send empty heartbeats. A
    message older than the replay watermark, e.g. from an unknown shard, fails the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        zones: ZoneMap,
        sinks: MatcherSinks,
        progress: Progress,
        position_shards: Collection[int] | None = None,
        request_shards: Collection[int] | None = None,
    ):
        self._spark = spark
        self._zones = zones
        self._sinks = sinks
        self._progress = progress
        self._declared = {"positions": position_shards, "requests": request_shards}
        self._carried = progress.state(spark, "carried", _STEP_SCHEMA)
        self._marks = progress.state(spark, "marks", _WATERMARK_SCHEMA)
        self._slices = ScratchTable(spark, "slices")

    def run(
        self, positions: MessageSource, requests: MessageSource, finalize: bool = False
    ) -> None:
        """Consume both logs. ``finalize`` treats them as complete and resolves pending requests.

        Batch n writes state version 2n, and finalizing it writes version 2n + 1. If all input is
        known to arrive in one batch, both happen at once; a marker file makes reruns do the same.
        """
        spark, progress = self._spark, self._progress
        if finalize and progress.max_batches is not None:
            raise ValueError("a run that may stop early cannot settle")
        stream = _build_arrivals(positions.stream(spark), requests.stream(spark))
        is_rate_limited = (
            progress.every_seconds or positions.batch_limit or requests.batch_limit
        )
        final_marker_path = f"{progress.checkpoint}/one_final_batch"
        if finalize and not is_rate_limited and progress.is_new(spark):
            touch(spark, final_marker_path)
        is_final = exists(spark, final_marker_path)
        logs = {"positions": positions, "requests": requests}
        expected_shards = [
            (topic, shard)
            for topic, log in logs.items()
            if not is_final
            for shard in self._declared[topic] or log.shards(spark)
        ]

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._advance(_to_steps(batch), 2 * batch_id + is_final, expected_shards)

        progress.run_batches(stream, process_batch, output_mode="update")
        version = self._carried.latest_version()
        if finalize and version is not None and version % 2 == 0:
            self._advance(
                empty_table(spark, _NEW_STEP_SCHEMA), version + 1, expected_shards
            )

    def _advance(
        self, new_steps: DataFrame, version: int, expected_shards: Collection[tuple]
    ) -> None:
        previous_state = self._carried.before(version)
        events = checkpoint(union_by_name([new_steps, previous_state]))
        start, watermarks = self._moved_marks(events, version, expected_shards)
        min_watermark = (
            min(watermarks.values())
            if len({topic for topic, _ in watermarks}) == 2
            else start
        )
        end = watermarks[_REPLAY_WATERMARK_KEY] = (
            END_OF_TIME if version % 2 else max(start, min_watermark)
        )
        ready_events = events.filter(f"at < {end}L")
        pending_requests = ready_events.filter(
            f"kind = {EventKind.REQUEST} AND at >= {start}L"
        )
        new_requests = _deduplicate_requests(pending_requests, previous_state)
        intervals = with_columns(
            build_availability_intervals(_extract_positions(ready_events)),
            kind=f"{EventKind.POSITION}",
        )
        steps = checkpoint(
            union_by_name(
                [intervals, new_requests, previous_state.filter(IS_CARRYOVER)]
            )
        )

        results = replay_dispatch(steps, self._zones, end, scratch=self._slices)
        outcomes = checkpoint(_enrich_results(results, steps))
        decisions = outcomes.filter(f"kind = {EventKind.DECISION}")
        carryover = [
            steps.filter(f"until = {END_OF_TIME}L"),
            results.filter(f"kind = {EventKind.HOLD}"),
            outcomes.filter(f"kind = {EventKind.RETRY}"),
            events.filter(
                f"at >= {end}L AND kind IN ({EventKind.POSITION}, {EventKind.REQUEST})"
            ),
        ]
        watermarks_df = local_table(
            self._spark,
            [(*key, at) for key, at in watermarks.items()],
            _WATERMARK_SCHEMA,
        )
        run_concurrently(
            self._spark,
            lambda: self._sinks.trips.upsert(self._matched_trips(decisions)),
            lambda: self._sinks.unmatched.publish(
                _to_unmatched_events(decisions), version
            ),
            lambda: self._marks.save(watermarks_df, version),
        )
        self._carried.save(union_by_name(carryover).hint("rebalance"), version)

    def _moved_marks(
        self, events: DataFrame, version: int, expected_shards: Collection[tuple]
    ) -> tuple[int, dict[tuple, int]]:
        """Return the replay watermark and the per-shard watermarks advanced by ``events``."""
        watermarks = dict.fromkeys(
            [_REPLAY_WATERMARK_KEY, *expected_shards], -END_OF_TIME
        )
        watermarks |= {
            (topic, shard): at
            for topic, shard, at in self._marks.before(version).collect()
        }
        replay_watermark = watermarks.pop(_REPLAY_WATERMARK_KEY)
        arrivals = events.filter("topic IS NOT NULL")
        time_ranges = aggregate_by(
            arrivals, "topic", "shard", first="min(at)", last="max(at)"
        )
        for topic, shard, min_at, max_at in time_ranges.collect():
            if min_at < replay_watermark:
                raise DataQualityError(
                    f"shard {shard} of the {topic} is behind decided matches"
                )
            watermarks[topic, shard] = max(
                max_at, watermarks.get((topic, shard), max_at)
            )
        return replay_watermark, watermarks

    def _matched_trips(self, decisions: DataFrame) -> DataFrame:
        matched = with_columns(
            decisions.filter("taxi_id IS NOT NULL"), origin_zone="zone_id"
        )
        trips = with_columns(
            with_eta(matched, self._zones),
            status="'matched'",
            fare=BOOKING_FARE,
            matched_within_sla="matched_zone = origin_zone",
            matched_at="timestamp_micros(at)",
        )
        return enforce_schema(trips, f"{TRIP_SCHEMA}, matched_at TIMESTAMP")


def _build_arrivals(positions: DataFrame, requests: DataFrame) -> DataFrame:
    """Union all messages, tagged by ``topic``, with each trip's earliest request (null topic).

    Spark's state store keys the earliest requests by trip ID, so a batch looks up only its trips.
    """
    detail_columns = [name for name in REQUEST_FORMAT.fields if name != "trip_id"]
    earliest_expr = (
        f"min(struct(received_at, msg_id, shard, {', '.join(detail_columns)}))"
    )
    earliest_requests = aggregate_by(
        REQUEST_FORMAT.accepted(requests), "trip_id", first=earliest_expr
    )
    return union_by_name(
        [
            with_columns(positions, topic="'positions'"),
            with_columns(requests.select(*ENVELOPE_COLUMNS), topic="'requests'"),
            earliest_requests.select("trip_id", "first.*"),
        ]
    )


def _to_steps(arrivals: DataFrame) -> DataFrame:
    """Convert each arrival to a step; ``kind`` is null unless it is a position or a request."""
    steps = with_columns(
        POSITION_FORMAT.parse(arrivals),
        kind=f"IF(topic IS NULL, {EventKind.REQUEST}, IF(reject_reason IS NULL, {EventKind.POSITION}, NULL))",
        at="unix_micros(received_at)",
        zone_id="coalesce(zone_id, origin_zone)",
        is_available=IS_AVAILABLE,
    )
    return enforce_schema(steps, _NEW_STEP_SCHEMA)


def _extract_positions(events: DataFrame) -> DataFrame:
    """Select position events, nulling out the detail columns for unavailable taxis."""
    detail_columns = ("shard", "zone_id", "event_time", "lat", "lon")
    return events.filter(f"kind = {EventKind.POSITION}").selectExpr(
        "taxi_id",
        "at",
        "msg_id",
        "is_available",
        *(f"IF(is_available, {name}, NULL) AS {name}" for name in detail_columns),
    )


def _deduplicate_requests(requests: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Keep the earliest request per trip, including those carried over in ``previous_state``.

    A batch contains each trip once, with its earliest request so far. Requests newer than all
    carried-over ones therefore have no duplicates and can skip the shuffle.
    """
    max_carryover_at = (
        aggregate_by(previous_state.filter(f"kind = {EventKind.REQUEST}"), at="max(at)")
        .first()
        .at
    )
    may_have_duplicate = f"coalesce(at <= {literal(max_carryover_at)}, false)"
    deduplicated = first_per_key(
        requests.filter(may_have_duplicate), ["trip_id"], "at, msg_id"
    )
    return union_by_name([deduplicated, requests.filter(f"NOT {may_have_duplicate}")])


def _enrich_results(results: DataFrame, steps: DataFrame) -> DataFrame:
    """Join decisions and pending retries to their request and assigned taxi, if any.

    Taxis are joined first so that the requests' long IDs are shuffled only once.
    """
    # Force sort-merge joins: both sides grow with traffic, so neither is safe to broadcast.
    hinted_steps = steps.hint("merge")
    taxis = hinted_steps.filter(f"kind = {EventKind.POSITION}").selectExpr(
        "msg_id AS value", "taxi_id", "zone_id AS matched_zone", "lon", "lat"
    )
    requests = hinted_steps.filter(
        f"kind IN ({EventKind.REQUEST}, {EventKind.RETRY})"
    ).select(
        "msg_id",
        "shard",
        "zone_id",
        *(name for name in REQUEST_FORMAT.fields if name != "origin_zone"),
    )
    outcomes = results.filter(f"kind IN ({EventKind.DECISION}, {EventKind.RETRY})")
    has_taxi = f"kind = {EventKind.DECISION} AND value IS NOT NULL"
    matched = outcomes.filter(has_taxi)
    unmatched = outcomes.filter(f"NOT ({has_taxi})")
    outcomes = union_by_name([matched.join(taxis, "value"), unmatched]).drop(
        "slice", "value"
    )
    return outcomes.join(requests, "msg_id")


def _to_unmatched_events(decisions: DataFrame) -> DataFrame:
    """Serialize unmatched requests in the request log format so they can be resubmitted."""
    return with_columns(
        decisions.filter("taxi_id IS NULL"), origin_zone="zone_id"
    ).selectExpr(
        "msg_id",
        "shard",
        "timestamp_micros(at) AS received_at",
        "trip_id AS msg_key",
        f"to_json(struct({', '.join(REQUEST_FORMAT.fields)})) AS payload",
    )
