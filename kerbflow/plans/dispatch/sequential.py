"""Dispatch requests sequentially in arrival order, parallelized across tasks.

Each decision depends on the preceding ones, so the work cannot be partitioned by key. Instead, the
replay is split into time slices that run speculatively in parallel, each with an assumed carryover
state (holds and retries). Slices with an incorrect assumption are rerun until every slice is
consistent with its predecessor. The result is identical to a single sequential pass.

In light traffic holds expire quickly, and two attempts usually suffice. In heavy traffic a taxi is
reassigned as soon as its hold expires, so incorrect state propagates and slices converge one at a
time. Slices are therefore materialized once, separately, and an attempt reads only those it runs.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbflow.functions.calendar import MICROS_PER_SECOND
from kerbflow.functions.scalars import bin_index
from kerbflow.operators.frames import with_columns, union_by_name, aggregate_by
from kerbflow.operators.ordering import (
    first_per_key,
    compute_range_boundaries,
    range_bucket_expr,
    with_lead_values,
)
from kerbflow.operators.zones import ZoneMap
from kerbflow.plans.dispatch.rule import (
    HOLD_MICROS,
    RETRY_MICROS,
    Dispatcher,
    EventKind,
    DispatchResult,
)
from kerbflow.session import parallelism, shuffle_partition_count
from kerbflow.workspace import ScratchTable, checkpoint_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_OF_TIME = 2**63 - 1
IS_CARRYOVER = f"kind IN ({EventKind.HOLD}, {EventKind.RETRY})"

# Approximate minimum and maximum number of events per slice. A slice may start at any timestamp.
SLICE_STEPS = (5_000, 1_000_000)

_DAY = 86_400 * MICROS_PER_SECOND
_STEP_COLUMNS = (
    "slice",
    "kind",
    "at",
    "msg_id",
    "zone_id",
    "until",
    "last_seen",
    "taxi_id",
)
_RESULT_COLUMNS = ("slice", *DispatchResult._fields)
_ARROW_BATCH_SIZE = 50_000


def build_availability_intervals(positions: DataFrame) -> DataFrame:
    """Return the stored positions of available taxis, each valid ``until`` the taxi's next one.

    Positions are shuffled once, by taxi and equal-frequency time block, which also mitigates skew
    when many trackers share an id. Only a taxi's first arrival time crosses block boundaries, as a
    sentinel row that closes the taxi's previous block without marking it available.
    """
    num_partitions = shuffle_partition_count(positions.sparkSession)
    keys = ["taxi_id", "block"]
    bucketed = with_columns(
        positions, block=range_bucket_expr(positions, "at", num_partitions)
    )
    block_starts = aggregate_by(bucketed, *keys, start="min(at)")
    sentinels = with_lead_values(
        block_starts, ["taxi_id"], "start", f"start div {_DAY}", at="start"
    )
    combined = union_by_name(
        [bucketed, sentinels.filter("at IS NOT NULL").drop("start")]
    )
    deduplicated = first_per_key(
        combined.repartition(num_partitions, *keys), [*keys, "at"], "msg_id DESC"
    )
    until = (
        f"lead(at, 1, {END_OF_TIME}L) OVER (PARTITION BY taxi_id, block ORDER BY at)"
    )
    return with_columns(deduplicated, until=until).filter("is_available").drop("block")


def replay_dispatch(
    events: DataFrame,
    zones: ZoneMap,
    end: int,
    slice_steps: tuple[int, int] = SLICE_STEPS,
    scratch: ScratchTable | None = None,
) -> DataFrame:
    """Replay dispatch up to ``end`` (exclusive). Timestamps are in microseconds.

    ``events`` is a materialized table of :func:`build_availability_intervals` output, requests, and
    the holds and retries carried over from an earlier replay. Returns a :class:`DispatchResult` for
    each decision, and for each hold and retry still pending at the end. Replays that share a
    ``scratch`` table reuse its storage.
    """
    boundaries = _compute_slice_boundaries(events, slice_steps)
    sliced = _assign_slices(events, boundaries, end)
    if boundaries:
        sliced = (scratch or ScratchTable(events.sparkSession, "slices")).holding(
            sliced, "slice"
        )
    runner = _SliceRunner(sliced, zones.search_orders, [*boundaries, end])
    stale_ids = slice_ids = range(len(boundaries) + 1)
    while stale_ids:
        runner.attempt(stale_ids)
        stale_ids = runner.stale_slices()
    is_final_carryover = f"{IS_CARRYOVER} AND slice = {len(boundaries)}"
    return runner.results(slice_ids).filter(
        f"kind = {EventKind.DECISION} OR ({is_final_carryover})"
    )


def _compute_slice_boundaries(
    events: DataFrame, slice_steps: tuple[int, int]
) -> list[int]:
    """Return the start time of each slice after the first, balancing event counts across slices."""
    new_events = events.filter(f"NOT {IS_CARRYOVER}")
    count, (min_size, max_size) = new_events.count(), slice_steps
    num_slices = max(
        min(parallelism(events.sparkSession), count // min_size),
        math.ceil(count / max_size),
    )
    return compute_range_boundaries(new_events, "at", num_slices)


def _assign_slices(events: DataFrame, boundaries: Sequence[int], end: int) -> DataFrame:
    """Assign each event to a ``slice``, replicating offers to every slice that may match them."""
    reach = (
        f"IF(kind = {EventKind.POSITION}, until - 1, at + {RETRY_MICROS + HOLD_MICROS})"
    )
    annotated = with_columns(
        events,
        first_slice=f"IF({IS_CARRYOVER}, 0, {bin_index('at', boundaries)})",
        reach=reach,
        last_seen="coalesce(unix_millis(event_time), 0)",
        taxi_id="coalesce(taxi_id, '')",
    )
    sliced = with_columns(
        annotated,
        slice=f"explode(sequence(first_slice, {bin_index('reach', boundaries)}))",
    )
    bounds_expr = (
        f"array({', '.join(f'{at}L' for at in (-END_OF_TIME, *boundaries, end))})"
    )
    by_slice = sliced.selectExpr(
        *_STEP_COLUMNS,
        f"at <= {bounds_expr}[slice] AND until >= {bounds_expr}[slice + 1] AS is_constant",
        f"kind = {EventKind.POSITION} OR slice = first_slice AS is_replayed",
    ).repartitionById(len(boundaries) + 1, "slice")
    return (
        prune_unreachable_offers(by_slice).filter("is_replayed").select(*_STEP_COLUMNS)
    )


def prune_unreachable_offers(events: DataFrame) -> DataFrame:
    """Drop offers that cannot be matched to any request in their ``slice``.

    Each request, retry or hold must appear in every slice in which it may hold a taxi, so their
    count is an upper bound on concurrent holds. An offer is never matched if at least that many
    higher-priority offers in its zone span the whole slice (``is_constant``).
    """
    is_offer = f"kind = {EventKind.POSITION}"
    higher_priority_frame = (
        "ORDER BY last_seen, taxi_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_counts = with_columns(
        events,
        rivals=f"count_if({is_offer} AND is_constant) OVER (PARTITION BY slice, zone_id {higher_priority_frame})",
        takers=f"count_if(kind = {EventKind.REQUEST} OR {IS_CARRYOVER}) OVER (PARTITION BY slice)",
    )
    return with_counts.filter(f"NOT {is_offer} OR rivals < takers").drop(
        "rivals", "takers"
    )


class _SliceRunner:
    """Runs slices and tracks the carryover state used as input to each slice's latest run."""

    def __init__(
        self, sliced: DataFrame, search_orders: DataFrame, ends: Sequence[int]
    ):
        self._cores = parallelism(sliced.sparkSession)
        self._sliced = sliced
        self._neighbours = search_orders.selectExpr(
            f"{EventKind.NEIGHBOUR} AS kind",
            "zone_id",
            "posexplode(other_zones) AS (at, neighbour)",
        )
        self._ends = ends
        self._attempts: list[DataFrame] = []
        self._attempt_of: dict[int, int] = {}
        self._left_by: dict[int, int | None] = {}
        self._assumed_by: dict[int, int | None] = {}

    def attempt(self, slice_ids: Sequence[int]) -> None:
        """Run each given slice with the carryover state from its predecessor's latest run."""
        ids_sql = ", ".join(map(str, slice_ids))
        inputs = [
            self._sliced,
            with_columns(self._neighbours, slice=f"explode(array({ids_sql}))"),
        ]
        if predecessor_ids := [
            slice_id - 1 for slice_id in slice_ids if slice_id - 1 in self._attempt_of
        ]:
            carryover = self.results(predecessor_ids).filter(IS_CARRYOVER)
            inputs.append(
                with_columns(carryover, slice="int(slice + 1)", zone_id="value")
            )
        events = (
            union_by_name(inputs)
            .filter(f"slice IN ({ids_sql})")
            .select(*_STEP_COLUMNS, "neighbour")
        )
        partition_id = expr(f"int(array_position(array({ids_sql}), slice))")
        arrival = expr(
            f"IF(kind IN ({EventKind.POSITION}, {EventKind.REQUEST}), at, NULL)"
        )
        ordered = events.fillna(0).repartitionById(len(slice_ids), partition_id)
        ordered = ordered.sortWithinPartitions(
            arrival.asc_nulls_first(), "at", "kind", "msg_id"
        )
        ends = self._ends
        schema = ", ".join(f"{name} BIGINT" for name in _RESULT_COLUMNS)
        results, metrics = checkpoint_with_metrics(
            ordered.mapInArrow(lambda batches: _run_slices(batches, ends), schema),
            digests=f"collect_list(IF(kind = {EventKind.DIGEST}, struct(slice, value), NULL))",
        )
        self._assumed_by |= {
            slice_id: self._left_by.get(slice_id - 1) for slice_id in slice_ids
        }
        self._left_by |= dict.fromkeys(slice_ids) | dict(metrics["digests"])
        self._attempt_of |= dict.fromkeys(slice_ids, len(self._attempts))
        self._attempts.append(results)

    def stale_slices(self) -> list[int]:
        """Return the slices to rerun next because their input state is out of date.

        If consecutive slices have not converged after two attempts, further speculation does not
        help, so only the first of them is rerun.
        """
        stale_ids = [
            i
            for i, digest in self._assumed_by.items()
            if digest != self._left_by.get(i - 1)
        ]
        if len(self._attempts) < 2:
            return stale_ids
        return sorted(set(stale_ids) - {slice_id + 1 for slice_id in stale_ids})[
            : self._cores
        ]

    def results(self, slice_ids: Iterable[int]) -> DataFrame:
        """Return the output of the latest run of each given slice."""
        slices_by_attempt = defaultdict(list)
        for slice_id in slice_ids:
            slices_by_attempt[self._attempt_of[slice_id]].append(str(slice_id))
        return union_by_name(
            self._attempts[attempt].filter(f"slice IN ({', '.join(ids)})")
            for attempt, ids in slices_by_attempt.items()
        )


def _run_slices(
    batches: Iterable[pa.RecordBatch], ends: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    columns = (
        [c.to_numpy(zero_copy_only=False).tolist() for c in b.columns] for b in batches
    )
    rows = chain.from_iterable(zip(*batch, strict=True) for batch in columns)
    for slice_id, events in groupby(rows, key=itemgetter(0)):
        for results in batched(_run_slice(events, ends[slice_id]), _ARROW_BATCH_SIZE):
            values = ([slice_id] * len(results), *zip(*results, strict=True))
            yield pa.record_batch(
                [pa.array(v, pa.int64()) for v in values], _RESULT_COLUMNS
            )


def _run_slice(events: Iterable[tuple], end: int) -> Iterator[DispatchResult]:
    """Yield a slice's decisions, followed by any carryover state and a digest of that state."""
    dispatcher = Dispatcher()
    yield from dispatcher.decide(events, end)
    if carryover := dispatcher.left_over(end):
        yield from carryover
        digest = hashlib.blake2b(repr(carryover).encode(), digest_size=8).digest()
        yield DispatchResult(
            EventKind.DIGEST, end, 0, int.from_bytes(digest, signed=True)
        )
