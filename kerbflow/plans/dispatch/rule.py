"""Sequential dispatch logic, applied by a single task to a single time slice.

Each request is matched to the least recently seen available taxi in its zone. If there is none, it
is retried once after a short delay against the other zones, nearest first. A matched taxi is held
until the hold expires or it reports a new position.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple

from pyspark import cloudpickle

from kerbflow.functions.calendar import MICROS_PER_SECOND

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RETRY_MICROS = 5 * MICROS_PER_SECOND
HOLD_MICROS = 10 * MICROS_PER_SECOND


class EventKind(IntEnum):
    """Event type of a row. On timestamp ties, positions sort first, then retries, then requests."""

    NEIGHBOUR = 0
    HOLD = 1
    POSITION = 2
    RETRY = 3
    REQUEST = 4
    DECISION = 5
    DIGEST = 6


class DispatchResult(NamedTuple):
    """A dispatch decision, or state carried over at the end of a time slice.

    The meaning of the fields depends on ``kind``:

    - Decision: ``msg_id`` identifies the request and ``value`` the matched position, if any.
    - Hold: ``msg_id`` identifies the position and ``at`` is the expiry time.
    - Retry: ``msg_id`` identifies the request, ``at`` is the due time and ``value`` is its zone.
    """

    kind: EventKind
    at: int
    msg_id: int
    value: int | None


# An available taxi's position: (last_seen, taxi_id, msg_id, until, zone). Each zone's smallest offer
# is matched first. Most events create one, and plain tuples are the cheapest to build and compare.
_Offer = tuple[int, str, int, int, int]


class Dispatcher:
    """Tracks available taxis, holds and pending retries during a replay."""

    def __init__(self) -> None:
        self._neighbours: dict[int, list[int]] = defaultdict(list)
        self._free: dict[int, list[_Offer]] = defaultdict(list)
        self._held: list[tuple[int, _Offer]] = []
        self._hold_ends: dict[int, int] = {}
        self._retries: deque[DispatchResult] = deque()

    def decide(
        self, events: Iterable[tuple], end_time: int
    ) -> Iterator[DispatchResult]:
        """Process ``events`` and yield the decisions made before ``end_time``.

        Neighbour, hold and retry events must precede all other events.
        """
        available_by_zone = self._free
        retries = self._retries
        hold_expiries = self._hold_ends
        position_kind = int(EventKind.POSITION)
        request_kind = int(EventKind.REQUEST)
        for (
            _,
            kind,
            event_time,
            msg_id,
            zone,
            valid_until,
            last_seen,
            taxi_id,
            neighbour,
        ) in events:
            if kind == position_kind:
                if retries and retries[0].at < event_time:
                    yield from self._retry_before(event_time)
                offer = (last_seen, taxi_id, msg_id, valid_until, zone)
                if msg_id in hold_expiries:
                    heapq.heappush(self._held, (hold_expiries[msg_id], offer))
                else:
                    heapq.heappush(available_by_zone[zone], offer)
            elif kind == request_kind:
                if retries and retries[0].at <= event_time:
                    yield from self._retry_before(event_time + 1)
                if (position_id := self._take((zone,), event_time)) is None:
                    retries.append(
                        DispatchResult(
                            EventKind.RETRY, event_time + RETRY_MICROS, msg_id, zone
                        )
                    )
                else:
                    yield DispatchResult(
                        EventKind.DECISION, event_time, msg_id, position_id
                    )
            elif kind == EventKind.HOLD:
                hold_expiries[msg_id] = event_time
            elif kind == EventKind.RETRY:
                retries.append(
                    DispatchResult(EventKind.RETRY, event_time, msg_id, zone)
                )
            else:
                self._neighbours[zone].append(neighbour)
        yield from self._retry_before(end_time)

    def left_over(self, end_time: int) -> list[DispatchResult]:
        """Return the holds and retries still pending after :meth:`decide`, in deterministic order."""
        active_holds = (
            (expires_at, position_id)
            for position_id, expires_at in self._hold_ends.items()
            if expires_at >= end_time
        )
        return [
            *(
                DispatchResult(EventKind.HOLD, *hold, None)
                for hold in sorted(active_holds)
            ),
            *self._retries,
        ]

    def _retry_before(self, cutoff_time: int) -> Iterator[DispatchResult]:
        while self._retries and self._retries[0].at < cutoff_time:
            _, retry_time, msg_id, zone = self._retries.popleft()
            yield DispatchResult(
                EventKind.DECISION,
                retry_time,
                msg_id,
                self._take(self._neighbours[zone], retry_time),
            )

    def _take(self, zones: Iterable[int], now: int) -> int | None:
        available_by_zone = self._free
        held_offers = self._held
        while held_offers and held_offers[0][0] < now:
            _, offer = heapq.heappop(held_offers)
            heapq.heappush(available_by_zone[offer[-1]], offer)
        for zone in zones:
            queue = available_by_zone[zone]
            while queue:
                _, _, msg_id, valid_until, _ = offer = heapq.heappop(queue)
                if now < valid_until:
                    self._hold_ends[msg_id] = hold_expiry = now + HOLD_MICROS
                    heapq.heappush(held_offers, (hold_expiry, offer))
                    return msg_id
        return None
