"""Point-in-interval lookups that avoid exploding each interval into one row per tick.

A taxi that stops reporting stays available indefinitely, so intervals can span the whole dataset.
Each interval is therefore split into a few aligned segments of 1, 16, 256, ... ticks. A tick falls
in one segment of each size, so every lookup needs only a few precomputed per-segment counts or
rankings. Single-tick segments skip this step and are matched directly on their tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    union_by_name,
    aggregate_by,
)
from kerbflow.operators.ordering import with_row_number, top_per_key
from kerbflow.workspace import checkpoint_with_metrics

_BITS = 4


class IntervalIndex:
    """An index of integer tick intervals, grouped by the ``key`` column.

    An interval runs from ``from_tick`` (inclusive) to ``until_tick`` (exclusive, null if
    open-ended). Probes are rows with a ``key`` and a ``tick`` from ``first_tick`` to ``last_tick``.
    """

    def __init__(self, intervals: DataFrame, key: str, first_tick: int, last_tick: int):
        self._key = key
        self._piece = [key, "_shift", "_piece"]
        self._top_shift = (
            ((last_tick - first_tick + 1).bit_length() - 1) // _BITS * _BITS
        )
        clipped = with_columns_no_pushdown(
            intervals.filter(f"{key} IS NOT NULL"),
            from_tick=f"greatest(from_tick, {first_tick}L)",
            until_tick=f"least(until_tick, {last_tick + 1}L)",
        ).filter("from_tick < until_tick")
        segments = self._cut(clipped).drop("from_tick", "until_tick")
        self.single_ticks = segments.filter("_shift = 0").withColumnRenamed(
            "_piece", "tick"
        )
        self._longer = segments.filter("_shift > 0")

    def count(self, probes: DataFrame, output_col: str) -> DataFrame:
        """Return ``key``, ``tick`` and the number of intervals covering each probe.

        Probes are deduplicated, and those with no covering interval are dropped.
        """
        key = self._key
        block_start = f"shiftleft(shiftright(bigint(tick), {_BITS}), {_BITS})"
        # All ticks in a block share the same multi-tick segments, so look up only the first.
        blocks = probes.selectExpr(key, f"{block_start} AS tick").distinct()
        segment_counts = aggregate_by(self._longer, *self._piece, _longer="count(*)")
        matches = self._pieces_holding(blocks).join(segment_counts, self._piece)
        block_counts = aggregate_by(
            matches, key, "tick AS _block", _longer="sum(_longer)"
        )
        combined = union_by_name(
            [
                with_columns(probes, _probe="true"),
                with_columns(self.single_ticks, _single="true"),
            ]
        )
        tick_counts = aggregate_by(
            combined, key, "tick", _is_probed="any(_probe)", _singles="count(_single)"
        )
        probed_ticks = with_columns(
            tick_counts.filter("_is_probed"), _block=block_start
        )
        probe_counts = probed_ticks.join(block_counts, [key, "_block"], "left")
        total_expr = f"_singles + coalesce(_longer, 0) AS {output_col}"
        return probe_counts.selectExpr(key, "tick", total_expr).filter(
            f"{output_col} > 0"
        )

    def first(self, probes: DataFrame, order: str, split: bool = False) -> DataFrame:
        """Return the top ``wanted`` covering intervals for each probe, ranked by ``order``.

        Probes must be unique. The result has the interval columns, the probe's other columns and
        a 1-based ``rank``. Set ``split`` if a probe's ``wanted`` value, or the number of
        ``single_ticks`` rows at its tick, may exceed what a single task should sort.
        """
        probes, metrics = checkpoint_with_metrics(
            probes, most_wanted="coalesce(max(wanted), 1)"
        )
        lookups = self._pieces_holding(probes.select(self._key, "tick", "wanted"))
        segment_limits = aggregate_by(lookups, *self._piece, _most="max(wanted)")
        probed_segments = self._longer.join(segment_limits, self._piece)
        top_intervals = top_per_key(
            probed_segments, self._piece, order, metrics["most_wanted"], "_place"
        )
        # Join on power-of-two rank buckets, so at most half of the joined rows are discarded.
        joined = with_columns(
            top_intervals.filter("_place <= _most"), _band="length(bin(_place))"
        ).join(
            with_columns(lookups, _band="explode(sequence(1, length(bin(wanted))))"),
            [*self._piece, "_band"],
        )
        candidates = union_by_name(
            [self.single_ticks, joined.filter("_place <= wanted")]
        )
        candidates = candidates.drop(
            "_shift", "_piece", "_band", "_place", "_most", "wanted"
        )
        ranked = with_row_number(candidates, [self._key, "tick"], order, "rank", split)
        # A small constant limit lets tasks prune each tick's candidates before the shuffle.
        ranked = ranked.filter(f"rank <= {metrics['most_wanted']}")
        return (
            ranked.join(probes, [self._key, "tick"])
            .filter("rank <= wanted")
            .drop("wanted")
        )

    def _pieces_holding(self, probes: DataFrame) -> DataFrame:
        shifts = f"sequence({_BITS}, {max(self._top_shift, _BITS)}, {_BITS})"
        exploded = with_columns(probes, _shift=f"explode({shifts})")
        return with_columns(exploded, _piece="shiftright(bigint(tick), _shift)")

    @staticmethod
    def _cut(intervals: DataFrame) -> DataFrame:
        """Split each interval into the largest aligned segments that fit inside it."""

        def first_segment_expr(shift: str) -> str:
            return f"-shiftright(-from_tick, {shift})"

        def range_expr(start: str, stop: str) -> str:
            return f"IF({start} < {stop}, sequence({start}, {stop} - 1), array())"

        max_shift = "int(log2(until_tick - from_tick + 1))"
        exploded = with_columns(
            intervals, _shift=f"explode(sequence(0, {max_shift}, {_BITS}))"
        )
        parent_shift = f"_shift + {_BITS}"
        bounds = {
            "_start": first_segment_expr("_shift"),
            "_stop": "shiftright(until_tick, _shift)",
            "_taken_start": f"shiftleft({first_segment_expr(parent_shift)}, {_BITS})",
            "_taken_stop": f"shiftleft(shiftright(until_tick, {parent_shift}), {_BITS})",
        }
        edge_segments = f"concat({range_expr('_start', '_taken_start')}, {range_expr('_taken_stop', '_stop')})"
        segments = f"IF(_taken_start < _taken_stop, {edge_segments}, {range_expr('_start', '_stop')})"
        return with_columns(
            with_columns(exploded, **bounds), _piece=f"explode({segments})"
        ).drop(*bounds)
