"""Skew-resistant window operators that avoid sorting a whole key or table in one task.

A plain window shuffles all rows of a key to one task. These operators split each key's rows into
*blocks* along the sort order. Windows run within each block, and only one or two rows per block are
exchanged between blocks. Orders are SQL sort lists such as ``"received_at DESC, msg_id DESC"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc

from kerbflow.functions.scalars import bin_index
from kerbflow.operators.frames import with_columns, aggregate_by
from kerbflow.workspace import checkpoint

# SQL to combine an in-block aggregate with that of all preceding blocks. Either may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
}

# Spark applies a window group limit before the shuffle only for limits below this setting.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

_MAX_INLINE_BOUNDARIES = 32


def _over_clause(keys: Sequence[str], order: str, frame: str = "") -> str:
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition}ORDER BY {order} {frame})"


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: str, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in the ``rank`` column.

    With a small limit, each input task emits at most that many rows per key, so hot keys do not
    cause skew. With a large limit, rows are range-partitioned before they are numbered.
    """
    is_large_limit = limit >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING))
    return with_row_number(df, keys, order, rank, split=is_large_limit).filter(
        f"{rank} <= {limit}"
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: str,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add aggregates over the preceding rows of the same key, excluding the current row.

    Each aggregate is ``("sum" | "max", expression)``. With no preceding rows, a sum is 0 and a
    maximum is null. The ``block`` expression must be non-decreasing in ``order``, and neither it
    nor the keys may be null. ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_keys = [*keys, "_block"]
    total_exprs = {}
    offset_exprs = {}
    combined_exprs = {}
    for name, (function, value) in aggregates.items():
        offset_col = f"_carried_{name}"
        in_block_expr = (
            f"{function}({value}) {_over_clause(block_keys, order, preceding_frame)}"
        )
        total_exprs[offset_col] = f"{function}({value})"
        offset_exprs[offset_col] = (
            f"{function}({offset_col}) {_over_clause(keys, '_block', preceding_frame)}"
        )
        combined_exprs[name] = _COMBINE_TEMPLATES[function].format(
            in_block_expr, offset_col
        )
    with_block = with_columns(df, _block=block)
    offsets = with_columns(
        aggregate_by(with_block, *block_keys, **total_exprs), **offset_exprs
    )
    return with_columns(with_block.join(offsets, block_keys), **combined_exprs).drop(
        "_block", *offset_exprs
    )


def in_ranges(df: DataFrame, order: str) -> DataFrame:
    """Range-partition ``df`` by ``order``, add the partition id as ``range_id`` and checkpoint."""
    partitioned = df.repartitionByRange(*map(_parse_sort_column, order.split(", ")))
    return checkpoint(with_columns(partitioned, range_id="spark_partition_id()"))


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return ascending boundaries for up to ``num_ranges`` balanced blocks of an integer column."""
    if num_ranges < 2:
        return []
    fractions = ", ".join(f"{step / num_ranges}D" for step in range(1, num_ranges))
    quantiles = (
        f"percentile_approx({column}, array({fractions}), {10 * num_ranges + 1000})"
    )
    return sorted(set(df.selectExpr(quantiles).first()[0] or []))


def range_bucket_expr(df: DataFrame, column: str, num_ranges: int) -> str:
    """Return SQL for a row's block index, based on :func:`compute_range_boundaries`.

    The index is non-decreasing in ``column``. Short boundary lists are inlined in the query;
    longer ones use a binary search over an array.
    """
    boundaries = compute_range_boundaries(df, column, num_ranges)
    if len(boundaries) <= _MAX_INLINE_BOUNDARIES:
        return bin_index(column, boundaries)
    boundary_array = f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    next_index = (
        f"IF(get({boundary_array}, below + step - 1) <= {column}, below + step, below)"
    )
    return f"aggregate(array({steps}), 0, (below, step) -> {next_index})"


def _parse_sort_column(item: str) -> Column:
    name, _, direction = item.partition(" ")
    return {"": asc, "NULLS LAST": asc_nulls_last, "DESC": desc}[direction](name)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    split: bool = True,
) -> DataFrame:
    """Add the running total of ``value`` per key, including the current row.

    Pass ``split=False`` to skip range partitioning when every key is known to have few rows.
    """
    if not split:
        return with_columns(
            df,
            **{
                out: f"sum({value}) {_over_clause(keys, order, 'ROWS UNBOUNDED PRECEDING')}"
            },
        )
    # Range partitioning samples the input in an extra pass, so checkpoint it first.
    partitioned = in_ranges(checkpoint(df), ", ".join([*keys, order]))
    preceding_sums = with_preceding_aggregates(
        partitioned, keys, order, "range_id", **{out: ("sum", value)}
    )
    return with_columns(preceding_sums, **{out: f"{out} + {value}"}).drop("range_id")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: str, out: str, split: bool = True
) -> DataFrame:
    """Add consecutive 1-based row numbers per key. See :func:`with_running_total` for ``split``."""
    if split:
        return with_running_total(df, keys, order, "1", out)
    return with_columns(df, **{out: f"row_number() {_over_clause(keys, order)}"})


def with_lead_values(
    df: DataFrame, keys: Sequence[str], order: str, block: str, **values: str
) -> DataFrame:
    """Add expressions evaluated on the next row of the same key, or null for the key's last row.

    ``order`` must have no ties within a key, the values must not be null, and ``block`` must be
    non-decreasing in ``order``. Only each block's first and last rows are windowed across blocks.
    """
    block_window = _over_clause([*keys, "_block"], order)
    is_interior = f"lag(true) {block_window} AND lead(true) {block_window}"
    with_block_leads = with_columns(
        with_columns(df, _block=block),
        _lane=f"IF({is_interior}, _block, NULL)",
        **{name: f"lead({value}) {block_window}" for name, value in values.items()},
    )
    boundary_window = _over_clause([*keys, "_lane"], order)
    lead_exprs = {
        name: f"coalesce({name}, lead({value}) {boundary_window})"
        for name, value in values.items()
    }
    return with_columns(with_block_leads, **lead_exprs).drop("_block", "_lane")
