"""Scaling a matrix to given row and column sums (iterative proportional fitting)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from kerbflow.functions.scalars import ratio
from kerbflow.operators.frames import MAX_BROADCAST_ROWS, with_columns, local_table
from kerbflow.workspace import checkpoint_with_metrics

MAX_ITERATIONS = 100_000


def balance(
    cells: DataFrame,
    row: str,
    column: str,
    tolerance: float = 1e-12,
    local_cells: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``flow``: the cell's positive ``weight`` times a factor per row and one per column.

    The factors make every row and column of flows sum to the same as its ``observed`` values,
    within a relative ``tolerance``. Up to ``local_cells`` cells the factors are fitted in memory;
    a larger matrix is scaled in place by alternating windows.
    """
    cells = with_columns(
        cells,
        _row_total=f"sum(observed) OVER (PARTITION BY {row})",
        _column_total=f"sum(observed) OVER (PARTITION BY {column})",
    )
    cells, size = checkpoint_with_metrics(cells, cells="count(*)")
    fit = _fit_in_memory if 0 < size["cells"] <= local_cells else _fit_by_windows
    return fit(cells, row, column, tolerance).drop("_row_total", "_column_total")


def _fit_in_memory(
    cells: DataFrame, row: str, column: str, tolerance: float
) -> DataFrame:
    table = cells.select(row, column, "weight", "observed").toArrow()
    row_ids, rows = np.unique(table[row].to_numpy(), return_inverse=True)
    column_ids, columns = np.unique(table[column].to_numpy(), return_inverse=True)
    weight = table["weight"].to_numpy()
    observed = table["observed"].to_numpy()
    row_totals = np.bincount(rows, observed)
    column_totals = np.bincount(columns, observed)

    def factors(totals: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.divide(totals, sums, out=np.zeros_like(totals), where=sums > 0)

    row_sums = np.bincount(rows, weight)
    for _ in range(MAX_ITERATIONS):
        row_factors = factors(row_totals, row_sums)
        column_factors = factors(
            column_totals, np.bincount(columns, weight * row_factors[rows])
        )
        row_sums = np.bincount(rows, weight * column_factors[columns])
        if np.allclose(row_factors * row_sums, row_totals, rtol=tolerance, atol=0):
            break
    else:
        raise ArithmeticError(f"the matrix did not balance in {MAX_ITERATIONS} sweeps")

    for key, ids, values in (
        (row, row_ids, row_factors),
        (column, column_ids, column_factors),
    ):
        fitted = zip(ids.tolist(), values.tolist(), strict=True)
        schema = f"{key} BIGINT, _{key}_factor DOUBLE"
        cells = cells.join(local_table(cells.sparkSession, fitted, schema), key)
    scaled = with_columns(cells, flow=f"weight * _{row}_factor * _{column}_factor")
    return scaled.drop(f"_{row}_factor", f"_{column}_factor")


def _fit_by_windows(
    cells: DataFrame, row: str, column: str, tolerance: float
) -> DataFrame:
    row_sum, column_sum = (
        f"sum(flow) OVER (PARTITION BY {key})" for key in (row, column)
    )
    cells = with_columns(
        cells, flow="weight", _row_sum=f"sum(weight) OVER (PARTITION BY {row})"
    )
    for _ in range(MAX_ITERATIONS):
        cells = with_columns(cells, flow=f"flow * {ratio('_row_total', '_row_sum', 0)}")
        cells = with_columns(
            cells, flow=f"flow * {ratio('_column_total', column_sum, 0)}"
        )
        cells, fit = checkpoint_with_metrics(
            with_columns(cells, _row_sum=row_sum),
            error=f"coalesce(max(abs({ratio('_row_sum', '_row_total')} - 1)), 0)",
        )
        if fit["error"] <= tolerance:
            return cells.drop("_row_sum")
    raise ArithmeticError(f"the matrix did not balance in {MAX_ITERATIONS} sweeps")
