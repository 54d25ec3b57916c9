"""SQL literals, numeric guards, binning and deterministic pseudo-random numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime

Value = str | bool | int | float | date | datetime | None

# Escape $ because Spark applies ${name} variable substitution even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Value) -> str:
    """Render a Python value as a SQL literal. Floats become DOUBLE, not SQL's default DECIMAL."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def is_finite(number: str) -> str:
    """Check that the number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"coalesce(abs({number}) < double('inf'), false)"


def finite_or_null(number: str) -> str:
    """Return the number if finite, otherwise null. Modulo infinity maps only infinities to NaN."""
    return f"nanvl(({number}) % double('inf'), NULL)"


def positive_or_null(number: str) -> str:
    """Return the number if it is finite and positive, otherwise null."""
    return f"IF({is_finite(number)} AND ({number}) > 0, {number}, NULL)"


def is_between(number: str, low: float, high: float) -> str:
    """Check whether the number is between ``low`` and ``high``, inclusive."""
    return f"(({number}) >= {literal(low)} AND ({number}) <= {literal(high)})"


def clamp(number: str, low: float, high: float) -> str:
    """Clamp the number to ``[low, high]``, preserving nulls."""
    clamped = f"least(greatest({number}, {literal(low)}), {literal(high)})"
    return f"IF(({number}) IS NULL, NULL, {clamped})"


def ratio(numerator: str, denominator: str, default: float | None = None) -> str:
    """Return ``numerator / denominator`` as a double, or ``default`` if the result is undefined."""
    quotient = f"try_divide(double({numerator}), {denominator})"
    return (
        quotient
        if default is None
        else f"coalesce({quotient}, {literal(float(default))})"
    )


def bucket(number: str, upper_bounds: Sequence[float], labels: Sequence[Value]) -> str:
    """Return the label of the first upper bound >= ``number``, or the last label if none is."""
    branches = " ".join(
        f"WHEN ({number}) <= {literal(bound)} THEN {literal(label)}"
        for bound, label in zip(upper_bounds, labels[:-1], strict=True)
    )
    return f"CASE {branches} WHEN ({number}) IS NOT NULL THEN {literal(labels[-1])} END"


def bin_index(value: str, bin_edges: Sequence[Value]) -> str:
    """Count the ``bin_edges`` <= ``value`` using binary search. Edges must be sorted ascending."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        left = build_search_expr(low, mid)
        right = build_search_expr(mid + 1, high)
        return f"IF(({value}) < {literal(bin_edges[mid])}, {left}, {right})"

    return build_search_expr(0, len(bin_edges))


def hash_uniform(salt: str | int, *keys: str) -> str:
    """Hash the salt and keys to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is deterministic across task retries and repartitioning.
    """
    return f"(shiftrightunsigned(xxhash64({literal(salt)}, {', '.join(keys)}), 11) / {2**53}D)"


def pseudonymise_id(identifier: str, num_buckets: int, salt: str) -> str:
    """Hash an identifier to a stable integer from 1 to ``num_buckets``, preserving nulls."""
    pseudonym = f"int(pmod(xxhash64({literal(salt)}, {identifier}), {num_buckets})) + 1"
    return f"IF(({identifier}) IS NULL, NULL, {pseudonym})"
