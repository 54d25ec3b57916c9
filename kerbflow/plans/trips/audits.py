"""Audits of the raw trip table: cleaning outcomes, fleet registry and call type distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbflow.functions.polyline import is_polyline
from kerbflow.functions.scalars import pseudonymise_id, ratio
from kerbflow.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    aggregate_by,
)
from kerbflow.plans.trips.curation import DEDUP_ORDER_COLUMNS
from kerbflow.sources.files import repartition_small_scan

FLEET_SIZE = 5000
FLEET_SALT = "fleet"

# A = dispatched, B = taxi stand, C = street hail.
CALL_TYPES = ("A", "B", "C")
DEFAULT_CALL_TYPE = "B"

_REJECT_RULES = {
    "missing_data": "missing_data",
    "empty_polyline": "coalesce(polyline, '') IN ('', '[]')",
    "bad_polyline": f"NOT {is_polyline('polyline')}",
}


def count_cleaning_outcomes(raw: DataFrame) -> DataFrame:
    """Count raw rows and distinct trip IDs for each cleaning and deduplication outcome."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in _REJECT_RULES.items()
    )
    flagged = with_columns_no_pushdown(
        repartition_small_scan(raw, "trip_id"), flaw=f"CASE {when_clauses} END"
    )
    dedup_exprs = (
        f"IF(flaw IS NULL, {column}, NULL) AS {column}"
        for column in DEDUP_ORDER_COLUMNS
    )
    versions = aggregate_by(flagged, "trip_id", "flaw", *dedup_exprs, copies="count(*)")
    # Sort on IS NULL first to match the NULLS LAST ordering used for deduplication.
    sort_keys = ", ".join(
        f"{column} IS NULL, {column}" for column in DEDUP_ORDER_COLUMNS
    )
    per_trip = aggregate_by(
        versions,
        "trip_id",
        usable="sum(copies) FILTER (WHERE flaw IS NULL)",
        like_kept=f"min_by(copies, struct({sort_keys})) FILTER (WHERE flaw IS NULL)",
        **{
            name: f"sum(copies) FILTER (WHERE flaw = '{name}')"
            for name in _REJECT_RULES
        },
    )
    row_count_exprs = {
        **{name: name for name in _REJECT_RULES},
        "kept": "IF(usable > 0, 1, 0)",
        "exact_repeat": "like_kept - 1",
        "conflicting_repeat": "usable - like_kept",
    }
    outcome_structs = ", ".join(
        f"struct('{name}' AS outcome, coalesce(sum({count_expr}), 0) AS row_count,"
        f" count_if({count_expr} > 0) AS trip_ids)"
        for name, count_expr in row_count_exprs.items()
    )
    return per_trip.selectExpr(f"array({outcome_structs}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def fleet_id(salt: str = FLEET_SALT) -> str:
    """Return SQL that pseudonymises ``taxi_id``. Keep the salt secret to make it irreversible."""
    return pseudonymise_id("taxi_id", FLEET_SIZE, salt)


def build_fleet_registry(raw: DataFrame, salt: str = FLEET_SALT) -> DataFrame:
    """Return one row per taxi with its raw row count and pseudonymised ID."""
    taxis = aggregate_by(
        raw.filter("taxi_id IS NOT NULL"), "taxi_id", row_count="count(*)"
    )
    return with_columns(taxis, fleet_id=fleet_id(salt))


def compute_call_type_shares(raw: DataFrame) -> DataFrame:
    """Compute each call type's raw row count and share; invalid types count only in the total."""
    count_exprs = {
        call_type: f"count_if(coalesce(call_type, '{DEFAULT_CALL_TYPE}') = '{call_type}')"
        for call_type in CALL_TYPES
    }
    return (
        aggregate_by(raw, total="count(*)", **count_exprs)
        .unpivot("total", list(CALL_TYPES), "call_type", "trips")
        .selectExpr("call_type", "trips", f"{ratio('trips', 'total', 0)} AS share")
    )
