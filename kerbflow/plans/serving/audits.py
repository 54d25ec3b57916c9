"""Freshness, latency and location privacy audits for the serving layer."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from kerbflow.functions.calendar import seconds_between
from kerbflow.functions.scalars import literal
from kerbflow.operators.frames import union_by_name
from kerbflow.operators.statistics import describe_distribution
from kerbflow.operators.zones import ZoneMap
from kerbflow.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)

CENTRE_TOLERANCE_DEGREES = 0.005


@dataclass(frozen=True)
class ServiceLevel:
    """An SLO: a filter on ``value`` samples and a target condition on their statistics."""

    counted: str
    target: str


_FRESHNESS_SLO = ServiceLevel(
    counted="value > 0 AND value < 3600", target="p95_sec < 15"
)
SERVICE_LEVELS = {
    "position_age": _FRESHNESS_SLO,
    "position_delay": _FRESHNESS_SLO,
    "demand_interval": ServiceLevel(
        counted="value < 300", target="mean BETWEEN 25 AND 35"
    ),
    "match_latency": ServiceLevel(counted="true", target="p95_sec < 5"),
}


def check_service_levels(
    positions: DataFrame, stored_positions: DataFrame, windows: DataFrame, now: datetime
) -> DataFrame:
    """Check SLOs for stored position age, ingestion delay and demand window intervals.

    A zone has at most one window per 30 seconds, so sorting its windows in one task is safe.
    """
    previous_start = (
        "lag(window_start) OVER (PARTITION BY zone_id ORDER BY window_start)"
    )
    return _evaluate_targets(
        {
            "position_age": (
                stored_positions,
                seconds_between("event_time", literal(now)),
            ),
            "position_delay": (positions, seconds_between("event_time", "received_at")),
            "demand_interval": (
                windows,
                seconds_between(previous_start, "window_start"),
            ),
        }
    )


def match_latency(trips: DataFrame) -> DataFrame:
    """Check the request-to-match latency SLO, flooring latency at 0 for rider clock skew."""
    latency_expr = f"greatest({seconds_between('requested_at', 'matched_at')}, 0)"
    return _evaluate_targets({"match_latency": (trips, latency_expr)})


def _evaluate_targets(measures: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Summarize each measure, given as a DataFrame and a SQL expression, and check its SLO."""
    samples = union_by_name(
        df.selectExpr(f"'{name}' AS measure", f"{value_expr} AS value").filter(
            SERVICE_LEVELS[name].counted
        )
        for name, (df, value_expr) in measures.items()
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {SERVICE_LEVELS[name].target}" for name in measures
    )
    stats = describe_distribution(
        samples, list(measures), {"p95_sec": 0.95}, interpolate=False
    )
    return stats.selectExpr(
        "measure",
        "samples",
        "mean AS mean_sec",
        "min AS min_sec",
        "p95_sec",
        "max AS max_sec",
        f"IF(samples = 0, 'WARN', IF(CASE measure {when_clauses} END, 'PASS', 'FAIL')) AS verdict",
    )


@dataclass(frozen=True)
class PrivacyAudit:
    """Audit result: positions that match no zone centre, plus checked and leaking row counts."""

    leaks: DataFrame
    checked: int
    leaking: int

    @property
    def passed(self) -> bool:
        """True if no position exposes a taxi's actual location."""
        return self.leaking == 0


def audit_privacy(positions: DataFrame, zones: ZoneMap) -> PrivacyAudit:
    """Check that every published position matches a zone centre, and log the result."""
    selected = positions.select(
        "msg_id", "taxi_id", "zone_id", "event_time", "lon", "lat"
    )
    with_centres = zones.centred_near(
        selected, ("lon", "lat"), "centre_of", CENTRE_TOLERANCE_DEGREES
    )
    is_leak = "centre_of IS NULL"
    metric_exprs = {"checked": "count(*)", "leaking": f"count_if({is_leak})"}
    leaks, counts = checkpoint_with_metrics(with_centres, is_leak, **metric_exprs)
    audit = PrivacyAudit(leaks.drop("centre_of"), **counts)
    log.info(
        "privacy audit %s: %d positions checked, %d safe, %d leaking",
        "PASS" if audit.passed else "FAIL",
        audit.checked,
        audit.checked - audit.leaking,
        audit.leaking,
    )
    return audit
