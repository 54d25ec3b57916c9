"""Serving table, dashboard and audit queries as of the end of a data directory's logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.frames import with_columns
from kerbflow.plans.demand.queries import zone_daily_rate
from kerbflow.plans.dispatch.queries import match_with_fallback
from kerbflow.plans.messages.parsing import load_positions
from kerbflow.plans.serving import audits, dashboards
from kerbflow.sinks.reports import write_report
from kerbflow.sources.catalog import load, load_zones
from kerbflow.workspace import checkpoint, make_unique_path


def privacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published positions that are no zone centre and may reveal where a taxi was."""
    return audits.audit_privacy(
        load_positions(spark, data_dir), load_zones(spark, data_dir)
    ).leaks
