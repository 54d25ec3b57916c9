"""Cross-domain queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.chain import run_batch_chain
from kerbflow.workspace import make_unique_path


def batch_chain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from raw trips to KPIs and features, and report its stored outputs."""
    return run_batch_chain(spark, data_dir, make_unique_path(spark, "batch-chain"))
