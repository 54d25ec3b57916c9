"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession

from kerbflow.operators.frames import named
from kerbflow.session import is_local, setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Without that setting it is a folder in the session's warehouse, unless the warehouse lies on one
    machine of several.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        shared_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        )
        if urlparse(shared_dir).scheme == "file" and not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
    shared_dir = shared_dir.rstrip("/")
    if urlparse(shared_dir).path not in (context.getCheckpointDir() or ""):
        context.setCheckpointDir(shared_dir)
    return shared_dir


def application_folder(spark: SparkSession, label: str) -> str:
    """Return a path in the shared directory scoped to this Spark application."""
    return f"{get_shared_folder(spark)}/kerbflow/{spark.sparkContext.applicationId}/{label}"


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return application_folder(spark, f"{label}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return it with truncated lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, condition: str = "true", /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows matching ``condition`` and compute metrics over all rows in the same pass."""
    observation = Observation()
    filtered = checkpoint(df.observe(observation, *named(metrics)).filter(condition))
    return filtered, observation.get


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back; use instead of :func:`checkpoint` for large data.

    Parquet provides compression, column pruning and size statistics for the optimizer. Upstream
    shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = make_unique_path(spark, label)
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


class ScratchTable:
    """A Parquet table at a unique path that a stream can overwrite in every micro-batch."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = make_unique_path(spark, label)

    def holding(self, df: DataFrame, partition_by: str) -> DataFrame:
        """Overwrite the whole table with ``df`` and read it back."""
        options = {"partitionOverwriteMode": "static", "parquet.block.size": 4 << 20}
        df.write.options(**options).parquet(self._folder, "overwrite", partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(self._folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
