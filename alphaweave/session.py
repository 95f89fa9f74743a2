"""Spark session helpers.

The library never picks storage locations on its own: iterative operators cut
their lineage with reliable checkpoints, and jobs that materialise
intermediate tables write them below the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names a shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "alphaweave",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  Raises when neither is set: callers such as tests set one
    explicitly instead of the library guessing a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/alphaweave-{label}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write ``table`` below the checkpoint folder and read it back.

    Later steps start from files that outlive any executor. The planner sees the written
    size; a checkpointed frame would keep an estimate that every join in a loop multiplies.
    """
    spark = table.sparkSession
    path = scratch_path(spark, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
