"""Session construction and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the panel workloads at any scale: adaptive execution
# re-plans joins and shuffle sizes from runtime statistics and splits skewed
# partitions; the session time zone is pinned so dates never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Partitioned table writes may create tens of thousands of partitions.
    "spark.hadoop.hive.exec.dynamic.partition": "true",
    "spark.hadoop.hive.exec.dynamic.partition.mode": "nonstrict",
    "spark.hadoop.hive.exec.max.dynamic.partitions": "100000",
    "spark.ui.enabled": "false",
    # Streaming state (running maxima, seen keys) kept in RocksDB on local
    # disk and checkpointed, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "epipanel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    Dynamic-partition limits only take effect when set before the session
    starts, so they are part of the builder, not set on a running session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Uses ``spark.checkpoint.dir`` when the session sets it; only a session
    without one (a local test run) gets a folder under the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured.rstrip("/") if configured else warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse location, as a URI or path without trailing slash."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Default root for folder outputs (Parquet reports, index bulk files)."""
    return warehouse_root(spark) + "/epipanel_outputs"


def unique_suffix() -> str:
    """A short random suffix for run-scoped names."""
    return uuid.uuid4().hex[:12]
