"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries and adaptive execution
# (runtime broadcast of small aggregates, partition coalescing, skew splits).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Settings for large clusters (hundreds of executors, logs of many terabytes). Shuffles start with many
# partitions and adaptive execution coalesces them to ~256 MB each, splits skewed partitions (one instrument
# may hold a large share of the rows) and broadcasts small sides from measured sizes. Scan splits of 256 MB
# keep tasks well inside executor memory.
CLUSTER_SETTINGS = {
    **SESSION_DEFAULTS,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    "spark.sql.autoBroadcastJoinThreshold": str(32 << 20),
    "spark.sql.files.maxPartitionBytes": str(256 << 20),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_settings(spark: SparkSession, overrides: dict | None = None) -> None:
    """Apply :data:`CLUSTER_SETTINGS` (and ``overrides``) to a running session's SQL configuration."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "assayqc") -> SparkSession:
    """Build (or reuse) a local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state (streaming checkpoints,
    incremental targets) write below this folder, never to a machine-local
    temporary directory. On a cluster the deployment must set it. A local
    session runs on one machine, so a new folder there will do.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:  # setting it again would nest a new folder in it
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="assayqc-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared work folder")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
