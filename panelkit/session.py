"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "panelkit-work"


def local_session(app_name: str = "panelkit", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Build (or reuse) a local session with settings suited to small runs.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins are split at run time; the UI stays off.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, object
    store). When it is unset and the session runs in local mode, a private
    folder is created and registered, so that single-machine runs work without
    configuration; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="panelkit-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, WORK_SUBDIR, f"{label}-{uuid.uuid4().hex[:12]}")


def scale_settings(advisory_partition_mb: int = 128, max_split_mb: int = 256) -> dict[str, str]:
    """Session settings suited to very large inputs, to pass to a session builder.

    Adaptive execution sizes shuffle partitions from measured map output
    (``advisory_partition_mb`` each), coalesces small ones and splits skewed
    join partitions; scans are split into ``max_split_mb`` pieces; streaming
    state lives in RocksDB so keyed state (deduplication, windows) can exceed
    memory; the UI stays off.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": f"{max_split_mb}m",
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
