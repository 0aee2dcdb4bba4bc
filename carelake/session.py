"""Session defaults and the shared work folder.

Jobs that write (sinks, streams, checkpoints) put their files under the
folder named by ``spark.checkpoint.dir``: on a cluster that setting points at
shared storage every executor can reach.  Only a local session without the
setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every carelake job relies on: UTC day boundaries, adaptive
# execution (coalescing, skew splitting, join switching) and Arrow transfer
# for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local sessions run every task inside the driver JVM, so it gets the heap.
LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str = "local[*]", app: str = "carelake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with carelake's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="carelake-ckpt-")
    # spark.checkpoint.dir is fixed once the session starts; the context's
    # checkpoint folder is what later calls read back.
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's output, under the shared checkpoint folder."""
    path = os.path.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under ``path`` and read it back, so that several readers share one evaluation."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
