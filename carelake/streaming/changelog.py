"""Exactly-once results from at-least-once ``foreachBatch`` sinks.

A micro-batch writes its rows under ``batch_id=<n>``, so a replayed batch
replaces its own output instead of adding to it.  Readers take the latest row
per key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one batch, in place of what an earlier try of it wrote; an empty batch leaves its mark too."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def _files(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the entries ``<prefix><number>`` in a folder, on any Hadoop file system."""
    fs, hpath = _files(spark, path)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix))


def exists(spark: SparkSession, path: str, before: int | None = None) -> bool:
    """True when ``path`` holds a written batch (one before ``before``, if given)."""
    return any(before is None or i < before for i in _numbers(spark, path, "batch_id="))


def next_batch(spark: SparkSession, path: str, before: int | None = None) -> int:
    """The number after the last written batch (of batches before ``before``, if given)."""
    return max((i for i in _numbers(spark, path, "batch_id=") if before is None or i < before), default=-1) + 1


def read_all(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Every written row; with ``before``, only rows of earlier batches.

    A batch that reads state must pass its own id as ``before``: when it is
    replayed after a failure, its own earlier output is then not mistaken for
    prior state.  The filter prunes ``batch_id`` partitions.
    """
    rows = spark.read.parquet(path)
    return rows if before is None else rows.where(F.col("batch_id") < F.lit(int(before)))


# ---------------------------------------------------------------------------
# Compacted state
# ---------------------------------------------------------------------------

# A snapshot is written after so many batches.
BATCHES_PER_SNAPSHOT = 20


def _snapshot_path(path: str, upto: int) -> str:
    return f"{path}_snapshots/upto={upto}"


def _snapshots(spark: SparkSession, path: str, before: int | None) -> list[int]:
    """Batches up to which a finished snapshot holds the state."""
    found = [i for i in _numbers(spark, f"{path}_snapshots", "upto=") if before is None or i < before]
    while found:
        fs, done = _files(spark, f"{_snapshot_path(path, found[-1])}/_SUCCESS")
        if fs.exists(done):
            break
        found.pop()
    return found


def _state(spark: SparkSession, path: str, keys: list[str], before: int | None) -> DataFrame | None:
    """The row of the highest batch per ``keys``, with its ``batch_id``: the last snapshot and the batches after it."""
    ids = [i for i in _numbers(spark, path, "batch_id=") if before is None or i < before]
    if not ids:
        return None
    snapshots = _snapshots(spark, path, before)
    since = [i for i in ids if not snapshots or i > snapshots[-1]]
    parts = [spark.read.parquet(_snapshot_path(path, snapshots[-1]))] if snapshots else []
    if since:
        parts.append(spark.read.option("basePath", path).parquet(*(f"{path}/batch_id={i}" for i in since)))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in keys]
    agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return agg.select(*keys, "_v.*")


def latest(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The row of the highest batch per ``keys`` (of batches before ``before``, if given)."""
    return _state(spark, path, keys, before).drop("batch_id")


def compact(spark: SparkSession, path: str, keys: list[str], batch_id: int, every: int = BATCHES_PER_SNAPSHOT) -> None:
    """Write a snapshot of the state before ``batch_id`` once ``every`` batches were added since the last one.

    Later batches read the snapshot and what came after it, not the whole
    history, which stays in place.
    """
    snapshots = _snapshots(spark, path, batch_id)
    since = [i for i in _numbers(spark, path, "batch_id=") if (not snapshots or i > snapshots[-1]) and i < batch_id]
    if len(since) >= every:
        _state(spark, path, keys, batch_id).write.mode("overwrite").parquet(_snapshot_path(path, since[-1]))


# ---------------------------------------------------------------------------
# Batches with several outputs
# ---------------------------------------------------------------------------

def commit(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Mark all outputs of a batch as complete; the last thing a batch does."""
    fs, mark = _files(spark, f"{folder}/_commits/{batch_id}")
    fs.create(mark, True).close()


def committed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rows of the output ``name`` from complete batches only."""
    return read_all(spark, f"{folder}/{name}", before=max(_numbers(spark, f"{folder}/_commits", ""), default=-1) + 1)


def run_available_now(stream: DataFrame, on_batch, checkpoint: str) -> None:
    """Process everything available now through ``on_batch``, then stop."""
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
