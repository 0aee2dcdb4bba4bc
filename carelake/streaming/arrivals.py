"""Running counts of landed documents and bytes per channel and hour.

Each micro-batch keeps the rows that no earlier batch had, without their
content, and adds them to the totals.  Late rows count in their own hour.  A
batch reads only what earlier batches wrote, so a replay changes nothing.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.time import utc_hour
from carelake.streaming import changelog

ROW_IDENTITY = ["message_id", "request_id", "channel", "bucket", "key", "arrived_at", "md5"]


class ArrivalCounts:
    """Adds each batch to the totals under ``folder``; every batch of ``counts`` holds all groups."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.rows = os.path.join(folder, "rows")
        self.counts = os.path.join(folder, "counts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("message_id", "request_id", "channel", "bucket", "key", "arrived_at",
                            F.md5("content").alias("md5"), F.octet_length("content").alias("size")).dropDuplicates(ROW_IDENTITY)
        if changelog.exists(self.spark, self.rows, before=batch_id):
            seen = changelog.read_all(self.spark, self.rows, before=batch_id).select(*(F.col(c).alias(f"seen_{c}") for c in ROW_IDENTITY))
            rows = rows.join(seen, reduce(and_, (F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in ROW_IDENTITY)), "left_anti")
        changelog.write_batch(rows, self.rows, batch_id)
        new = self.spark.read.schema(rows.schema).parquet(f"{self.rows}/batch_id={batch_id}")
        totals = new.groupBy("channel", utc_hour(F.col("arrived_at")).alias("hour")).agg(
            F.count(F.lit(1)).alias("n_files"), F.sum("size").cast("bigint").alias("n_bytes"))
        if changelog.exists(self.spark, self.counts, before=batch_id):
            totals = totals.unionByName(self.totals(batch_id)).groupBy("channel", "hour").agg(
                F.sum("n_files").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
        changelog.write_batch(totals, self.counts, batch_id)

    def totals(self, before: int | None = None) -> DataFrame:
        """(channel, hour, n_files, n_bytes) after the last batch, or the last one before ``before``."""
        last = changelog.next_batch(self.spark, self.counts, before) - 1
        return self.spark.read.parquet(f"{self.counts}/batch_id={last}")


def document_arrivals_stream(spark: SparkSession, landed_stream: DataFrame, folder: str) -> DataFrame:
    """Run the stream over everything available and return the totals."""
    step = ArrivalCounts(spark, folder)
    changelog.run_available_now(landed_stream, step, os.path.join(folder, "_checkpoint"))
    return step.totals()
