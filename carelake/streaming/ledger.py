"""The latest-status ledger maintained from a stream of ledger events.

Each micro-batch stores the events that no earlier batch had, merges them into
the ledger rows of the messages they touch and writes those rows as a changelog
batch; the current ledger is the latest changelog row per message.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import state
from carelake.streaming import changelog


class LedgerMerge:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.events = f"{path}_events"

    def _new_events(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Events of the batch that no earlier batch had, stored."""
        if changelog.exists(self.spark, self.events, before=batch_id):
            seen = changelog.read_all(self.spark, self.events, before=batch_id).select("message_id", "seq")
            batch = batch.join(seen, ["message_id", "seq"], "left_anti")
        changelog.write_batch(batch, self.events, batch_id)
        return self.spark.read.schema(batch.schema).parquet(f"{self.events}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changelog.compact(self.spark, self.path, ["message_id"], batch_id)
        events = self._new_events(batch, batch_id)
        touched = events.select("message_id").distinct()
        if changelog.exists(self.spark, self.path, before=batch_id):
            stored = changelog.latest(self.spark, self.path, ["message_id"], before=batch_id).join(
                touched, "message_id", "left_semi")
        else:
            stored = self.spark.createDataFrame(
                [], "message_id string, status string, error string, last_seq bigint, n_events bigint, "
                    "first_seen bigint, last_update bigint")
        merged = state.merge_ledger(stored, events)
        changelog.write_batch(merged, self.path, batch_id)


def status_ledger_stream(spark: SparkSession, events_stream: DataFrame, folder: str) -> DataFrame:
    path = os.path.join(folder, "ledger")
    changelog.run_available_now(events_stream, LedgerMerge(spark, path), os.path.join(folder, "_checkpoint"))
    return changelog.latest(spark, path, ["message_id"]).select(*state.LEDGER_COLUMNS)
