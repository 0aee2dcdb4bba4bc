"""A durable outbox: payloads are stored, then sent until each has a final receipt.

Payloads go out in waves.  The receipts of a wave are stored before the next
one starts, and only payloads without a final receipt are sent, so a restart,
a replayed batch or a second job over the same folder sends nothing again.
What a stop leaves open is the wave it hit: its payloads carry the same
idempotency key when they are sent once more.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.delivery import RECEIPT, Transport, attempt
from carelake.operators.repeats import split_by_repeats
from carelake.streaming import changelog

KEY = ["message_id", "filename", "digest"]
# With a request rate, a wave is what may be sent in so many seconds.
WAVE_SECONDS = 60


class Outbox:
    """Payloads and receipts under ``folder``, sent through ``transport`` at ``rate_per_second`` at most."""

    def __init__(self, spark: SparkSession, folder: str, transport: Transport, rate_per_second: float | None = None,
                 first_wait: float = 1.0, max_attempts: int = 6):
        self.spark = spark
        self.folder = folder
        self.transport = transport
        self.rate = rate_per_second
        self.first_wait = first_wait
        self.max_attempts = max_attempts
        # One sender keeps up about one request a second; more than the cores cannot run.
        cores = spark.sparkContext.defaultParallelism
        self.senders = max(1, min(cores, math.ceil(rate_per_second))) if rate_per_second else cores

    def put(self, payloads: DataFrame, batch_id: int = 0) -> None:
        """Store payloads (message_id, filename, payload); the same batch put again replaces itself."""
        rows = payloads.select("message_id", "filename", "payload").withColumn("digest", F.xxhash64("payload"))
        changelog.write_batch(rows, f"{self.folder}/payloads", batch_id)

    def receipts(self) -> DataFrame:
        """The last receipt of every payload that was ever sent."""
        waves = f"{self.folder}/receipts"
        if not changelog.exists(self.spark, waves):
            return self.spark.createDataFrame([], RECEIPT)
        return changelog.latest(self.spark, waves, KEY)

    def pending(self) -> DataFrame:
        """Payloads without a final receipt, with the number of attempts so far."""
        stored = f"{self.folder}/payloads"
        if not changelog.exists(self.spark, stored):
            return self.spark.createDataFrame([], "message_id string, filename string, digest bigint, payload string, attempts int")
        once, again = split_by_repeats(self.spark.read.parquet(stored).drop("batch_id"), *KEY)
        rows = once.unionByName(again.dropDuplicates(KEY))
        seen = self.receipts().select(*KEY, "attempts", "outcome")
        # A table of the receipts is built, and the payloads pass by it unsorted.
        return rows.join(seen.hint("shuffle_hash"), KEY, "left").where("outcome is null or outcome = 'THROTTLED'").select(
            *KEY, "payload", F.coalesce("attempts", F.lit(0)).alias("attempts"))

    def deliver(self) -> None:
        """Send until every payload has a final receipt; throttled ones wait twice as long after each try."""
        waves, wait = f"{self.folder}/receipts", self.first_wait
        number = changelog.next_batch(self.spark, waves)
        while True:
            changelog.compact(self.spark, waves, KEY, number)
            wave = self.pending()
            if wave.select(*KEY).isEmpty():
                return
            if self.rate:
                wave = wave.limit(max(1, int(self.rate * WAVE_SECONDS)))
            sent = attempt(wave, self.transport, self.senders, self.rate, self.max_attempts)
            changelog.write_batch(sent, waves, number)
            throttled = self.spark.read.parquet(f"{waves}/batch_id={number}").where("outcome = 'THROTTLED'")
            if throttled.isEmpty():
                wait = self.first_wait
            else:
                time.sleep(wait)
                wait *= 2
            number += 1
