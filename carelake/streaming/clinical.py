"""Clinical ingest: landed documents through classification, deduplication,
conversion, flattening and delivery, one micro-batch at a time.

Order inside a batch: archive the raw bytes, drop messages the ledger has
seen, classify, judge content hashes, convert the leading documents and
write their bundles, flatten the written bundles into the five tables,
deliver, quarantine what failed and release its hash claims, write the ledger
last, and mark the batch as complete.

All state a batch reads comes from earlier batches or the given prior tables,
so a replay of a batch produces the same rows and overwrites its own output.
Payloads go through an outbox whose receipts outlive the batch, so a replay
sends nothing again.  The prior tables are reduced once at the start, and the
stream's own state is compacted, so a batch does not reread the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import convert, delivery, fhir, intake, state
from carelake.sinks import writers
from carelake.sinks.outbox import Outbox
from carelake.sources.bundles import parse_bundles
from carelake.streaming import changelog

LEDGER = "message_id string, status string, reason string, announced_at timestamp"


class ClinicalIngest:
    """The per-batch logic of the clinical stream, writing under ``folder``.

    Outputs, each with its ``batch_id``: ``raw_archive``, ``classified``,
    ``verdicts``, ``claims``, ``bundles``, ``tables/<name>``, ``results``,
    ``quarantine`` (message_id, key, arrived_at, md5, reason), ``releases``
    (claims given up by failed owners) and ``ledger``.  ``output`` reads their complete batches.
    """

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame, events: DataFrame, notifications: DataFrame,
                 run_date: str = "2022-01-01", transport: delivery.Transport | None = None, rate_per_second: float | None = None):
        self.spark = spark
        self.folder = folder
        self.run_date = run_date
        self.outbox = Outbox(spark, self.path("outbox"), transport or delivery.folder_transport(self.path("fhir_store")), rate_per_second)
        # The last event of each message stands for all of them.  Only completion counts, and texts would have to be sorted.
        last = events.groupBy("message_id").agg(F.max_by(F.col("status") == "COMPLETED", "seq").alias("done"), F.max("seq").alias("seq"))
        last = last.select("message_id", F.when(F.col("done"), "COMPLETED").alias("status"), "seq")
        self.events = self._reduced("events", last)
        self.registry = self._reduced("registry", registry.where("scope = 'document'"))
        self.announced = self._reduced("announced", notifications.groupBy("message_id").agg(F.min("sent_at").alias("announced_at")))

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def _reduced(self, name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(self.path(f"prior/{name}"))
        return self.spark.read.schema(rows.schema).parquet(self.path(f"prior/{name}"))

    def output(self, name: str) -> DataFrame:
        return changelog.committed(self.spark, self.folder, name)

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Store one output of the batch and read it back."""
        changelog.write_batch(rows, self.path(name), batch_id)
        return self.spark.read.schema(rows.schema).parquet(os.path.join(self.path(name), f"batch_id={batch_id}"))

    def _no_rows(self, schema: str) -> DataFrame:
        """An empty table that needs no Python worker."""
        return self.spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")

    def _ledger(self, batch_id: int) -> DataFrame:
        """Outcomes of earlier batches."""
        changelog.compact(self.spark, self.path("ledger"), ["message_id"], batch_id)
        if not changelog.exists(self.spark, self.path("ledger"), before=batch_id):
            return self._no_rows(LEDGER)
        return changelog.latest(self.spark, self.path("ledger"), ["message_id"], before=batch_id)

    def _held_claims(self, ledger: DataFrame, batch_id: int) -> DataFrame:
        """Hashes that a document of an earlier batch completed with: (md5, holder); failed owners hold none."""
        changelog.compact(self.spark, self.path("claims"), ["md5"], batch_id)
        if not changelog.exists(self.spark, self.path("claims"), before=batch_id):
            return self._no_rows("md5 string, holder string")
        claims = changelog.latest(self.spark, self.path("claims"), ["md5"], before=batch_id)
        done = ledger.where("status = 'COMPLETED'").select(F.col("message_id").alias("holder"))
        return claims.select("md5", F.col("owner_id").alias("holder")).join(done, "holder", "left_semi")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A file may hold all its rows in one block, which one task reads.  It is read once, and its rows are dealt to all cores.
        parts = max(self.spark.sparkContext.defaultParallelism, batch.rdd.getNumPartitions())
        landed = batch.repartition(parts, "message_id", "key", "arrived_at").persist()
        try:
            self._process(landed, batch_id)
        finally:
            landed.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        writers.write_partitioned(
            writers.document_archive_rows(batch, self.run_date).withColumn("batch_id", F.lit(batch_id)),
            self.path("raw_archive"), ["year", "month", "day", "batch_id"])
        ledger = self._ledger(batch_id)
        seen = self.events.select("message_id").union(ledger.select("message_id"))
        fresh = batch.join(seen, "message_id", "left_anti")
        classified = intake.classify(fresh.select("message_id", "channel", "key", "arrived_at", "content"))
        judged = self._write(classified.withColumn("md5", F.md5("content")).drop("content"), "classified", batch_id)

        first = judged.where("status = 'VALID'").groupBy("message_id").agg(
            F.min_by(F.struct("key", "arrived_at", "md5", "doc_format"), F.struct("arrived_at", "key")).alias("f")).select("message_id", "f.*")
        verdicts = self._write(self._verdicts(first, ledger, batch_id), "verdicts", batch_id)
        claims = state.new_claims(verdicts, "owner_id", F.lit("document"), "document", F.unix_timestamp("arrived_at"))
        claims = self._write(claims, "claims", batch_id)

        outcome = self._process_leads(fresh, verdicts.where("verdict = 'LEAD'"), batch_id)
        follow = verdicts.where("verdict = 'FOLLOW'").select("message_id", "owner_id").join(
            outcome.withColumnRenamed("message_id", "owner_id"), "owner_id", "left").select("message_id", "reason")
        # A message with a VALID row is judged by it; the others take the reason of their earliest row.
        failed_intake = judged.join(first, "message_id", "left_anti").groupBy("message_id").agg(
            F.min_by("reason", F.struct("arrived_at", "key")).alias("reason"))
        status = F.when(F.col("reason").isNull(), "COMPLETED").otherwise("FAILED")
        results = outcome.union(follow).union(failed_intake).select("message_id", status.alias("status"), "reason").union(
            verdicts.where("verdict = 'DUPLICATED'").select("message_id", F.lit("DUPLICATED"), F.lit("duplicate")))
        results = self._write(results, "results", batch_id)

        failed = results.where("status = 'FAILED'").select("message_id", "reason")
        earliest = judged.groupBy("message_id").agg(F.min_by(F.struct("key", "arrived_at", "md5"), F.struct("arrived_at", "key")).alias("f"))
        self._write(failed.join(earliest, "message_id").select("message_id", "f.*", "reason"), "quarantine", batch_id)
        owners = failed.select(F.col("message_id").alias("owner_id"))
        self._write(claims.join(owners, "owner_id", "left_semi").select("md5", "scope", "owner_id"), "releases", batch_id)
        self._write(results.join(self.announced, "message_id", "left"), "ledger", batch_id)
        changelog.commit(self.spark, self.folder, batch_id)

    def _verdicts(self, first: DataFrame, ledger: DataFrame, batch_id: int) -> DataFrame:
        """Duplicates of documents completed before the stream; leads; and followers, of this batch or of an earlier one."""
        judged = state.content_dedup(first, self.registry, self.events)
        held = self._held_claims(ledger, batch_id)
        follows = F.col("holder").isNotNull() & (F.col("verdict") != "DUPLICATED")
        return judged.join(held, "md5", "left").select(
            "message_id", "md5", F.when(follows, "FOLLOW").otherwise(F.col("verdict")).alias("verdict"),
            F.when(follows, F.col("holder")).otherwise(F.col("owner_id")).alias("owner_id"),
        ).join(first.select("message_id", "key", "arrived_at", "doc_format"), "message_id")

    def _process_leads(self, fresh: DataFrame, leads: DataFrame, batch_id: int) -> DataFrame:
        """Convert, flatten and deliver; (message_id, reason), where reason is the stage that failed or null."""
        chosen = leads.select("message_id", "key", "arrived_at", "doc_format", "md5")
        # The lead is the exact landed row that the verdict chose; only exact copies of it remain to drop.
        documents = fresh.withColumn("md5", F.md5("content")).join(chosen, ["message_id", "key", "arrived_at", "md5"]).dropDuplicates(["message_id"])
        written = self._write(convert.convert_documents(documents), "bundles", batch_id)
        converted = written.where("status = 'CONVERTED'").select(
            "message_id", "file_name", F.to_timestamp(F.lit(self.run_date)).alias("written_at"), "bundle")
        judged = self._write(fhir.with_verdict(parse_bundles(converted)), "judged", batch_id)
        writers.write_clinical_tables(fhir.clinical_tables(judged), self.path("tables"), self.run_date, batch_id)
        accepted = judged.select("message_id", "accepted")
        sendable = converted.join(accepted.where("accepted"), "message_id", "left_semi")
        self.outbox.put(delivery.transaction_bundle(sendable), batch_id)
        self.outbox.deliver()
        created = self.outbox.receipts().groupBy("message_id").agg(F.bool_or(F.col("outcome") == "CREATED").alias("delivered"))
        stage = F.when(F.col("status") != "CONVERTED", "conversion").when(~F.coalesce("accepted", F.lit(False)), "datasets").when(
            ~F.coalesce("delivered", F.lit(False)), "delivery")
        return written.select("message_id", "status").join(accepted, "message_id", "left").join(created, "message_id", "left").select(
            "message_id", stage.alias("reason"))


def clinical_ingest(spark: SparkSession, landed_stream: DataFrame, registry: DataFrame, events: DataFrame, notifications: DataFrame,
                    folder: str, **settings) -> DataFrame:
    """Run the stream over everything available and return (message_id, status, reason)."""
    step = ClinicalIngest(spark, folder, registry, events, notifications, **settings)
    changelog.run_available_now(landed_stream, step, os.path.join(folder, "_checkpoint"))
    if not changelog.exists(spark, step.path("ledger")):
        return spark.createDataFrame([], LEDGER).select("message_id", "status", "reason")
    return changelog.latest(spark, step.path("ledger"), ["message_id"]).select("message_id", "status", "reason")
