"""Capacity ingest: workbooks and CSV reports through archive, duplicate check,
split and catalog, one micro-batch at a time, with a run log per file.

A file is an EXCEPTION when its bytes are a duplicate (registered to a
completed owner, or following a lead that completes), when a workbook's name
has no real date, or when a workbook cannot be read.  Everything else
COMPLETES.  The log has an entry when a file's run starts and one when it
ends, and each exception leaves a notice.

A batch parses its workbooks once, stores the rows and derives everything
else from them.  It reads the state of earlier batches only, and what it
writes replaces what an earlier try of the same batch wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import capacity, state
from carelake.sinks import catalog, writers
from carelake.sources import workbooks as wb
from carelake.streaming import changelog

RUN_LOG = "key string, feed string, arrived_at timestamp, status string, reason string"


def capacity_file_stream(workbook_stream: DataFrame, csv_stream: DataFrame) -> DataFrame:
    """One stream of capacity files: (key, arrived_at, kind, content as bytes)."""
    books = workbook_stream.select("key", "arrived_at", F.lit("workbook").alias("kind"), "content")
    reports = csv_stream.select("key", "arrived_at", F.lit("csv").alias("kind"), F.encode("content", "UTF-8").alias("content"))
    return books.unionByName(reports)


class CapacityIngest:
    """The per-batch logic of the capacity stream.

    Outputs under ``folder``: ``raw_archive``, ``sheet_rows``, ``claims``,
    ``started`` and ``run_log``, ``notices``, and the catalog tables in
    ``tables``.
    """

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame, events: DataFrame, run_date: str = "2022-01-01"):
        self.spark = spark
        self.folder = folder
        self.registry = registry
        self.events = events.select("message_id", "seq", "status")
        self.run_date = run_date

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        changelog.write_batch(rows, self.path(name), batch_id)
        return self.spark.read.schema(rows.schema).parquet(os.path.join(self.path(name), f"batch_id={batch_id}"))

    def _led(self, batch_id: int) -> DataFrame:
        """Hashes whose lead completed in an earlier batch."""
        changelog.compact(self.spark, self.path("claims"), ["md5"], batch_id)
        if not changelog.exists(self.spark, self.path("claims"), before=batch_id):
            return self.spark.createDataFrame([], "md5 string")
        return changelog.latest(self.spark, self.path("claims"), ["md5"], before=batch_id).select("md5")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        feed, _ = capacity.route(F.col("key"))
        files = batch.withColumn("feed", feed).where("feed is not null").withColumn("md5", F.md5("content"))
        writers.write_partitioned(writers.workbook_archive_rows(files, self.run_date).withColumn("batch_id", F.lit(batch_id)),
                                  self.path("raw_archive"), ["year", "month", "day", "batch_id"])
        started = self._write(capacity.snapshot_date(files.drop("content")).select(
            "key", "feed", "arrived_at", "kind", "md5", (F.col("status") != "OK").alias("undated")), "started", batch_id)
        rows = self._write(wb.sheet_rows(files.where("kind = 'workbook'")), "sheet_rows", batch_id)

        broken = rows.where("error is not null").select("key", "md5", F.lit(True).alias("broken")).distinct()
        own_fault = F.when((F.col("kind") == "workbook") & F.col("undated"), "bad_date").when(F.col("broken"), "unreadable")
        runs = started.join(broken, ["key", "md5"], "left").withColumn("fault", own_fault).drop("undated", "broken")
        verdicts = state.feed_dedup(started.select("key", "arrived_at", "md5").distinct(), self.registry, self.events)
        led = self._led(batch_id).withColumn("led", F.lit(True))
        judged = runs.join(verdicts.select("key", "arrived_at", "md5", "verdict"), ["key", "arrived_at", "md5"]).join(led, "md5", "left")
        lead = F.when((F.col("verdict") == "LEAD") & F.col("led").isNull(), F.col("fault").isNull())
        leads = judged.groupBy("md5").agg(F.bool_or(lead).alias("lead_completes"))
        follows = F.col("led").isNotNull() | ((F.col("verdict") == "FOLLOW") & F.coalesce("lead_completes", F.lit(False)))
        reason = F.when((F.col("verdict") == "DUPLICATED") | follows, "duplicate").otherwise(F.col("fault"))
        log = judged.join(leads, "md5").select(
            "key", "feed", "arrived_at", F.when(reason.isNull(), "COMPLETED").otherwise("EXCEPTION").alias("status"), reason.alias("reason"), "md5", "kind")
        # Rows that are equal get equal outcomes, so a file sent three times has three entries.
        log = self._write(log, "ended", batch_id)

        done = log.where("status = 'COMPLETED'").select("key", "md5").distinct()
        self._write(done.groupBy("md5").agg(F.min("key").alias("owner_id")), "claims", batch_id)
        self._publish(rows.join(done, ["key", "md5"], "left_semi"), files.where("kind = 'csv'").join(done, ["key", "md5"], "left_semi"), batch_id)
        self._write(log.where("status = 'EXCEPTION'").select("key", "feed", "arrived_at", "reason"), "notices", batch_id)
        self._write(log.drop("md5", "kind"), "run_log", batch_id)
        changelog.commit(self.spark, self.folder, batch_id)

    def _publish(self, sheets: DataFrame, reports: DataFrame, batch_id: int) -> None:
        """Write the batch's sheets and reports as files of their catalog tables."""
        filed = capacity.capacity_csv_ingest(reports.withColumn("content", F.decode("content", "UTF-8")))
        tables = capacity.sheet_table_rows(sheets).unionByName(
            capacity.report_table_rows(capacity.capacity_csv_rows(filed), filed.select("type", "day", "name", "key")))
        rows = self._write(tables, "table_rows", batch_id)
        catalog.publish(self.spark, rows, capacity.table_discovery(rows), self.path("tables"))

    def run_log(self) -> DataFrame:
        """Every entry of the log: IN_PROGRESS when a run starts, then how it ended."""
        starts = changelog.read_all(self.spark, self.path("started")).select(
            "key", "feed", "arrived_at", F.lit("IN_PROGRESS").alias("status"), F.lit(None).cast("string").alias("reason"))
        return starts.unionByName(changelog.read_all(self.spark, self.path("run_log")).drop("batch_id"))


def capacity_ingest(spark: SparkSession, files_stream: DataFrame, registry: DataFrame, events: DataFrame,
                    folder: str, run_date: str = "2022-01-01") -> DataFrame:
    """Run the stream over everything available and return how each file's run ended."""
    step = CapacityIngest(spark, folder, registry, events, run_date)
    changelog.run_available_now(files_stream, step, os.path.join(folder, "_checkpoint"))
    if not changelog.exists(spark, step.path("run_log")):
        return spark.createDataFrame([], RUN_LOG)
    return changelog.read_all(spark, step.path("run_log")).drop("batch_id")
