"""Taking failed documents through the clinical flow again, from their original bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import state
from carelake.streaming import changelog
from carelake.streaming.clinical import ClinicalIngest

# Events of a retry sort after every imported event of a message.
RETRY_SEQ = 10**15


def retry_failed_documents(spark: SparkSession, landed: DataFrame, events: DataFrame, registry: DataFrame, notifications: DataFrame,
                           folder: str, **settings) -> DataFrame:
    """Retry every landed message whose latest status is FAILED: (message_id, previous_error, verdict, status).

    Failed owners give up their hash claims first, so a document is no
    duplicate of its own failure.  New ledger events and claims are added to
    those given, under ``folder``; a later run over it takes up only what
    failed again.  ``settings`` go to ``ClinicalIngest``.
    """
    log, claims = f"{folder}/events", f"{folder}/claims"
    run = changelog.next_batch(spark, log)
    events = events.select("message_id", "seq", "status", "error", "creation_date")
    if run:
        events = events.unionByName(changelog.read_all(spark, log).drop("batch_id"))
        registry = registry.unionByName(changelog.read_all(spark, claims).drop("batch_id"))
    failed = state.status_ledger(events).where("status = 'FAILED'").select("message_id", F.col("error").alias("previous_error"))
    files = landed.join(failed, "message_id", "left_semi")
    first = files.groupBy("message_id").agg(F.min_by(F.struct(*(c for c in files.columns if c != "message_id")), F.struct("arrived_at", "key")).alias("f"))
    flow = ClinicalIngest(spark, f"{folder}/run-{run}", state.hash_release(registry, events), events.join(failed, "message_id", "left_anti"), notifications, **settings)
    flow(first.select("message_id", "f.*"), 0)

    judged = flow.output("classified").select("message_id", F.col("reason").alias("rejected"))
    verdict = F.when(F.col("verdict") == "DUPLICATED", "duplicate").otherwise(F.lower("verdict"))
    verdicts = flow.output("verdicts").select("message_id", verdict.alias("verdict"))
    outcome = flow.output("ledger").select("message_id", "status", "reason")
    error = F.when(F.col("status") == "FAILED", F.to_json(F.struct(F.lit("RetryFailed").alias("Error"), F.col("reason").alias("Cause"))))
    changelog.write_batch(flow.output("claims").drop("batch_id").select(registry.columns), claims, run)
    result = outcome.join(judged, "message_id").join(verdicts, "message_id", "left").join(failed, "message_id").select(
        "message_id", "previous_error", F.coalesce("rejected", "verdict").alias("verdict"), "status")
    result.write.mode("overwrite").parquet(f"{folder}/run-{run}/result")
    # The events come last: until they are written, the messages still count as failed.
    changelog.write_batch(outcome.select("message_id", F.lit(RETRY_SEQ + run).alias("seq"), "status", error.alias("error"),
                                         F.unix_timestamp().alias("creation_date")), log, run)
    return spark.read.schema(result.schema).parquet(f"{folder}/run-{run}/result")
