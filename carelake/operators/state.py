"""Control state: the message ledger, content-hash claims, failures and the backlog.

State lives in ordinary tables of append-only events.  The latest status
of a message is ``max_by(..., seq)`` over its events, an aggregation that
combines map-side, so no message's history is ever gathered in one place.
Deduplication verdicts depend on the owner's *later* outcome, so they are
joins against the ledger rather than a streaming deduplication operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.time import epoch_seconds_date, utc_date

LEDGER_COLUMNS = ["message_id", "status", "error", "last_seq", "n_events", "first_seen", "last_update"]


# ---------------------------------------------------------------------------
# Ledger
# ---------------------------------------------------------------------------

def status_ledger(events: DataFrame) -> DataFrame:
    """Latest status and error per message; repeated events (equal seq) count once."""
    agg = events.groupBy("message_id").agg(
        F.max_by(F.struct("status", "error", "seq", "creation_date"), "seq").alias("l"),
        F.count_distinct("seq").alias("n_events"),
        F.min("creation_date").alias("first_seen"),
    )
    return agg.select("message_id", "l.status", "l.error", F.col("l.seq").alias("last_seq"),
                      "n_events", "first_seen", F.col("l.creation_date").alias("last_update"))


def merge_ledger(stored: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Merge a batch of events into a stored ledger.

    The batch is reduced to ledger rows first, then both are combined per
    message: the row with the higher seq wins, counts add up and the first
    sighting is the least.  Events must not be in both the stored ledger and
    the batch (the stream drops repeats before merging).
    """
    update = status_ledger(batch_events)
    both = stored.select(*LEDGER_COLUMNS).unionByName(update.select(*LEDGER_COLUMNS))
    agg = both.groupBy("message_id").agg(
        F.max_by(F.struct("status", "error", "last_seq", "last_update"), "last_seq").alias("l"),
        F.sum("n_events").alias("n_events"),
        F.min("first_seen").alias("first_seen"),
    )
    return agg.select("message_id", "l.status", "l.error", "l.last_seq", "n_events", "first_seen",
                      "l.last_update")


def latest_status(events: DataFrame) -> DataFrame:
    """(message_id, latest) from the highest-seq event of each message."""
    return events.groupBy("message_id").agg(F.max_by("status", "seq").alias("latest"))


def stage_gate(landed: DataFrame, events: DataFrame, expected: str = "VALID") -> DataFrame:
    """Messages whose latest status is ``expected`` are ready; all others are rejected."""
    ids = landed.select("message_id").distinct()
    joined = ids.join(latest_status(events), "message_id", "left")
    ready = F.coalesce(F.col("latest") == F.lit(expected), F.lit(False))
    return joined.select(
        "message_id", F.col("latest").alias("latest_status"),
        F.when(ready, "ready").otherwise("rejected").alias("verdict"),
        F.when(ready, F.col("latest")).otherwise(F.lit("FAILED")).alias("status"),
    )


def finalize_backlog(landed: DataFrame, events: DataFrame, as_of: Column) -> DataFrame:
    """Completed files are retired; everything else, including unknown messages, is backlog."""
    files = landed.groupBy("message_id", "key").agg(F.min("arrived_at").alias("first_arrived"))
    joined = files.join(latest_status(events), "message_id", "left")
    latest = F.col("latest")
    outcome = F.when(latest == "COMPLETED", "COMPLETED").when(latest.isin("FAILED", "DUPLICATED"), "FAILED")
    age = F.floor((F.unix_micros(as_of) - F.unix_micros(F.col("first_arrived"))) / F.lit(86_400_000_000))
    return joined.select(
        "message_id", "key", "latest", outcome.alias("outcome"),
        F.coalesce(latest == "COMPLETED", F.lit(False)).alias("retired"),
        age.cast("int").alias("age_days"),
    )


def ledger_status_counts(events: DataFrame) -> DataFrame:
    """Messages per (day of last update, latest status) and their share of that day."""
    ledger = status_ledger(events).select(epoch_seconds_date(F.col("last_update")).alias("day"), "status")
    counts = ledger.groupBy("day", "status").agg(F.count(F.lit(1)).alias("n_messages"))
    totals = counts.groupBy("day").agg(F.sum("n_messages").alias("_day_total"))
    return counts.join(totals, "day").select(
        "day", "status", "n_messages", (F.col("n_messages") / F.col("_day_total")).cast("double").alias("share"))


def failure_reason_counts(events: DataFrame) -> DataFrame:
    """Failed messages per month, last stage reached and recorded cause."""
    per_message = events.groupBy("message_id").agg(
        F.max_by(F.struct("status", "error", "creation_date"), "seq").alias("last"),
        F.max_by(F.when(F.col("status") != "FAILED", F.col("status")),
                 F.when(F.col("status") != "FAILED", F.col("seq"))).alias("stage"),
    )
    failed = per_message.where(F.col("last.status") == "FAILED")
    cause = F.get_json_object(F.col("last.error"), "$.Cause")
    rows = failed.select(
        F.trunc(epoch_seconds_date(F.col("last.creation_date")), "month").alias("month"),
        "stage", cause.alias("cause"), "message_id")
    return rows.groupBy("month", "stage", "cause").agg(F.count_distinct("message_id").alias("n_messages"))


def processing_latency(events: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Median and 95th percentile seconds from first event to completion, per day.

    ``percentile_approx`` keeps a bounded sketch per day, merged map-side;
    ``accuracy`` 20,000 bounds the rank error to 1/20,000 of the count.
    """
    ledger = status_ledger(events).where(F.col("status") == "COMPLETED")
    done = ledger.select(epoch_seconds_date(F.col("last_update")).alias("day"),
                         (F.col("last_update") - F.col("first_seen")).alias("latency"))
    agg = done.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_completed"),
        F.percentile_approx("latency", [0.5, 0.95], accuracy).alias("p"),
    )
    return agg.select("day", "n_completed", F.col("p")[0].cast("bigint").alias("p50"),
                      F.col("p")[1].cast("bigint").alias("p95"))


# ---------------------------------------------------------------------------
# Content-hash claims
# ---------------------------------------------------------------------------

def _owner_status(registry: DataFrame, events: DataFrame, scope: str) -> DataFrame:
    # Registry rows equal in (md5, scope) are copies, so distinct leaves one claim per hash.
    claims = registry.where(F.col("scope") == scope).select("md5", "owner_id").distinct()
    owners = latest_status(events).withColumnRenamed("message_id", "owner_id")
    return claims.join(owners, "owner_id", "left").select(
        "md5", F.col("owner_id").alias("registered_owner"), F.col("latest").alias("owner_status"))


def hash_verdicts(files: DataFrame, registry: DataFrame, events: DataFrame, scope: str,
                  order: list[str]) -> DataFrame:
    """DUPLICATED, LEAD or FOLLOW for each file row with an ``md5`` column.

    A file is a duplicate when its hash is registered to an owner whose
    latest status is COMPLETED.  Among the other files of one hash, the
    least by ``order`` leads and takes ownership; the rest follow it.  The
    leader of each hash comes from an aggregation (combined map-side), so a
    hash shared by a third of all files still forms no large group; the
    join back to the files is left to adaptive skew handling.
    """
    owned = files.join(_owner_status(registry, events, scope), "md5", "left")
    duplicate = F.coalesce(F.col("owner_status") == "COMPLETED", F.lit(False))
    owned = owned.withColumn("_dup", duplicate)
    order_key = F.struct(*order)
    leads = owned.where(~F.col("_dup")).groupBy("md5").agg(F.min(order_key).alias("_lead"))
    with_lead = owned.join(leads, "md5", "left")
    is_lead = F.col("_lead") == order_key
    verdict = F.when(F.col("_dup"), "DUPLICATED").when(is_lead, "LEAD").otherwise("FOLLOW")
    return with_lead.withColumn("verdict", verdict).drop("_dup")


def content_dedup(valid_docs: DataFrame, registry: DataFrame, events: DataFrame) -> DataFrame:
    """Verdicts for VALID documents, one per message_id (its earliest landed row)."""
    judged = hash_verdicts(valid_docs, registry, events, "document", ["arrived_at", "message_id"])
    owner = F.when(F.col("verdict") == "DUPLICATED", F.col("registered_owner")).otherwise(
        F.col("_lead.message_id"))
    return judged.select("message_id", "md5", "verdict", owner.alias("owner_id"))


def feed_dedup(files: DataFrame, registry: DataFrame, events: DataFrame) -> DataFrame:
    """The same rule for capacity files over the shared capacity registry; duplicates get EXCEPTION."""
    judged = hash_verdicts(files, registry, events, "capacity", ["arrived_at", "key"])
    status = F.when(F.col("verdict") == "DUPLICATED", "EXCEPTION").otherwise("IN_PROGRESS")
    return judged.select("key", "md5", "verdict", status.alias("status"), "arrived_at",
                         F.col("_lead.key").alias("lead_key"))


def new_claims(verdicts: DataFrame, owner_col: str, filename: Column, scope: str, now: Column) -> DataFrame:
    """Registry rows for the leading files of a batch."""
    return verdicts.where(F.col("verdict") == "LEAD").select(
        "md5", F.lit(scope).alias("scope"), F.col(owner_col).alias("owner_id"),
        filename.alias("filename"), now.cast("bigint").alias("creation_date")).dropDuplicates(["md5", "scope"])


def hash_release(registry: DataFrame, events: DataFrame) -> DataFrame:
    """The registry after releasing claims whose owner's latest status is FAILED."""
    failed = latest_status(events).where(F.col("latest") == "FAILED").select(F.col("message_id").alias("owner_id"))
    kept = registry.join(failed, "owner_id", "left_anti")
    return kept.dropDuplicates(["md5", "scope"]).select("md5", "scope", "owner_id", "filename", "creation_date")


def release_events(registry: DataFrame, events: DataFrame, now: Column) -> DataFrame:
    """The releases as events (md5, scope, owner_id, released_at) instead of deletions."""
    failed = latest_status(events).where(F.col("latest") == "FAILED").select(F.col("message_id").alias("owner_id"))
    return registry.join(failed, "owner_id", "left_semi").select(
        "md5", "scope", "owner_id", now.cast("bigint").alias("released_at"))


# ---------------------------------------------------------------------------
# Failures
# ---------------------------------------------------------------------------

FAILURE = T.StructType([T.StructField("Error", T.StringType()), T.StructField("Cause", T.StringType())])
CAUSE = T.StructType([T.StructField("errorMessage", T.StringType())])
ERROR_MESSAGE = T.StructType([T.StructField("error", T.StringType()), T.StructField("event", T.StringType())])
ENVELOPE = T.StructType([
    T.StructField("Source", T.StructType([
        T.StructField("sqs_message_id", T.StringType()),
        T.StructField("aws_request_id", T.StringType()),
    ])),
    T.StructField("Object", T.StructType([
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("md5_digest", T.StringType()),
    ])),
    T.StructField("Status", T.StringType()),
])


def _json_object(text: Column) -> Column:
    """True when text is a JSON object (possibly empty)."""
    return F.json_object_keys(text).isNotNull()


def unpack_failures(failures: DataFrame) -> DataFrame:
    """Parse the twice-encoded cause of each failure into flat columns."""
    f = F.from_json("failure", FAILURE)
    parsed = failures.select("execution_id", "failed_at", f.getField("Error").alias("error_type"),
                             f.getField("Cause").alias("cause"))
    cause_ok = _json_object(F.col("cause"))
    message = F.when(cause_ok, F.from_json("cause", CAUSE).getField("errorMessage"))
    parsed = parsed.withColumn("_msg", message)
    msg_ok = F.coalesce(_json_object(F.col("_msg")), F.lit(False))
    inner = F.when(msg_ok, F.from_json("_msg", ERROR_MESSAGE))
    parsed = parsed.withColumn("_inner", inner)
    event_text = F.col("_inner.event")
    event_ok = F.coalesce(_json_object(event_text), F.lit(False))
    env = F.when(event_ok, F.from_json(event_text, ENVELOPE))
    parse_ok = cause_ok & msg_ok & F.col("_inner.error").isNotNull() & event_ok
    return parsed.select(
        "execution_id", "error_type",
        F.when(parse_ok, F.col("_inner.error")).alias("error"),
        F.when(parse_ok, env.getField("Source").getField("sqs_message_id")).alias("sqs_message_id"),
        F.when(parse_ok, env.getField("Source").getField("aws_request_id")).alias("aws_request_id"),
        F.when(parse_ok, env.getField("Object").getField("bucket")).alias("bucket"),
        F.when(parse_ok, env.getField("Object").getField("key")).alias("key"),
        F.when(parse_ok, env.getField("Object").getField("Type")).alias("doc_type"),
        F.when(parse_ok, env.getField("Object").getField("md5_digest")).alias("md5_digest"),
        F.when(parse_ok, env.getField("Status")).alias("stage"),
        F.when(parse_ok, event_text).alias("source_event"),
        F.coalesce(parse_ok, F.lit(False)).alias("parse_ok"),
        "failed_at",
    )


def exception_log(failures: DataFrame) -> DataFrame:
    """One quarantine row per failed run that names an error type."""
    rows = unpack_failures(failures)
    return rows.where(F.coalesce(F.col("error_type") != "", F.lit(False)))


def failure_notices(failures: DataFrame, registry: DataFrame) -> DataFrame:
    """One notice per failed run; runs without an error type are MISSING_ERROR."""
    rows = unpack_failures(failures)
    has_error = F.coalesce(F.col("error_type") != "", F.lit(False))
    claims = registry.where(F.col("scope") == "document").select(
        F.col("md5").alias("_md5"), F.col("owner_id").alias("_owner")).distinct()
    joined = rows.join(claims, (F.col("md5_digest") == F.col("_md5")) & (F.col("sqs_message_id") == F.col("_owner")),
                       "left")
    deleted = has_error & F.coalesce(F.col("error_type") != "CCDADuplicatedError", F.lit(False)) \
        & F.col("md5_digest").isNotNull() & F.col("_md5").isNotNull()
    return joined.select(
        "execution_id",
        F.when(has_error, "EXCEPTION").otherwise("MISSING_ERROR").alias("status"),
        F.when(has_error, F.col("error_type")).alias("exception"),
        F.when(has_error, F.col("error")).alias("message"),
        F.when(has_error, F.col("sqs_message_id")).alias("sqs_message_id"),
        F.when(has_error, F.col("key")).alias("key"),
        F.when(has_error, F.col("md5_digest")).alias("md5_digest"),
        F.coalesce(deleted, F.lit(False)).alias("is_dup_hash_deleted"),
        F.col("failed_at").alias("timestamp"),
    )


def by_day(ts: Column) -> Column:
    return utc_date(ts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views).
# ---------------------------------------------------------------------------

STATUS_LEDGER_SQL = """
SELECT message_id,
       arg_max(status, seq) AS status,
       arg_max(error, seq) AS error,
       max(seq) AS last_seq,
       count(DISTINCT seq) AS n_events,
       min(creation_date) AS first_seen,
       arg_max(creation_date, seq) AS last_update
FROM status_events
GROUP BY message_id
"""

LEDGER_STATUS_COUNTS_SQL = """
WITH ledger AS (
  SELECT message_id, arg_max(status, seq) AS status, arg_max(creation_date, seq) AS last_update
  FROM status_events GROUP BY message_id
), counted AS (
  SELECT CAST(to_timestamp(last_update) AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS n_messages
  FROM ledger GROUP BY ALL
)
SELECT day, status, n_messages, n_messages / sum(n_messages) OVER (PARTITION BY day) AS share
FROM counted
"""

HASH_RELEASE_SQL = """
WITH latest AS (SELECT message_id, arg_max(status, seq) AS latest FROM status_events GROUP BY message_id)
SELECT DISTINCT md5, scope, owner_id, filename, creation_date
FROM hash_registry
WHERE owner_id NOT IN (SELECT message_id FROM latest WHERE latest = 'FAILED')
"""

STAGE_GATE_SQL = """
WITH latest AS (SELECT message_id, arg_max(status, seq) AS latest FROM status_events GROUP BY message_id)
SELECT d.message_id, l.latest AS latest_status,
       CASE WHEN l.latest = 'VALID' THEN 'ready' ELSE 'rejected' END AS verdict,
       CASE WHEN l.latest = 'VALID' THEN l.latest ELSE 'FAILED' END AS status
FROM (SELECT DISTINCT message_id FROM landed_documents) d LEFT JOIN latest l USING (message_id)
"""

# The timestamp is the finalize_backlog job's default as_of.
FINALIZE_BACKLOG_SQL = """
WITH files AS (SELECT message_id, key, min(arrived_at) AS first_arrived FROM landed_documents GROUP BY message_id, key),
latest AS (SELECT message_id, arg_max(status, seq) AS latest FROM status_events GROUP BY message_id)
SELECT f.message_id, f.key, l.latest,
       CASE WHEN l.latest = 'COMPLETED' THEN 'COMPLETED' WHEN l.latest IN ('FAILED', 'DUPLICATED') THEN 'FAILED' END AS outcome,
       coalesce(l.latest = 'COMPLETED', false) AS retired,
       floor((epoch_us(TIMESTAMPTZ '2022-01-01 00:00:00+00') - epoch_us(f.first_arrived)) / 86400000000)::INTEGER AS age_days
FROM files AS f LEFT JOIN latest AS l USING (message_id)
"""

FAILURE_REASON_COUNTS_SQL = """
WITH per AS (
    SELECT message_id,
           arg_max({'status': status, 'error': error, 'creation_date': creation_date}, seq) AS last,
           arg_max(status, seq) FILTER (WHERE status <> 'FAILED') AS stage
    FROM status_events GROUP BY message_id
)
SELECT date_trunc('month', to_timestamp(last.creation_date))::DATE AS month, stage,
       CASE WHEN json_valid(last.error) THEN last.error::JSON ->> 'Cause' END AS cause,
       count(DISTINCT message_id) AS n_messages
FROM per WHERE last.status = 'FAILED'
GROUP BY ALL
"""
