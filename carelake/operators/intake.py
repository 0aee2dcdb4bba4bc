"""Intake of clinical documents: landing, notifications, uploads and classification.

All rules except strict XML checking are built-in expressions.  Each
operator keeps one output row per input row unless its rule says
otherwise, so repeated files stay visible to the reports that count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.text import base_name, last_suffix, url_decode_once, strict_json
from carelake.functions.xml import strict_xml

# Message types accepted in MSH-9, each counted once as a substring.
HL7_TYPES = ["ADT", "VXU", "ORM", "ORU", "PPR", "SIU", "MDM", "ACK", "OML"]
COMPRESSED_SUFFIXES = [".zip", ".gz"]

NOTIFICATION_BODY = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventSource", T.StringType()),
        T.StructField("eventTime", T.StringType()),
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("object", T.StructType([
                T.StructField("key", T.StringType()),
                T.StructField("size", T.LongType()),
            ])),
        ])),
    ]))),
])


# ---------------------------------------------------------------------------
# Landing
# ---------------------------------------------------------------------------

def landing_scan(landed: DataFrame) -> DataFrame:
    """Every landed file, repeats kept, with its base name, size and MD5."""
    return landed.select(
        "message_id", "channel", "key",
        base_name(F.col("key")).alias("file_name"),
        F.octet_length("content").cast("bigint").alias("size"),
        F.md5("content").alias("md5"),
        "arrived_at",
    )


def read_landing_areas(spark, areas: dict[str, str]) -> DataFrame:
    """Read whole files from several landing folders into one flow, tagged by channel.

    ``areas`` maps a channel name to a folder.  Each file becomes one row
    with ``content`` as bytes; the message id is the file's path.
    """
    frames = []
    for channel, path in areas.items():
        df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        frames.append(df.select(
            F.col("path").alias("message_id"), F.lit(None).cast("string").alias("request_id"),
            F.lit(channel).alias("channel"), F.lit(path).alias("bucket"), F.col("path").alias("key"),
            F.col("modificationTime").alias("arrived_at"), "content"))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# ---------------------------------------------------------------------------
# Classification
# ---------------------------------------------------------------------------

def compressed_suffix(key: Column) -> Column:
    return last_suffix(base_name(key))


def is_compressed(key: Column) -> Column:
    return compressed_suffix(key).isin(*COMPRESSED_SUFFIXES)


def compressed_gate(landed: DataFrame) -> DataFrame:
    compressed = is_compressed(F.col("key"))
    return landed.select(
        "message_id", "key", compressed_suffix(F.col("key")).alias("suffix"),
        F.when(compressed, "FAILED").otherwise("SINGLE_FILE").alias("status"),
        F.when(compressed, "compressed").alias("reason"),
    )


def hl7_header(content: Column) -> dict[str, Column]:
    """Fields of the first MSH line and the verdict of the message-type rule."""
    text = content.cast("string")
    utf8 = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    msh = F.regexp_extract(text, r"(?:^|\r\n|\r|\n)(MSH[^\r\n]*)", 1)
    has_msh = utf8 & (msh != "")
    fields = F.split(msh, r"\|", -1)
    long_enough = has_msh & (F.size(fields) >= 9)
    type_field = F.when(long_enough, F.get(fields, 8))
    types = F.array(*[F.lit(t) for t in HL7_TYPES])
    # As the outer lambda's argument, the field is found once and not again for each type.
    found = F.get(F.transform(F.array(type_field), lambda field: F.filter(types, lambda t: F.coalesce(F.contains(field, t), F.lit(False)))), 0)
    accepted = long_enough & (F.size(found) == 1)
    return {
        "type_field": type_field,
        "hl7_type": F.when(accepted, F.get(found, 0)),
        "hl7_status": F.when(accepted, "VALID").otherwise("FAILED"),
        "facility": F.when(has_msh, F.coalesce(F.get(fields, 3), F.lit(""))),
        "has_msh": has_msh,
    }


def classify(frame: DataFrame, content: str = "content", key: str | None = "key") -> DataFrame:
    """Add doc_format, status and reason: compressed, CCD, HL7 or failed."""
    c = F.col(content)
    compressed = is_compressed(F.col(key)) if key else F.lit(False)
    xml = F.when(~compressed, strict_xml(c))
    frame = frame.withColumn("_xml", xml)
    h = hl7_header(c)
    hl7_ok = h["hl7_status"] == "VALID"
    xml_col = F.col("_xml")
    doc_format = F.when(compressed, None).when(xml_col, "CCD").when(hl7_ok, "HL7")
    status = F.when(compressed, "FAILED").when(xml_col | hl7_ok, "VALID").otherwise("FAILED")
    reason = F.when(compressed, "compressed").when(~(xml_col | hl7_ok), "format")
    return frame.select("*", doc_format.alias("doc_format"), status.alias("status"),
                        reason.alias("reason")).drop("_xml")


def document_classify(landed: DataFrame) -> DataFrame:
    return classify(landed.select("message_id", "key", "content")).select(
        "message_id", "key", "doc_format", "status", "reason")


def hl7_type_filter(landed: DataFrame) -> DataFrame:
    """Documents that are not well-formed XML, judged by their MSH message type."""
    candidates = landed.select("message_id", "key", "content").where(~strict_xml(F.col("content")))
    h = hl7_header(F.col("content"))
    return candidates.select("message_id", "key", h["type_field"].alias("type_field"),
                             h["hl7_type"].alias("hl7_type"), h["hl7_status"].alias("status"))


def hl7_message_type_mix(landed: DataFrame) -> DataFrame:
    """HL7 documents per sending facility, message code, trigger and verdict."""
    distinct = landed.dropDuplicates(["message_id", "request_id", "channel", "bucket", "key", "arrived_at", "content"])
    candidates = distinct.select("content").where(~strict_xml(F.col("content")))
    h = hl7_header(F.col("content"))
    parts = F.split(h["type_field"], r"\^", -1)
    rows = candidates.select(
        F.coalesce(h["facility"], F.lit("")).alias("facility"),
        F.get(parts, 0).alias("message_code"),
        F.get(parts, 1).alias("trigger"),
        h["hl7_status"].alias("status"),
    )
    rows = rows.where(F.col("message_code").isNotNull())
    return rows.groupBy("facility", "message_code", "trigger", "status").agg(
        F.count(F.lit(1)).alias("n_documents"))


# ---------------------------------------------------------------------------
# Uploads
# ---------------------------------------------------------------------------

def decode_base64(body: Column) -> Column:
    """Standard base64 with '=' padding to a multiple of four; anything else gives null."""
    shaped = (F.length(body) % 4 == 0) & body.rlike(r"^[A-Za-z0-9+/]*={0,2}\z")
    return F.when(shaped, F.try_to_binary(body, F.lit("base64")))


def upload_decode(uploads: DataFrame) -> DataFrame:
    content = decode_base64(F.col("body"))
    return uploads.select(
        "request_id", F.concat(F.col("request_id"), F.lit(".xml")).alias("file_name"),
        content.alias("content"),
        F.when(content.isNull(), "FAILED").otherwise("VALID").alias("status"),
        F.when(content.isNull(), "base64").alias("reason"),
    )


def upload_intake(uploads: DataFrame) -> DataFrame:
    """Decoded uploads classified as CCD or HL7; failures carry 'base64' or 'format'."""
    decoded = upload_decode(uploads)
    ok = decoded.where(F.col("status") == "VALID").select("request_id", "file_name", "content")
    judged = classify(ok, key=None).select("request_id", "file_name", "doc_format", "status", "reason")
    failed = decoded.where(F.col("status") != "VALID").select(
        "request_id", "file_name", F.lit(None).cast("string").alias("doc_format"), "status", "reason")
    return judged.unionByName(failed)


# ---------------------------------------------------------------------------
# Notifications
# ---------------------------------------------------------------------------

def first_deliveries(queue: DataFrame) -> DataFrame:
    """One delivery per message_id: the earliest by sent_at (ties: least receipt handle)."""
    first = queue.groupBy("message_id").agg(
        F.min_by(F.struct("body", "sent_at"), F.struct("sent_at", "receipt_handle")).alias("d"))
    return first.select("message_id", "d.body", "d.sent_at")


def notification_unwrap(queue: DataFrame) -> DataFrame:
    """One file event per record of each message's first delivery."""
    first = first_deliveries(queue)
    records = strict_json(F.col("body"), NOTIFICATION_BODY).getField("Records")
    exploded = first.select("message_id", "sent_at", F.posexplode(records).alias("position", "r"))
    pos = F.col("position")
    return exploded.select(
        F.when(pos == 0, F.col("message_id")).otherwise(
            F.concat(F.col("message_id"), F.lit("#"), pos.cast("string"))).alias("message_id"),
        F.col("message_id").alias("source_message_id"),
        pos.cast("int").alias("position"),
        F.col("r.eventSource").alias("event_source"),
        F.col("r.eventTime").alias("event_time"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("key"),
        F.col("r.s3.object.size").alias("size"),
        "sent_at",
    )


def file_records(events: DataFrame) -> DataFrame:
    """Storage records only, with the key decoded once and the base file name."""
    kept = events.where(F.col("event_source") == "aws:s3")
    key = url_decode_once(F.col("key"))
    return kept.select("message_id", "bucket", key.alias("key"), base_name(key).alias("file_name"), "size")


def message_dedup(queue: DataFrame, ledger_events: DataFrame) -> DataFrame:
    """Messages whose id has no ledger event yet, registered as IN_PROGRESS."""
    seen = ledger_events.select("message_id").distinct()
    new = first_deliveries(queue).join(seen, "message_id", "left_anti")
    return new.select("message_id", "body", "sent_at", F.lit("IN_PROGRESS").alias("status"))


def missing_landings(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Announced files that never landed, and landed files never announced."""
    announced = records.groupBy("bucket", "key").agg(F.min("message_id").alias("record_id"))
    arrived = landed.groupBy("bucket", "key").agg(
        F.min_by("message_id", F.struct("arrived_at", "message_id")).alias("landed_id"))
    both = announced.join(arrived, ["bucket", "key"], "full_outer")
    return both.where(F.col("record_id").isNull() | F.col("landed_id").isNull()).select(
        F.when(F.col("landed_id").isNull(), "not_landed").otherwise("not_announced").alias("side"),
        "bucket", "key",
        F.coalesce(F.col("record_id"), F.col("landed_id")).alias("message_id"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what the
# operators above return.
# ---------------------------------------------------------------------------

LANDING_SCAN_SQL = """
SELECT message_id, channel, key, split_part(key, '/', -1) AS file_name,
       octet_length(content)::BIGINT AS size, md5(content) AS md5, arrived_at
FROM landed_documents
"""

COMPRESSED_GATE_SQL = """
SELECT message_id, key, suffix,
       CASE WHEN suffix IN ('.zip', '.gz') THEN 'FAILED' ELSE 'SINGLE_FILE' END AS status,
       CASE WHEN suffix IN ('.zip', '.gz') THEN 'compressed' END AS reason
FROM (SELECT message_id, key,
             regexp_extract(split_part(key, '/', -1), '^.+(\\.[^.]*)$', 1) AS suffix
      FROM landed_documents)
"""

UPLOAD_DECODE_SQL = """
SELECT request_id, request_id || '.xml' AS file_name, content,
       CASE WHEN content IS NULL THEN 'FAILED' ELSE 'VALID' END AS status,
       CASE WHEN content IS NULL THEN 'base64' END AS reason
FROM (SELECT request_id,
             CASE WHEN length(body) % 4 = 0 AND regexp_full_match(body, '[A-Za-z0-9+/]*={0,2}')
                  THEN TRY(from_base64(body)) END AS content
      FROM uploads)
"""

# Each message's first delivery, then one row per element of its Records array.
_NOTIFICATION_RECORDS_CTE = """
first_delivery AS (
    SELECT message_id, body, sent_at FROM queue_messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY sent_at, receipt_handle) = 1
),
records AS (
    SELECT message_id, sent_at, body::JSON -> 'Records' AS r FROM first_delivery
    WHERE json_valid(body) AND json_type(body::JSON -> 'Records') = 'ARRAY'
),
events AS (
    SELECT CASE WHEN p = 0 THEN message_id ELSE message_id || '#' || p::VARCHAR END AS message_id,
           message_id AS source_message_id, p::INTEGER AS position,
           r -> p ->> 'eventSource' AS event_source, r -> p ->> 'eventTime' AS event_time,
           r -> p -> 's3' -> 'bucket' ->> 'name' AS bucket, r -> p -> 's3' -> 'object' ->> 'key' AS key,
           (r -> p -> 's3' -> 'object' ->> 'size')::BIGINT AS size, sent_at
    FROM records, range(json_array_length(r)::BIGINT) AS t(p)
),
file_records AS (
    SELECT message_id, bucket, url_decode(replace(key, '+', ' ')) AS key,
           split_part(url_decode(replace(key, '+', ' ')), '/', -1) AS file_name, size
    FROM events WHERE event_source = 'aws:s3'
)
"""

NOTIFICATION_UNWRAP_SQL = "WITH " + _NOTIFICATION_RECORDS_CTE + "SELECT * FROM events"

FILE_RECORDS_SQL = "WITH " + _NOTIFICATION_RECORDS_CTE + "SELECT * FROM file_records"

MESSAGE_DEDUP_SQL = "WITH " + _NOTIFICATION_RECORDS_CTE + """
SELECT message_id, body, sent_at, 'IN_PROGRESS' AS status FROM first_delivery AS q
WHERE NOT EXISTS (SELECT 1 FROM status_events AS s WHERE s.message_id = q.message_id)
"""

MISSING_LANDINGS_SQL = "WITH " + _NOTIFICATION_RECORDS_CTE + """,
announced AS (SELECT bucket, key, min(message_id) AS record_id FROM file_records GROUP BY bucket, key),
arrived AS (SELECT bucket, key, arg_min(message_id, (arrived_at, message_id)) AS landed_id
            FROM landed_documents GROUP BY bucket, key)
SELECT CASE WHEN a.landed_id IS NULL THEN 'not_landed' ELSE 'not_announced' END AS side,
       coalesce(n.bucket, a.bucket) AS bucket, coalesce(n.key, a.key) AS key,
       coalesce(n.record_id, a.landed_id) AS message_id
FROM announced AS n FULL OUTER JOIN arrived AS a ON n.bucket = a.bucket AND n.key = a.key
WHERE n.record_id IS NULL OR a.landed_id IS NULL
"""
