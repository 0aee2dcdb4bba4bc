"""Preparing and delivering bundles to a FHIR store.

``transaction_bundle`` and ``resource_split`` are pure projections of the
bundle JSON.  ``attempt`` sends payloads through a transport from executor
tasks, paced so that the whole job stays under a request rate.  What is sent
when, and what was sent before, is kept by ``carelake.sinks.outbox``.
"""

from __future__ import annotations

import hashlib
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.text import strict_json
from carelake.functions.time import epoch_seconds_date
from carelake.operators.repeats import split_by_repeats
from carelake.session import stored, work_folder
from carelake.sources.bundles import bundle_filename

# Executors receive this module's code with the task, so it needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each entry's resource is kept as its JSON text.
RAW_ENTRIES = T.StructType([
    T.StructField("fhirResource", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("entry", T.ArrayType(T.StructType([T.StructField("resource", T.StringType())]))),
    ])),
])


def _ok_entries(raw: DataFrame) -> DataFrame:
    """Bundle rows whose shape is OK, with their entries as JSON text in ``fr``."""
    # A generator's output is a plan boundary: the optimizer cannot copy the parse into each expression that reads it.
    fr = strict_json(F.col("bundle"), RAW_ENTRIES).getField("fhirResource")
    parsed = raw.select("message_id", "file_name", "written_at", "bundle", F.inline(F.array(F.struct(fr.alias("fr")))))
    return parsed.where(F.col("fr").isNotNull() & F.col("fr.entry").isNotNull() & F.forall(
        F.col("fr.entry"),
        lambda e: e.isNotNull() & F.coalesce(F.ltrim(e.getField("resource")).startswith("{"), F.lit(False))))


def _raw_entries(raw: DataFrame, latest_only: bool = False) -> DataFrame:
    """Distinct bundle rows whose shape is OK, with their entries as JSON text.

    With ``latest_only``, a replayed write replaces the earlier one: per
    (message_id, filename) only the latest OK write is kept, ties broken by
    the same row hash the clinical reports use, so both pick the same write.
    The writes are stored with a number each and chosen by number, so no task
    sorts bundle texts.  Files written once, which are most, go through neither
    step.
    """
    filename = bundle_filename(F.col("file_name"))
    once, rewritten = split_by_repeats(raw.select("message_id", "file_name", "written_at", "bundle"), "message_id", filename)
    columns = ["message_id", filename.alias("filename"), "written_at", "bundle", "fr"]
    if not latest_only:
        rewritten = _ok_entries(rewritten.dropDuplicates(["message_id", "file_name", "written_at", "bundle"])).select(*columns)
    else:
        row_hash = F.xxhash64("message_id", "file_name", "written_at", "bundle")
        writes = stored(_ok_entries(rewritten).select("message_id", "file_name", "written_at", "bundle", row_hash.alias("bundle_hash"),
                                                      F.monotonically_increasing_id().alias("write")), work_folder(raw.sparkSession, "bundle_writes"))
        best = writes.groupBy("message_id", filename).agg(F.max_by("write", F.struct("written_at", "bundle_hash")).alias("write")).select("write")
        # A table of the chosen numbers is built, and the texts pass by it unsorted.
        rewritten = _ok_entries(writes.join(best.hint("shuffle_hash"), "write", "left_semi")).select(*columns)
    return _ok_entries(once).select(*columns).unionByName(rewritten)


def transaction_bundle(raw: DataFrame, latest_only: bool = False) -> DataFrame:
    """Payload per OK bundle: fhirResource with its top-level type set to 'transaction'.

    With ``latest_only``, only the latest write of each bundle file becomes a payload.
    """
    ok = _raw_entries(raw, latest_only=latest_only)
    members = F.from_json(F.get_json_object("bundle", "$.fhirResource"), T.MapType(T.StringType(), T.VariantType()))
    kept = F.map_filter(members, lambda k, v: k != F.lit("type"))
    typed = F.map_concat(kept, F.create_map(F.lit("type"), F.parse_json(F.lit('"transaction"'))))
    return ok.select("message_id", "filename", F.to_json(typed).alias("payload"))


def resource_split(raw: DataFrame) -> DataFrame:
    """One payload per entry of the latest write of each bundle file; Compositions are not
    delivered and get status FAILED."""
    ok = _raw_entries(raw, latest_only=True)
    rows = ok.select("message_id", "filename", F.posexplode("fr.entry").alias("position", "e"))
    resource = F.col("e.resource")
    rtype = F.get_json_object(resource, "$.resourceType")
    return rows.select(
        "message_id", "filename", F.col("position").cast("int").alias("position"),
        rtype.alias("resource_type"), resource.alias("resource"),
        F.when(rtype.eqNullSafe(F.lit("Composition")), "FAILED").otherwise("READY").alias("status"),
    )


def resource_receipts(split: DataFrame, run_time: int) -> DataFrame:
    """CREATED receipts and archive keys for the READY resources of ``resource_split``."""
    ready = split.where(F.col("status") == "READY")
    day = epoch_seconds_date(F.lit(run_time))
    key = F.format_string(
        "resource_type=%s/year=%d/month=%d/day=%d/message_id=%s/%d_%s",
        F.col("resource_type"), F.year(day), F.month(day), F.dayofmonth(day),
        F.col("message_id"), F.lit(run_time), F.col("filename"))
    return ready.select(
        "message_id", "filename", "position", "resource_type",
        F.lit(run_time).cast("bigint").alias("creation_date"),
        F.lit("CREATED").alias("status"),
        key.alias("archive_key"),
        F.col("resource").alias("content"),
        F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
    )


# ---------------------------------------------------------------------------
# Delivery
# ---------------------------------------------------------------------------

RECEIPT = "message_id string, filename string, digest bigint, attempts int, http_status int, outcome string"

# Called with an idempotency key and a payload; returns an HTTP status.
Transport = Callable[[str, str], int]


def http_transport(url: str, headers: dict[str, str] | None = None, timeout: float = 60.0) -> Transport:
    """Post payloads to a FHIR server.  The key goes along, so that the server can drop a payload it has seen."""

    def send(key: str, payload: str) -> int:
        request = urllib.request.Request(url, payload.encode("utf-8"), {
            "Content-Type": "application/fhir+json", "Idempotency-Key": key, **(headers or {})})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return answer.status
        except urllib.error.HTTPError as refused:
            return refused.code

    return send


def folder_transport(uri: str) -> Transport:
    """Put payloads as files into a folder that the FHIR server imports from; a second copy replaces the first."""

    def send(key: str, payload: str) -> int:
        store, path = fs.FileSystem.from_uri(uri)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{hashlib.sha256(key.encode()).hexdigest()}.json") as file:
            file.write(payload.encode("utf-8"))
        return 201

    return send


def attempt(payloads: DataFrame, transport: Transport, senders: int, rate_per_second: float | None = None,
            max_attempts: int = 6) -> DataFrame:
    """Send each payload (message_id, filename, digest, payload, attempts so far) once and return its receipt.

    200 and 201 count as CREATED.  429 and a broken connection give THROTTLED,
    or FAILED after ``max_attempts``; anything else is FAILED.  Each of the
    ``senders`` waits ``senders / rate_per_second`` seconds before a call, so
    all of them together keep to the rate.
    """
    pause = senders / rate_per_second if rate_per_second else 0.0
    names = [c.split()[0] for c in RECEIPT.split(", ")]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                time.sleep(pause)
                try:
                    status = int(transport(f"{row.message_id}/{row.filename}/{row.digest}", row.payload))
                except OSError:
                    status = 0
                attempts = row.attempts + 1
                again = status in (0, 429) and attempts < max_attempts
                outcome = "CREATED" if status in (200, 201) else "THROTTLED" if again else "FAILED"
                out.append((row.message_id, row.filename, row.digest, attempts, status, outcome))
            yield pd.DataFrame(out, columns=names)

    # By key, as dealing rows out evenly would sort whole payloads first.
    return payloads.repartition(senders, "message_id", "filename", "digest").mapInPandas(send, RECEIPT)
