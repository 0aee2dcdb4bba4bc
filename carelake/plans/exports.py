"""Exports of whole FHIR resources for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import strict_json
from carelake.operators import fhir
from carelake.operators.delivery import RAW_ENTRIES
from carelake.operators.repeats import split_by_repeats
from carelake.session import stored, work_folder
from carelake.sinks.writers import write_partitioned
from carelake.sources.bundles import bundle_filename, parse_bundles


def latest_writes(bundles: DataFrame) -> DataFrame:
    """The latest write of each bundle file (message_id, filename, written_at, bundle); of equal times, the greatest text.

    The writes are stored with a number each and chosen by time and number.
    Texts are compared only where different ones have the latest time.
    """
    file = ["message_id", "filename"]
    writes = stored(bundles.select(*file, "written_at", "bundle", F.xxhash64("bundle").alias("text_hash"), F.monotonically_increasing_id().alias("write")),
                    work_folder(bundles.sparkSession, "accepted_writes"))
    at_once = writes.groupBy(*file, "written_at").agg(
        F.min("write").alias("write"), (F.min("text_hash") != F.max("text_hash")).alias("differ"))
    last = at_once.groupBy(*file).agg(F.max_by(F.struct("written_at", "write", "differ"), F.struct("written_at")).alias("l")).select(*file, "l.*")
    # Tables of the choices are built, and the texts pass by them unsorted.
    single = writes.join(last.where("not differ").select("write").hint("shuffle_hash"), "write", "left_semi")
    tied = last.where("differ").select(*(F.col(c).alias(f"last_{c}") for c in (*file, "written_at"))).hint("shuffle_hash")
    equal = [F.col(c).eqNullSafe(F.col(f"last_{c}")) for c in (*file, "written_at")]
    greatest = writes.join(tied, equal, "left_semi").groupBy(*file, "written_at").agg(F.max("bundle").alias("bundle"))
    return single.select(*file, "written_at", "bundle").unionByName(greatest)


def resource_export(raw: DataFrame) -> DataFrame:
    """The current version of every resource in the accepted bundles, as its own JSON text.

    Entries of one type and id are versions of one resource, and the latest
    write is current.  An entry without an id is a resource of its own.  Of a
    bundle file written again, only the latest accepted write counts.
    The result is stored, so that it can be read more than once.
    """

    def accepted(rows: DataFrame) -> DataFrame:
        return fhir.accepted_bundles(parse_bundles(rows, keep_text=True)).select("message_id", "filename", "written_at", "bundle")

    once, rewritten = split_by_repeats(raw, "message_id", bundle_filename(F.col("file_name")))
    last = latest_writes(accepted(rewritten))
    entry = strict_json(F.col("bundle"), RAW_ENTRIES)["fhirResource"]["entry"]
    entries = accepted(once).unionByName(last).select("message_id", "filename", "written_at", F.posexplode(entry).alias("position", "e"))
    text = F.col("e.resource")
    resource_id = F.nullif(F.get_json_object(text, "$.id"), F.lit(""))
    found = entries.select(F.get_json_object(text, "$.resourceType").alias("resource_type"), resource_id.alias("id"), text.alias("resource"),
                           "message_id", "filename", "position", "written_at").withColumn("named", F.col("id").isNotNull())
    # Stored, so that the current versions are chosen without their texts.  Resources without an id
    # lie apart: they are current as they are, and the choice does not read them.
    folder = work_folder(raw.sparkSession, "resource_versions")
    write_partitioned(found, folder, ["named"])
    parts = raw.sparkSession.read.schema(found.schema).parquet(folder)
    versions, unnamed = parts.where("named").drop("named"), parts.where("not named").drop("named")
    # First per message, which counts the messages and leaves little of a resource that very many messages hold.
    place = F.struct("written_at", "message_id", "filename", "position")
    newest = F.max("place").alias("place")
    current = versions.select("resource_type", "id", "message_id", place.alias("place")).groupBy(
        "resource_type", "id", "message_id").agg(newest).groupBy("resource_type", "id").agg(newest, F.count("*").alias("n_documents"))
    at = current.select(*(F.col(f"place.{c}").alias(f"at_{c}") for c in ("message_id", "filename", "position")), "n_documents")
    same_place = F.col("message_id").eqNullSafe(F.col("at_message_id")) & F.col("filename").eqNullSafe(F.col("at_filename")) & (F.col("position") == F.col("at_position"))
    named = versions.join(at.hint("shuffle_hash"), same_place).select(*versions.columns, "n_documents")
    return stored(named, work_folder(raw.sparkSession, "named_resources")).unionByName(unnamed.withColumn("n_documents", F.lit(1).cast("long")))


def write_by_type(resources: DataFrame, path: str) -> None:
    """Newline-delimited JSON under ``path``, one folder of files per resource type."""
    # Line breaks in JSON text stand between its parts only, never inside a string.
    line = F.regexp_replace("resource", r"[\r\n]+", " ")
    resources.select("resource_type", line.alias("value")).write.partitionBy("resource_type").text(path)
