"""Loading converted FHIR bundles.

A bundle file is JSON text ``{"fhirResource": {"type": ..., "entry": [...]}}``.
It is parsed once with an explicit schema that holds only the fields the
clinical tables read.  Fields whose JSON type differs between resource types
(``type`` is an object on Composition and an array on Encounter, ``name`` a
string on Organization and an array on Patient) are declared as strings:
the parser then keeps their JSON text, which each resource type reads with
its own small schema.

Exact repeats of a bundle row are removed late, on compact keys
(``bundle_key``), so the raw JSON text never crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.text import strict_json

CODING = T.ArrayType(T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("display", T.StringType()),
    T.StructField("system", T.StringType()),
]))

# A CodeableConcept.  It counts as empty when none of its fields is set, so
# JSON null and {} are both absent.
CODEABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("coding", CODING),
    T.StructField("text", T.StringType()),
])

INNER_EXTENSION = T.ArrayType(T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("valueString", T.StringType()),
]))

RESOURCE = T.StructType([
    T.StructField("resourceType", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("identifier", T.ArrayType(T.StructType([
        T.StructField("system", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("birthDate", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("extension", T.ArrayType(T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("extension", INNER_EXTENSION),
    ]))),
    T.StructField("address", T.ArrayType(T.StructType([
        T.StructField("use", T.StringType()),
        T.StructField("line", T.ArrayType(T.StringType())),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postalCode", T.StringType()),
    ]))),
    T.StructField("class", T.StructType([T.StructField("display", T.StringType())])),
    T.StructField("period", T.StructType([
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
    ])),
    T.StructField("hospitalization", T.StructType([T.StructField("dischargeDisposition", CODEABLE)])),
    T.StructField("code", CODEABLE),
    T.StructField("status", T.StringType()),
    T.StructField("effectiveDateTime", T.StringType()),
    T.StructField("interpretation", T.ArrayType(CODEABLE)),
    T.StructField("encounter", T.StructType([T.StructField("reference", T.StringType())])),
])

ENTRY = T.StructType([T.StructField("resource", RESOURCE)])

BUNDLE = T.StructType([
    T.StructField("fhirResource", T.StructType([
        T.StructField("resourceType", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("entry", T.ArrayType(ENTRY)),
    ])),
])

# Patient names and the two shapes of ``type``, read from their JSON text.
PATIENT_NAMES = T.ArrayType(T.StructType([
    T.StructField("use", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("given", T.ArrayType(T.StringType())),
]))
COMPOSITION_TYPE = T.StructType([T.StructField("coding", CODING)])
ENCOUNTER_TYPE = T.ArrayType(CODEABLE)

BUNDLE_KEY = ["message_id", "filename", "written_at", "bundle_hash"]


def bundle_filename(file_name: Column) -> Column:
    """Bundle base name with every '.json' removed: 'a.xml.fhir.json' gives 'a.xml.fhir'."""
    return F.replace(file_name, F.lit(".json"), F.lit(""))


def parse_bundles(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse raw bundle rows and judge their shape (narrow, no shuffle).

    Adds ``filename``, ``bundle_hash`` (a 64-bit hash of the row, used to
    recognise exact repeats), ``entries`` (array of parsed resources; only
    meaningful when ``status`` is 'OK'), ``status`` ('OK' or 'REJECTED'),
    ``reason``, ``n_entries`` and ``bundle_type``.  The raw JSON column is
    dropped unless ``keep_text`` is set.
    """
    # The parse and the entry list each come out of a generator (``inline``
    # of a one-element array).  A generator's output is a plan boundary, so
    # the optimizer cannot copy the JSON parse into each of the many
    # expressions that read the entries.
    fr = strict_json(F.col("bundle"), BUNDLE).getField("fhirResource")
    text = ["bundle"] if keep_text else []
    keys = [*BUNDLE_KEY, *text]
    parsed = raw.select(
        "message_id",
        bundle_filename(F.col("file_name")).alias("filename"),
        "written_at",
        F.xxhash64("message_id", "file_name", "written_at", "bundle").alias("bundle_hash"),
        *text,
        F.inline(F.array(F.struct(fr.alias("fr")))),
    )
    listed = parsed.select(*keys, F.col("fr.type").alias("bundle_type"), F.inline(F.array(F.struct(
        F.transform(F.col("fr.entry"), lambda e: e.getField("resource")).alias("entries")))))
    entries = F.col("entries")
    shape_ok = entries.isNotNull() & F.forall(entries, lambda r: r.isNotNull())
    return listed.select(
        *keys,
        F.when(shape_ok, "OK").otherwise("REJECTED").alias("status"),
        F.when(~shape_ok, "bundle_shape").alias("reason"),
        F.when(shape_ok, F.size(entries)).alias("n_entries"),
        "bundle_type",
        "entries",
    )


def bundle_scan(raw: DataFrame) -> DataFrame:
    """One row per distinct raw bundle row with its shape verdict."""
    scanned = parse_bundles(raw).drop("entries")
    # Every column follows from the bundle row, so distinct drops exactly the exact repeats.
    return scanned.distinct().drop("bundle_hash")
