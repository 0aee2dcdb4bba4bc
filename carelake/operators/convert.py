"""Converting CCD and HL7 v2 documents into FHIR batch bundles.

The conversion is bounded: it produces exactly the fields the clinical
tables read, following the public layout of the two formats.

* The head of a CCD is parsed with ``from_xml``: the document id and code give
  the Composition, the custodian the Organization and the patient role the
  Patient (primary name ``usual``, primary address ``home``, race and
  ethnicity).  Its statements are found at any depth: problem observations
  give the Conditions, administered materials the Medications, encounters the
  Encounters and all other observations the Observations.
* HL7 v2 is split into segments, fields and components with ``split``; all
  accepted message types use one admission template: MSH-4 gives the
  Organization, PID the Patient, PV1 the Encounter, DG1 the Conditions and
  OBX the Observations.

Each resource is rendered with ``to_json`` and the bundle is assembled as
text, so the mixed resource types need no common schema.  Documents that
yield no resource fail with reason 'conversion'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.ccd import ccd_statements
from carelake.functions.text import base_name
from carelake.operators.fhir import ETHNICITY_URL, RACE_URL

_CODE = "struct<_code: string, _codeSystem: string, _displayName: string>"
CCD_SCHEMA = (
    "id struct<_root: string, _extension: string>, "
    f"code {_CODE}, "
    "recordTarget struct<patientRole: struct<id: array<struct<_root: string, _extension: string>>, "
    "addr: array<struct<_use: string, streetAddressLine: array<string>, city: string, state: string, "
    "postalCode: string, country: string>>, "
    "patient: struct<name: array<struct<_use: string, given: array<string>, family: string>>, "
    "administrativeGenderCode: struct<_code: string>, birthTime: struct<_value: string>, "
    "raceCode: array<struct<_displayName: string>>, ethnicGroupCode: array<struct<_displayName: string>>>>>, "
    "custodian struct<assignedCustodian: struct<representedCustodianOrganization: struct<name: string>>>"
)

GENDERS = {"M": "male", "F": "female", "O": "other", "U": "unknown"}
ENCOUNTER_CLASSES = {"I": "inpatient", "O": "ambulatory", "E": "emergency", "P": "preadmit"}
OBSERVATION_STATUS = {"F": "final", "P": "preliminary", "C": "amended", "X": "cancelled"}


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[key]


def _hl7_date(text: Column) -> Column:
    """'yyyyMMdd[HHmm[ss]]' to ISO text; shorter or odd values are kept as given."""
    t = F.regexp_extract(text, r"^(\d{4})(\d{2})(\d{2})(\d{2})?(\d{2})?(\d{2})?", 0)
    date = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    with_time = F.concat(date, F.lit("T"), F.substring(t, 9, 2), F.lit(":"), F.substring(t, 11, 2), F.lit(":"),
                         F.when(F.length(t) >= 14, F.substring(t, 13, 2)).otherwise(F.lit("00")), F.lit("Z"))
    return F.when(F.length(t) >= 12, with_time).when(F.length(t) >= 8, date).otherwise(F.nullif(text, F.lit("")))


def _coding(code: Column, display: Column, system: Column) -> Column:
    return F.array(F.struct(F.nullif(code, F.lit("")).alias("code"), F.nullif(display, F.lit("")).alias("display"),
                            F.nullif(system, F.lit("")).alias("system")))


def _resource_json(resource_type: str, *fields: Column) -> Column:
    return F.to_json(F.struct(F.lit(resource_type).alias("resourceType"), *fields))


def _bundle(resources: Column) -> Column:
    """Bundle text from an array of resource JSON strings, in order."""
    entries = F.array_join(F.transform(resources, lambda r: F.concat(F.lit('{"resource":'), r, F.lit("}"))), ",")
    return F.concat(F.lit('{"fhirResource":{"resourceType":"Bundle","type":"batch","entry":['), entries, F.lit("]}}"))


def _no_nulls(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


# ---------------------------------------------------------------------------
# CCD
# ---------------------------------------------------------------------------
#
# Each conversion runs in staged projections: parse, then pick the parts,
# then render.  Every stage refers to the previous one's columns, so no part
# of a document is parsed or split more than once.

def _spoken(url: str, codes: Column) -> Column:
    """A race or ethnicity extension with the text of the first code."""
    text = F.get(codes, 0).getField("_displayName")
    return F.when(text != "", F.struct(F.lit(url).alias("url"), F.array(F.struct(
        F.lit("text").alias("url"), text.alias("valueString"))).alias("extension")))


def ccd_resources(docs: DataFrame) -> DataFrame:
    """Adds ``_resources`` (array of resource JSON) to documents with ``content``."""
    parsed = docs.withColumn("_doc", F.from_xml(F.col("content").cast("string"), CCD_SCHEMA))
    doc = F.col("_doc")
    role = doc.getField("recordTarget").getField("patientRole")
    parts = parsed.select("*", role.alias("_role"), ccd_statements("content").alias("_entries"))
    role = F.col("_role")
    patient = role.getField("patient")
    name = F.get(patient.getField("name"), 0)
    addr = F.get(role.getField("addr"), 0)
    entries = F.col("_entries")
    composition = F.when(doc.isNotNull(), _resource_json(
        "Composition", doc.getField("id").getField("_extension").alias("id"),
        F.struct(_coding(doc.getField("code").getField("_code"), doc.getField("code").getField("_displayName"),
                         F.lit("http://loinc.org")).alias("coding")).alias("type")))
    organization = F.when(
        doc.getField("custodian").isNotNull(),
        _resource_json("Organization", doc.getField("custodian").getField("assignedCustodian")
                       .getField("representedCustodianOrganization").getField("name").alias("name")))
    person = F.when(role.isNotNull(), _resource_json(
        "Patient", F.get(role.getField("id"), 0).getField("_extension").alias("id"),
        _hl7_date(patient.getField("birthTime").getField("_value")).alias("birthDate"),
        _lookup(GENDERS, patient.getField("administrativeGenderCode").getField("_code")).alias("gender"),
        F.when(name.isNotNull(), F.array(F.struct(F.lit("usual").alias("use"), name.getField("family").alias("family"),
                                                  name.getField("given").alias("given")))).alias("name"),
        F.when(addr.isNotNull(), F.array(F.struct(
            F.lit("home").alias("use"), addr.getField("streetAddressLine").alias("line"), addr.getField("city").alias("city"),
            addr.getField("state").alias("state"), addr.getField("postalCode").alias("postalCode"),
            addr.getField("country").alias("country")))).alias("address"),
        F.nullif(_no_nulls(F.array(_spoken(RACE_URL, patient.getField("raceCode")), _spoken(ETHNICITY_URL, patient.getField("ethnicGroupCode")))),
                 F.array()).alias("extension")))
    code = lambda e: F.struct(e["coding"].alias("coding"))

    def each(kind: str, *fields) -> Column:
        return F.transform(F.filter(entries, lambda e: e["kind"] == kind), lambda e: _resource_json(kind, *(f(e) for f in fields)))

    coded = lambda e: code(e).alias("code")
    conditions, medications = each("Condition", coded), each("Medication", coded)
    encounters = each(
        "Encounter", lambda e: e["id"].alias("id"), lambda e: F.when(F.size(e["coding"]) > 0, F.array(code(e))).alias("type"),
        lambda e: F.struct(_hl7_date(e["start"]).alias("start"), _hl7_date(e["end"]).alias("end")).alias("period"))
    observations = each(
        "Observation", lambda e: e["status"].alias("status"), coded, lambda e: _hl7_date(e["at"]).alias("effectiveDateTime"),
        lambda e: F.when(e["flag"].isNotNull(), F.array(F.struct(F.array(F.struct(e["flag"].alias("code"))).alias("coding")))).alias("interpretation"))
    head = _no_nulls(F.array(composition, organization, person))
    out = parts.withColumn("_resources", F.concat(head, encounters, conditions, medications, observations))
    return out.drop("_doc", "_role", "_entries")


# ---------------------------------------------------------------------------
# HL7 v2
# ---------------------------------------------------------------------------

def _comp(components: Column, i: int) -> Column:
    return F.nullif(F.get(components, i), F.lit(""))


def _field(seg: Column, i: int) -> Column:
    return F.coalesce(F.get(seg, i), F.lit(""))


def _components(seg: Column, i: int) -> Column:
    """Components of a field; of several repetitions, the first."""
    return F.split(F.substring_index(_field(seg, i), "~", 1), r"\^", -1)


def hl7_resources(docs: DataFrame) -> DataFrame:
    """Adds ``_resources`` (array of resource JSON) to documents with ``content``."""
    lines = docs.withColumn("_segments", F.split(F.col("content").cast("string"), r"\r\n|\r|\n"))

    def segs(name: str) -> Column:
        return F.transform(F.filter(F.col("_segments"), lambda s: s.startswith(name + "|")),
                           lambda s: F.split(s, r"\|", -1))

    seg = lines.select("*", F.get(segs("MSH"), 0).alias("_msh"), F.get(segs("PID"), 0).alias("_pid"),
                       F.get(segs("PV1"), 0).alias("_pv1"), segs("DG1").alias("_dg1"), segs("OBX").alias("_obx"))
    pid, pv1 = F.col("_pid"), F.col("_pv1")
    comps = seg.select("*", _components(pid, 3).alias("_pid3"), _components(pid, 5).alias("_pid5"),
                       _components(pid, 11).alias("_pid11"), _field(pid, 11).alias("_pid11_text"),
                       _components(pv1, 19).alias("_pv1_19"), F.nullif(_field(pv1, 36), F.lit("")).alias("_dispo"))
    msh = F.col("_msh")
    addr = F.col("_pid11")
    dispo = F.col("_dispo")
    organization = F.when(msh.isNotNull(), _resource_json("Organization", F.nullif(_field(msh, 3), F.lit("")).alias("name")))
    person = F.when(pid.isNotNull(), _resource_json(
        "Patient", _comp(F.col("_pid3"), 0).alias("id"), _hl7_date(_field(pid, 7)).alias("birthDate"),
        _lookup(GENDERS, _field(pid, 8)).alias("gender"),
        F.array(F.struct(F.lit("usual").alias("use"), _comp(F.col("_pid5"), 0).alias("family"),
                         F.array(_comp(F.col("_pid5"), 1)).alias("given"))).alias("name"),
        F.when(F.col("_pid11_text") != "", F.array(F.struct(
            F.lit("home").alias("use"), F.array(_comp(addr, 0)).alias("line"), _comp(addr, 2).alias("city"),
            _comp(addr, 3).alias("state"), _comp(addr, 4).alias("postalCode")))).alias("address")))
    encounter = F.when(pv1.isNotNull(), _resource_json(
        "Encounter", F.coalesce(_comp(F.col("_pv1_19"), 0), F.concat(F.lit("visit-"), F.md5(F.array_join(pv1, "|")))).alias("id"),
        F.struct(_lookup(ENCOUNTER_CLASSES, _field(pv1, 2)).alias("display")).alias("class"),
        F.struct(_hl7_date(_field(pv1, 44)).alias("start"), _hl7_date(_field(pv1, 45)).alias("end")).alias("period"),
        F.when(dispo.isNotNull(), F.struct(F.struct(_coding(dispo, dispo, F.lit(None).cast("string")).alias("coding"))
                                           .alias("dischargeDisposition"))).alias("hospitalization")))

    def coded(s: Column, i: int) -> Column:
        """A code and, where it has one, its alternate code."""
        c = _components(s, i)
        other = F.when(F.get(c, 3) != "", _coding(_comp(c, 3), _comp(c, 4), _comp(c, 5)))
        return F.struct(F.concat(_coding(_comp(c, 0), _comp(c, 1), _comp(c, 2)), F.coalesce(other, F.array())).alias("coding"))

    conditions = F.transform(F.col("_dg1"), lambda s: _resource_json("Condition", coded(s, 3).alias("code")))
    observations = F.transform(F.col("_obx"), lambda s: _resource_json(
        "Observation", _lookup(OBSERVATION_STATUS, _field(s, 11)).alias("status"), coded(s, 3).alias("code"),
        _hl7_date(_field(s, 14)).alias("effectiveDateTime"),
        F.when(_field(s, 8) != "", F.array(F.struct(F.array(F.struct(_field(s, 8).alias("code"))).alias("coding"))))
        .alias("interpretation")))
    head = _no_nulls(F.array(organization, person, encounter))
    out = comps.withColumn("_resources", F.concat(head, conditions, observations))
    return out.drop("_segments", "_msh", "_pid", "_pv1", "_dg1", "_obx", "_pid3", "_pid5", "_pid11", "_pid11_text",
                    "_pv1_19", "_dispo")


def _convert(with_resources: DataFrame) -> DataFrame:
    ok = F.coalesce(F.size("_resources") > 0, F.lit(False))
    return with_resources.select(
        "message_id", F.concat(base_name(F.col("key")), F.lit(".fhir.json")).alias("file_name"),
        F.when(ok, _bundle(F.col("_resources"))).alias("bundle"),
        F.when(ok, "CONVERTED").otherwise("FAILED").alias("status"),
        F.when(~ok, "conversion").alias("reason"),
    )


def ccd_to_fhir(valid_docs: DataFrame) -> DataFrame:
    """Bundles for VALID CCD documents (message_id, key, content)."""
    return _convert(ccd_resources(valid_docs.select("message_id", "key", "content")))


def hl7_to_fhir(valid_docs: DataFrame) -> DataFrame:
    """Bundles for VALID HL7 v2 documents (message_id, key, content)."""
    return _convert(hl7_resources(valid_docs.select("message_id", "key", "content")))


def convert_documents(classified: DataFrame) -> DataFrame:
    """Bundles for every VALID classified document, choosing the converter by doc_format."""
    ccd = classified.where(F.col("doc_format") == "CCD")
    hl7 = classified.where(F.col("doc_format") == "HL7")
    return ccd_to_fhir(ccd).unionByName(hl7_to_fhir(hl7))
