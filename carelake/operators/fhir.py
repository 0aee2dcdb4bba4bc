"""Flattening FHIR bundles into the five clinical tables.

Everything here works inside one bundle row with higher-order array
functions, so it runs map-side with no shuffle.  Entry order is kept by
staying inside the ``entries`` array; the "last Patient" and "last
Composition" rules are ``element_at(filter(...), -1)``.

Pipeline of the clinical tables:

    parse_bundles -> with_context (A1-A3) -> with_verdict (whole-bundle
    validation) -> person / encounters / conditions / medications /
    observations (explodes of accepted bundles) -> dedupe on compact keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.bundles import (
    BUNDLE_KEY,
    COMPOSITION_TYPE,
    ENCOUNTER_TYPE,
    PATIENT_NAMES,
    parse_bundles,
)

# US Core extension definitions that carry race and ethnicity text.
RACE_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race"
ETHNICITY_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity"

TAIL_COLUMNS = ["filename", "orgName", "doc_id", "doc_type", "message_id"]

REJECTION_ORDER = [
    "bundle_shape", "composition", "organization", "patient", "no_patient",
    "encounter", "condition", "medication", "observation",
]


def _of_type(entries: Column, resource_type: str) -> Column:
    return F.filter(entries, lambda r: r.getField("resourceType") == F.lit(resource_type))


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def _is_set(codeable: Column) -> Column:
    """A CodeableConcept holding at least one field (null and {} are absent)."""
    return (codeable.getField("coding").isNotNull() | codeable.getField("text").isNotNull()
            | codeable.getField("id").isNotNull() | codeable.getField("extension").isNotNull())


def _first_coding(codeable: Column, field: str) -> Column:
    return F.get(codeable.getField("coding"), 0).getField(field)


def _non_empty(arr: Column) -> Column:
    return F.coalesce(F.size(arr) > 0, F.lit(False))


def _any(arr: Column, predicate) -> Column:
    return F.coalesce(F.exists(arr, predicate), F.lit(False))


# ---------------------------------------------------------------------------
# Bundle context: composition (A1), organizations (A2), subject (A3)
# ---------------------------------------------------------------------------

def composition_of(entries: Column) -> dict[str, Column]:
    comps = _of_type(entries, "Composition")
    last = _last(comps)

    def display(r: Column) -> Column:
        return _first_coding(F.from_json(r.getField("type"), COMPOSITION_TYPE), "display")

    return {
        "doc_id": F.nullif(last.getField("id"), F.lit("")),
        "doc_type": F.nullif(display(last), F.lit("")),
        "n_compositions": F.size(comps),
        "composition_valid": F.forall(comps, lambda r: r.getField("id").isNotNull() & display(r).isNotNull()),
    }


def organizations_of(entries: Column) -> dict[str, Column]:
    orgs = _of_type(entries, "Organization")
    joined = F.aggregate(orgs, F.lit(""), lambda acc, r: F.concat(acc, r.getField("name"), F.lit(" ")))
    return {"orgName": joined, "n_organizations": F.size(orgs), "organization_valid": joined.isNotNull()}


def subject_of(entries: Column) -> dict[str, Column]:
    patients = _of_type(entries, "Patient")
    encounters = _of_type(entries, "Encounter")
    return {
        "person_id": F.when(F.size(patients) == 0, F.lit("")).otherwise(_last(patients).getField("id")),
        "encounter_id": F.when(F.size(encounters) == 0, F.lit("")).otherwise(_last(encounters).getField("id")),
        "n_patients": F.size(patients),
        "n_encounters": F.size(encounters),
    }


def with_context(parsed: DataFrame) -> DataFrame:
    """Add doc_id/doc_type, orgName and the chosen person and encounter (meaningful for OK bundles)."""
    entries = F.col("entries")
    cols = {**composition_of(entries), **organizations_of(entries), **subject_of(entries)}
    return parsed.select("*", *[c.alias(n) for n, c in cols.items()])


def ok_context(parsed: DataFrame) -> DataFrame:
    return with_context(parsed).where(F.col("status") == "OK")


# ---------------------------------------------------------------------------
# Whole-bundle validation (build_datasets)
# ---------------------------------------------------------------------------

def _patient_invalid(r: Column) -> Column:
    names = F.from_json(r.getField("name"), PATIENT_NAMES)
    bad_name = _any(names, lambda n: (n.getField("use") == "usual")
                    & (n.getField("family").isNull() | F.get(n.getField("given"), 0).isNull()))
    bad_ext = _any(r.getField("extension"), lambda x: x.getField("url").isin(RACE_URL, ETHNICITY_URL) & (
        x.getField("extension").isNull()
        | _any(x.getField("extension"), lambda i: (i.getField("url") == "text") & i.getField("valueString").isNull())))
    bad_addr = _any(r.getField("address"), lambda a: (a.getField("use") == "home") & (
        F.get(a.getField("line"), 0).isNull() | a.getField("city").isNull() | a.getField("state").isNull()))
    return r.getField("id").isNull() | bad_name | bad_ext | bad_addr


def _encounter_invalid(r: Column) -> Column:
    types = F.from_json(r.getField("type"), ENCOUNTER_TYPE)
    dispo = r.getField("hospitalization").getField("dischargeDisposition")
    bad_type = _non_empty(types) & _first_coding(F.get(types, 0), "display").isNull()
    bad_dispo = F.coalesce(_is_set(dispo), F.lit(False)) & _first_coding(dispo, "display").isNull()
    return r.getField("id").isNull() | bad_type | bad_dispo


def _code_without_coding(r: Column) -> Column:
    code = r.getField("code")
    return F.coalesce(_is_set(code) & code.getField("coding").isNull(), F.lit(False))


def _condition_invalid(r: Column) -> Column:
    coding = r.getField("code").getField("coding")
    return _code_without_coding(r) | _any(coding, lambda c: c.isNull() | c.getField("code").isNull()
                                          | c.getField("display").isNull() | c.getField("system").isNull())


def _observation_invalid(r: Column) -> Column:
    interp = r.getField("interpretation")
    bad_interp = _non_empty(interp) & _first_coding(F.get(interp, 0), "code").isNull()
    return _code_without_coding(r) | bad_interp


def _n_codings(resources: Column) -> Column:
    return F.aggregate(resources, F.lit(0),
                       lambda acc, r: acc + F.greatest(F.coalesce(F.size(r.getField("code").getField("coding")), F.lit(0)), F.lit(0)))


def verdict_of(entries: Column) -> dict[str, Column]:
    """Counts of rows each table would get, and the first rejection reason."""
    patients = _of_type(entries, "Patient")
    encounters = _of_type(entries, "Encounter")
    conditions = _of_type(entries, "Condition")
    medications = _of_type(entries, "Medication")
    observations = _of_type(entries, "Observation")
    n_person = F.size(patients)
    n_enc = F.size(encounters)
    n_cond = _n_codings(conditions)
    n_med = _n_codings(medications)
    n_obs = _n_codings(observations)
    checks = [
        ("composition", ~F.col("composition_valid")),
        ("organization", ~F.col("organization_valid")),
        ("patient", _any(patients, _patient_invalid)),
        ("no_patient", (n_person == 0) & ((n_enc + n_cond + n_med + n_obs) > 0)),
        ("encounter", _any(encounters, _encounter_invalid)),
        ("condition", _any(conditions, _condition_invalid)),
        ("medication", _any(medications, _code_without_coding)),
        ("observation", _any(observations, _observation_invalid)),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return {"reason": reason, "n_person": n_person, "n_encounters_rows": n_enc,
            "n_conditions": n_cond, "n_medications": n_med, "n_observations": n_obs}


def with_verdict(parsed: DataFrame) -> DataFrame:
    """Bundles with context columns plus ``accepted``, ``reason`` and row counts.

    One pass over all rows: a bad shape gives 'bundle_shape', otherwise the
    first failing rule.  Narrow; no shuffle.
    """
    ctx = with_context(parsed)
    v = verdict_of(F.col("entries"))
    reason = F.when(F.col("status") != "OK", F.lit("bundle_shape")).otherwise(v.pop("reason"))
    judged = ctx.drop("reason").select("*", reason.alias("reason"), *[c.alias(n) for n, c in v.items()])
    return judged.withColumn("accepted", F.col("reason").isNull())


def build_datasets(parsed: DataFrame) -> DataFrame:
    """One row per distinct bundle with its verdict and the row count of each table."""
    judged = with_verdict(parsed)
    ok = F.col("accepted")

    def count(c: str) -> Column:
        return F.when(ok, F.col(c).cast("bigint")).otherwise(F.lit(0).cast("bigint"))

    out = judged.select(
        *BUNDLE_KEY, "accepted", "reason",
        count("n_person").alias("n_person"),
        count("n_encounters_rows").alias("n_encounters"),
        count("n_conditions").alias("n_conditions"),
        count("n_medications").alias("n_medications"),
        count("n_observations").alias("n_observations"),
    )
    # Every column follows from the bundle row, so distinct drops exactly the exact repeats.
    return out.distinct().drop("written_at", "bundle_hash")


# ---------------------------------------------------------------------------
# The five tables
# ---------------------------------------------------------------------------

def accepted_bundles(parsed: DataFrame) -> DataFrame:
    """Bundles that pass validation, with their context columns; bundles judged before are not judged again."""
    judged = parsed if "accepted" in parsed.columns else with_verdict(parsed)
    return judged.where(F.col("accepted"))


def _explode_resources(accepted: DataFrame, resource_type: str) -> DataFrame:
    return accepted.select(
        *BUNDLE_KEY, "orgName", "doc_id", "doc_type", "person_id", "encounter_id",
        F.posexplode(_of_type(F.col("entries"), resource_type)).alias("entry_pos", "r"),
    )


def _explode_codings(accepted: DataFrame, resource_type: str) -> DataFrame:
    return _explode_resources(accepted, resource_type).select(
        "*", F.posexplode(F.col("r.code.coding")).alias("coding_pos", "c"))


def _finish(rows: DataFrame, cols: list, keys: list[str]) -> DataFrame:
    """Project the table, dropping the copies that exact-repeat bundle rows produce.

    Rows of one bundle differ in their entry (and coding) positions, so the
    compact bundle key, the positions and the output columns together are
    distinct except for such copies.  A plain ``distinct`` over them needs no
    aggregate buffers, so it stays a hash aggregation combined map-side.
    """
    key_cols = [F.col(k).alias(f"_key{i}") for i, k in enumerate(BUNDLE_KEY + keys)]
    keyed = rows.select(*key_cols, *cols)
    names = keyed.columns[len(key_cols):]
    return keyed.distinct().select(*names)


def _tail() -> list:
    return [F.col(c) for c in TAIL_COLUMNS]


def person_fields(r: Column) -> list[Column]:
    """What the person table says of one Patient resource."""
    names = F.from_json(r.getField("name"), PATIENT_NAMES)
    usual = _last(F.filter(names, lambda n: n.getField("use") == "usual"))
    homes = F.filter(r.getField("address"), lambda a: a.getField("use") == "home")
    last_home = _last(homes)

    def ext_text(url: str) -> Column:
        ext = _last(F.filter(r.getField("extension"), lambda x: x.getField("url") == url))
        inner = _last(F.filter(ext.getField("extension"), lambda i: i.getField("url") == "text"))
        return inner.getField("valueString")

    def last_home_with(field: str) -> Column:
        return _last(F.filter(homes, lambda a: a.getField(field).isNotNull())).getField(field)

    return [
        r.getField("id").alias("person_id"),
        r.getField("birthDate").alias("birthdate"),
        r.getField("gender").alias("gender"),
        usual.getField("family").alias("lastname"),
        F.get(usual.getField("given"), 0).alias("firstname"),
        ext_text(RACE_URL).alias("raceVal"),
        ext_text(ETHNICITY_URL).alias("ethVal"),
        F.get(last_home.getField("line"), 0).alias("address"),
        last_home.getField("city").alias("city"),
        last_home.getField("state").alias("state"),
        last_home_with("country").alias("country"),
        last_home_with("postalCode").alias("postalCode"),
    ]


def person_rows(accepted: DataFrame) -> DataFrame:
    """Every Patient of accepted bundles, with the bundle's tail columns."""
    rows = _explode_resources(accepted, "Patient")
    return rows.select(*BUNDLE_KEY, "entry_pos", *person_fields(F.col("r")), "orgName", "doc_id", "doc_type")


PERSON_COLUMNS = ["person_id", "birthdate", "gender", "lastname", "firstname", "raceVal", "ethVal",
                  "address", "city", "state", "country", "postalCode"]


def person(parsed: DataFrame) -> DataFrame:
    rows = person_rows(accepted_bundles(parsed))
    return _finish(rows, PERSON_COLUMNS + _tail(), ["entry_pos"])


def encounters(parsed: DataFrame) -> DataFrame:
    r = F.col("r")
    types = F.from_json(r.getField("type"), ENCOUNTER_TYPE)
    rows = _explode_resources(accepted_bundles(parsed), "Encounter")
    cols = [
        F.col("person_id"),
        r.getField("id").alias("encounter_id"),
        r.getField("class").getField("display").alias("class"),
        _first_coding(F.get(types, 0), "display").alias("type"),
        r.getField("period").getField("start").alias("start"),
        r.getField("period").getField("end").alias("end"),
        _first_coding(r.getField("hospitalization").getField("dischargeDisposition"), "display").alias("dcDispo"),
    ]
    return _finish(rows, cols + _tail(), ["entry_pos"])


def conditions(parsed: DataFrame) -> DataFrame:
    c = F.col("c")
    rows = _explode_codings(accepted_bundles(parsed), "Condition")
    cols = [F.col("person_id"), F.col("encounter_id"), c.getField("code").alias("dxcode"),
            c.getField("display").alias("dxdescription"), c.getField("system").alias("dxsystem")]
    return _finish(rows, cols + _tail(), ["entry_pos", "coding_pos"])


def medications(parsed: DataFrame) -> DataFrame:
    c = F.col("c")
    rows = _explode_codings(accepted_bundles(parsed), "Medication")
    cols = [F.lit("Medication").alias("record_type"), F.col("person_id"), F.col("encounter_id"),
            c.getField("code").alias("code"), c.getField("display").alias("drug_name"),
            c.getField("system").alias("code_system")]
    return _finish(rows, cols + _tail(), ["entry_pos", "coding_pos"])


def observations(parsed: DataFrame) -> DataFrame:
    c = F.col("c")
    r = F.col("r")
    interp = r.getField("interpretation")
    rows = _explode_codings(accepted_bundles(parsed), "Observation")
    cols = [F.lit("Observation").alias("record_type"), F.col("person_id"), F.col("encounter_id"),
            c.getField("code").alias("code"), c.getField("display").alias("test_name"),
            c.getField("system").alias("code_system"),
            F.when(_non_empty(interp), _first_coding(F.get(interp, 0), "code")).otherwise(F.lit("")).alias("testInterp"),
            r.getField("effectiveDateTime").alias("testDate"), r.getField("status").alias("status")]
    return _finish(rows, cols + _tail(), ["entry_pos", "coding_pos"])


def clinical_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """All five tables over the same parsed bundles.

    Where all of them are written, store ``with_verdict(parsed)`` first and
    pass that, so that each bundle is parsed and judged once, not five times.
    """
    return {
        "person": person(parsed),
        "encounters": encounters(parsed),
        "conditions": conditions(parsed),
        "medications": medications(parsed),
        "observations": observations(parsed),
    }


# ---------------------------------------------------------------------------
# Bundle-level reports (A1 to A3)
# ---------------------------------------------------------------------------

def _latest_per_bundle_file(out: DataFrame) -> DataFrame:
    """One row per (message_id, filename): the latest write wins (ties: the greater bundle hash)."""
    cols = [c for c in out.columns if c not in ("message_id", "filename")]
    best = out.groupBy("message_id", "filename").agg(
        F.max_by(F.struct(*cols), F.struct("written_at", "bundle_hash")).alias("_r"))
    kept = [c for c in cols if c not in ("written_at", "bundle_hash")]
    return best.select("message_id", "filename", *[F.col("_r").getField(c).alias(c) for c in kept])


def bundle_composition(parsed: DataFrame) -> DataFrame:
    ctx = ok_context(parsed)
    out = ctx.select(*BUNDLE_KEY, "doc_id", "doc_type", "n_compositions",
                     F.col("composition_valid").alias("valid"))
    return _latest_per_bundle_file(out)


def bundle_organizations(parsed: DataFrame) -> DataFrame:
    ctx = ok_context(parsed)
    out = ctx.select(*BUNDLE_KEY, "orgName", "n_organizations", F.col("organization_valid").alias("valid"))
    return _latest_per_bundle_file(out)


def bundle_subject(parsed: DataFrame) -> DataFrame:
    ctx = ok_context(parsed)
    out = ctx.select(*BUNDLE_KEY, "person_id", "encounter_id", "n_patients", "n_encounters")
    return _latest_per_bundle_file(out)


def flatten(raw: DataFrame) -> dict[str, DataFrame]:
    """Raw bundle rows to the five clinical tables."""
    return clinical_tables(parse_bundles(raw))
