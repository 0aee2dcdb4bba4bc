"""Analytical reports over the five clinical tables.

Each report is a single aggregation over one flattened table; the
flattening itself is map-side, so a report costs one dedupe shuffle of
compact rows plus its own grouping shuffle (with map-side partial
aggregation).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.time import iso_instant, utc_month
from carelake.operators import fhir
from carelake.sources.bundles import BUNDLE_KEY, parse_bundles

ABNORMAL_FLAGS = ["H", "L", "A", "POS"]


def _patient(col: str = "person_id"):
    return F.when(F.col(col) != "", F.col(col))


def diagnosis_patients_per_org(raw: DataFrame) -> DataFrame:
    """Distinct patients per (orgName, dxcode) over accepted bundles.

    Exact-repeat bundles cannot change a distinct count, so the condition
    rows go straight from the explode into the aggregation, with no dedupe
    shuffle.
    """
    accepted = fhir.accepted_bundles(parse_bundles(raw))
    rows = fhir._explode_codings(accepted, "Condition").select(
        "orgName", F.col("c.code").alias("dxcode"), "person_id")
    return rows.groupBy("orgName", "dxcode").agg(F.count_distinct("person_id").alias("n_patients"))


def _with_written_at(raw: DataFrame, table: str) -> DataFrame:
    """One clinical table with its bundle's written_at kept."""
    parsed = parse_bundles(raw)
    accepted = fhir.accepted_bundles(parsed)
    builders = {
        "conditions": lambda a: fhir._explode_codings(a, "Condition").select(
            *BUNDLE_KEY, "entry_pos", "coding_pos", "person_id", "encounter_id", "orgName",
            F.col("c.code").alias("dxcode"), F.col("c.system").alias("dxsystem")),
        "person": lambda a: fhir.person_rows(a),
    }
    # The rows carry the compact bundle key and their positions, so only the
    # copies from exact-repeat bundles are equal; distinct is a hash aggregation.
    return builders[table](accepted).distinct()


def diagnosis_monthly_counts(raw: DataFrame) -> DataFrame:
    cond = _with_written_at(raw, "conditions")
    return cond.groupBy(utc_month(F.col("written_at")).alias("month"), "dxsystem", "dxcode").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("message_id").alias("n_documents"),
        F.count_distinct(_patient()).alias("n_patients"),
    )


def medication_patient_counts(raw: DataFrame) -> DataFrame:
    """Distinct patients and documents per medication code; repeats cannot change them, so no dedupe."""
    accepted = fhir.accepted_bundles(parse_bundles(raw))
    meds = fhir._explode_codings(accepted, "Medication").select(
        F.col("c.code").alias("code"), F.col("c.display").alias("drug_name"), "person_id", "message_id")
    return meds.groupBy("code", "drug_name").agg(
        F.count_distinct(_patient()).alias("n_patients"),
        F.count_distinct("message_id").alias("n_documents"),
    )


def encounter_length_of_stay(raw: DataFrame) -> DataFrame:
    enc = fhir.encounters(parse_bundles(raw))
    start = iso_instant(F.col("start"))
    end = iso_instant(F.col("end"))
    hours = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)
    stays = enc.select("class", "dcDispo", hours.alias("hours")).where(
        F.col("hours").isNotNull() & (F.col("hours") >= 0))
    return stays.groupBy("class", "dcDispo").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )


def observation_abnormal_rates(raw: DataFrame) -> DataFrame:
    obs = fhir.observations(parse_bundles(raw)).where(F.col("code").isNotNull())
    month = utc_month(iso_instant(F.col("testDate")))
    interpreted = F.col("testInterp") != ""
    grouped = obs.groupBy("code", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count(F.when(interpreted, 1)).alias("n_interpreted"),
        F.count(F.when(F.col("testInterp").isin(*ABNORMAL_FLAGS), 1)).alias("n_abnormal"),
    )
    return grouped.withColumn(
        "abnormal_share",
        F.when(F.col("n_interpreted") > 0, F.col("n_abnormal") / F.col("n_interpreted")))


def distinct_patients_approx(raw: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Exact number of documents and HyperLogLog estimate of distinct patients per (orgName, month).

    ``rsd`` 0.008 keeps the estimate well inside 5%.  Documents and patients
    are told apart by ``kind`` and reduced to distinct ids first, so a task
    holds short ids and one sketch per group, not one per document.  Repeated
    bundles change neither figure.
    """
    accepted = fhir.accepted_bundles(parse_bundles(raw))
    patients = F.transform(fhir._of_type(F.col("entries"), "Patient"), lambda r: r.getField("id"))
    document = F.struct(F.lit("document").alias("kind"), F.col("message_id").alias("id"))
    found = F.transform(F.filter(patients, lambda p: p != ""), lambda p: F.struct(F.lit("patient").alias("kind"), p.alias("id")))
    ids = accepted.where(F.size(patients) > 0).select(
        "orgName", utc_month(F.col("written_at")).alias("month"), F.inline(F.concat(F.array(document), found))).distinct()
    size = math.ceil(2 * math.log2(1.04 / rsd))
    is_document = F.col("kind") == "document"
    return ids.groupBy("orgName", "month").agg(
        F.count(F.when(is_document, F.col("id"))).alias("n_documents"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(~is_document, F.col("id")), size)).alias("approx_patients"),
    )


def patient_latest_demographics(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Latest demographic row per patient, chosen by (written_at, message_id, entry position).

    ``extra`` names further columns of the person table to keep.  ``max_by``
    over a struct key picks the winner with one map-side-combined aggregation,
    so a patient with very many documents never forms a large group in one task.
    """
    return latest_demographics(_with_written_at(raw, "person"), extra)


def latest_demographics(persons: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The same from person rows that carry their bundle's key and their position."""
    persons = persons.where(F.col("person_id").isNotNull() & (F.col("person_id") != ""))
    order_key = F.struct("written_at", "message_id", "entry_pos")
    payload = F.struct("birthdate", "gender", "lastname", "firstname", "address", "city", "state",
                       "postalCode", "message_id", "written_at", *extra)
    agg = persons.groupBy("person_id").agg(
        F.max_by(payload, order_key).alias("p"),
        F.min("written_at").alias("first_written"),
        F.count_distinct("message_id").alias("n_documents"),
    )
    return agg.select("person_id", "p.*", "first_written", "n_documents")


def sender_data_quality(raw: DataFrame) -> DataFrame:
    """Per sender and month: how many bundles are rejected, the main reason, and which patient details are missing.

    Each bundle gives one row, and each further Patient of an accepted bundle
    one more, so bundles are parsed once and counted at their first row.
    """
    judged = fhir.with_verdict(parse_bundles(raw))
    patients = F.when(F.col("accepted"), fhir._of_type(F.col("entries"), "Patient"))
    sender = F.when(F.col("status") == "OK", F.col("orgName")).alias("orgName")
    rows = judged.select(*BUNDLE_KEY, sender, "reason", F.posexplode_outer(patients).alias("position", "r"))
    details = {"no_race": "raceVal", "no_ethnicity": "ethVal", "no_birthdate": "birthdate", "no_address": "address"}
    said = rows.select(*BUNDLE_KEY, "orgName", "reason", "position", F.col("r").isNotNull().alias("is_patient"), *fhir.person_fields(F.col("r")))
    missing = [(F.col("is_patient") & (F.coalesce(F.col(c), F.lit("")) == "")).alias(name) for name, c in details.items()]
    once = said.select(*BUNDLE_KEY, "orgName", "reason", "position", "is_patient", *missing).distinct()
    by_reason = once.groupBy("orgName", utc_month(F.col("written_at")).alias("month"), "reason").agg(
        F.count_if(F.coalesce(F.col("position"), F.lit(0)) == 0).alias("n"), F.count_if("is_patient").alias("n_patients"),
        *(F.count_if(name).alias(name) for name in details))
    rejected = F.col("reason").isNotNull()
    totals = by_reason.groupBy("orgName", "month").agg(
        F.sum("n").alias("n_bundles"), F.coalesce(F.sum(F.when(rejected, F.col("n"))), F.lit(0)).alias("n_rejected"),
        F.min(F.when(rejected, F.struct((-F.col("n")).alias("n"), "reason"))).alias("top"), F.sum("n_patients").alias("n_patients"),
        *(F.sum(name).alias(name) for name in details))
    return totals.select("orgName", "month", "n_bundles", "n_rejected", (F.col("n_rejected") / F.col("n_bundles")).alias("rejected_share"),
                         F.col("top.reason").alias("top_reason"), "n_patients",
                         *(F.when(F.col("n_patients") > 0, F.col(name) / F.col("n_patients")).alias(name) for name in details))


def bundle_ambiguity_report(raw: DataFrame) -> DataFrame:
    """Accepted bundles whose facts may be attributed to the wrong patient or encounter."""
    accepted = fhir.accepted_bundles(parse_bundles(raw))
    facts = F.filter(F.col("entries"), lambda r: r.getField("resourceType").isin("Condition", "Observation"))
    chosen_ref = F.concat(F.lit("Encounter/"), F.col("encounter_id"))
    misattributed = F.size(F.filter(facts, lambda r: r.getField("encounter").getField("reference").isNotNull()
                                    & ~r.getField("encounter").getField("reference").eqNullSafe(chosen_ref)))
    any_other = F.exists(facts, lambda r: ~r.getField("encounter").getField("reference").eqNullSafe(chosen_ref))
    kept = accepted.where((F.col("n_patients") != 1) | ((F.col("n_encounters") > 1) & any_other))
    out = kept.select(*BUNDLE_KEY, "n_patients", "n_encounters", "person_id", "encounter_id",
                      misattributed.cast("bigint").alias("n_misattributed"))
    return out.distinct().drop("written_at", "bundle_hash")


def latest_bundle_per_message(raw: DataFrame) -> DataFrame:
    """Keep, per message_id, only the bundle with the latest written_at (ties: greatest text).

    ``max_by`` keeps one candidate per message in each map task before the
    exchange, so a message replayed many times costs no more than one row
    per task.
    """
    cols = raw.columns
    latest = raw.groupBy("message_id").agg(
        F.max_by(F.struct(*cols), F.struct("written_at", "bundle")).alias("_b"))
    return latest.select(*[F.col("_b").getField(c).alias(c) for c in cols])


def merged_bundles(existing: DataFrame, update: DataFrame) -> DataFrame:
    """Judged bundles after an update batch is merged into an existing one; the latest write per message wins."""
    return fhir.with_verdict(parse_bundles(latest_bundle_per_message(existing.unionByName(update))))


def current_persons(judged: DataFrame) -> DataFrame:
    """Person rows of merged bundles, with the time of the write they come from."""
    persons = fhir.person_rows(fhir.accepted_bundles(judged)).dropDuplicates(BUNDLE_KEY + ["entry_pos"])
    return persons.select("message_id", "person_id", "birthdate", "gender", "lastname", "firstname",
                          "city", "state", "filename", "written_at")
