"""Reports for public health: cases of a notifiable disease and unusual numbers of new diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.time import iso_instant, utc_date
from carelake.operators import fhir
from carelake.plans.clinical_reports import latest_demographics
from carelake.session import stored
from carelake.sources.bundles import BUNDLE_KEY, parse_bundles

COVID_DIAGNOSIS = "U07.1"
COVID_TEST = "94500-6"
POSITIVE = "POS"
# How long after the first sign a hospital stay or death counts to the case.
CASE_MICROS = 720 * 3_600_000_000
# New diagnoses are compared with the seven days from nine to three days before.
BASELINE_FROM, BASELINE_TO = 9, 3


def _facts(raw: DataFrame, folder: str, **lists) -> DataFrame:
    """Accepted bundles with their patients and the given lists of facts, parsed once and stored under ``folder``."""
    accepted = fhir.accepted_bundles(parse_bundles(raw))
    entries = F.col("entries")
    patients = F.transform(fhir._of_type(entries, "Patient"), lambda r: F.struct(*fhir.person_fields(r)))
    return stored(accepted.select(*BUNDLE_KEY, F.col("person_id").alias("subject"), patients.alias("patients"), *(c(entries).alias(n) for n, c in lists.items())), folder)


def _diagnoses(entries):
    codings = F.transform(fhir._of_type(entries, "Condition"), lambda r: F.coalesce(r["code"]["coding"], F.array()))
    return F.transform(F.flatten(codings), lambda c: F.struct(c["system"].alias("dxsystem"), c["code"].alias("dxcode")))


def _demographics(facts: DataFrame) -> DataFrame:
    persons = facts.select(*BUNDLE_KEY, F.posexplode("patients").alias("entry_pos", "p")).select(*BUNDLE_KEY, "entry_pos", "p.*")
    return latest_demographics(persons, ("raceVal", "ethVal"))


# ---------------------------------------------------------------------------
# Cases
# ---------------------------------------------------------------------------

def covid_case_report(raw: DataFrame, folder: str, diagnosis: str = COVID_DIAGNOSIS, test: str = COVID_TEST) -> DataFrame:
    """One row per patient with the diagnosis or a positive test: who they are, and whether they were in hospital or died.

    A case begins with its first dated positive test, or else with the first
    document that makes the patient a case.
    """
    def positive_tests(entries):
        found = F.filter(fhir._of_type(entries, "Observation"), lambda r: fhir._any(r["code"]["coding"], lambda c: c["code"] == test)
                         & (fhir._first_coding(F.get(r["interpretation"], 0), "code") == POSITIVE))
        return F.transform(found, lambda r: r["effectiveDateTime"])

    def stays(entries):
        return F.transform(fhir._of_type(entries, "Encounter"), lambda r: F.struct(
            r["class"]["display"].alias("class"), r["period"]["start"].alias("start"), r["period"]["end"].alias("end"),
            fhir._first_coding(r["hospitalization"]["dischargeDisposition"], "display").alias("dcDispo")))

    has_diagnosis = lambda entries: fhir._any(_diagnoses(entries), lambda d: d["dxcode"] == diagnosis)
    facts = _facts(raw, folder, diagnosed=has_diagnosis, tests=positive_tests, stays=stays)
    known = facts.where("subject <> ''").withColumnRenamed("subject", "person_id")

    signs = known.where(F.col("diagnosed") | (F.size("tests") > 0)).select("person_id", "written_at", F.explode_outer("tests").alias("tested"), (F.size("tests") > 0).alias("positive"))
    cases = signs.groupBy("person_id").agg(F.coalesce(F.min(iso_instant(F.col("tested"))), F.min("written_at")).alias("case_time"), F.max("positive").alias("confirmed"))

    start, end = (F.unix_micros(iso_instant(F.col(c))) for c in ("start", "end"))
    times = known.select("person_id", F.inline("stays")).select("person_id", "class", "dcDispo", start.alias("began"), end.alias("ended"))
    first = F.unix_micros("case_time")
    last = first + CASE_MICROS
    under_way = (F.col("began") <= last) & (F.col("ended").isNull() | (F.col("ended") >= first))
    outcomes = times.where("began is not null and (ended is null or ended >= began)").join(cases, "person_id").groupBy("person_id").agg(
        F.max(F.lower("class").startswith("inpatient") & under_way).alias("hospitalized"),
        F.max((F.col("dcDispo") == "Expired") & F.col("ended").between(first, last)).alias("died"))
    no = F.lit(False)
    return cases.join(_demographics(facts), "person_id", "left").join(outcomes, "person_id", "left").select(
        "person_id", "case_time", "confirmed", "birthdate", "gender", "raceVal", "ethVal", "state", "postalCode",
        F.coalesce("hospitalized", no).alias("hospitalized"), F.coalesce("died", no).alias("died"))


# ---------------------------------------------------------------------------
# Alerts
# ---------------------------------------------------------------------------

def alerts(daily: DataFrame, first_day, min_patients: int = 3) -> DataFrame:
    """``daily`` counts ``n_new`` per state, diagnosis and day, with a baseline and whether they exceed it.

    The baseline's mean plus three standard deviations is the threshold; days
    without a row count as 0.  Days before a full baseline since ``first_day``
    have none.
    """
    number = F.datediff("day", F.lit(first_day).cast("date"))
    before = Window.partitionBy("state", "dxsystem", "dxcode").orderBy("_number").rangeBetween(-BASELINE_FROM, -BASELINE_TO)
    days = BASELINE_FROM - BASELINE_TO + 1
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    sums = daily.withColumn("_number", number).withColumn("_sum", total(F.col("n_new"))).withColumn("_squares", total(F.col("n_new") * F.col("n_new")))
    full = F.col("_number") >= BASELINE_FROM
    spread = F.sqrt((days * F.col("_squares") - F.col("_sum") * F.col("_sum")) / F.lit(days * (days - 1)))
    based = sums.withColumn("baseline_mean", F.when(full, F.col("_sum") / days)).withColumn("baseline_sd", F.when(full, spread))
    based = based.withColumn("threshold", F.col("baseline_mean") + 3 * F.col("baseline_sd"))
    return based.select("state", "dxsystem", "dxcode", "day", "n_new", "baseline_mean", "baseline_sd", "threshold",
                        ((F.col("n_new") > F.col("threshold") + 1e-9) & (F.when(full, F.col("n_new") >= min_patients))).alias("alert"))


def outbreak_alerts(raw: DataFrame, folder: str, min_patients: int = 3) -> DataFrame:
    """Days on which unusually many patients of a state get a diagnosis for the first time."""
    facts = _facts(raw, folder, diagnoses=_diagnoses)
    told = facts.where("subject <> ''").select(F.col("subject").alias("person_id"), "written_at", F.inline("diagnoses"))
    new = told.groupBy("person_id", "dxsystem", "dxcode").agg(utc_date(F.min("written_at")).alias("day"))
    daily = new.join(_demographics(facts).select("person_id", "state"), "person_id", "left").groupBy("state", "dxsystem", "dxcode", "day").agg(F.count("*").alias("n_new"))
    first_day = raw.agg(utc_date(F.min("written_at"))).first()[0]
    return alerts(daily, first_day, min_patients)
