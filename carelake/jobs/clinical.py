"""Clinical-bundle jobs: read ``fhir_bundles`` under a root folder and run one operator.

Every function takes ``(spark, root)`` and returns a DataFrame; nothing is
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import convert, delivery, fhir
from carelake.plans import clinical_reports as reports
from carelake.session import stored, work_folder
from carelake.sources import bundles
from carelake.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fhir_bundles")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return bundles.parse_bundles(_raw(spark, root))


def bundle_scan(spark: SparkSession, root: str) -> DataFrame:
    return bundles.bundle_scan(_raw(spark, root))


def bundle_composition(spark: SparkSession, root: str) -> DataFrame:
    return fhir.bundle_composition(_parsed(spark, root))


def bundle_organizations(spark: SparkSession, root: str) -> DataFrame:
    return fhir.bundle_organizations(_parsed(spark, root))


def bundle_subject(spark: SparkSession, root: str) -> DataFrame:
    return fhir.bundle_subject(_parsed(spark, root))


def build_datasets(spark: SparkSession, root: str) -> DataFrame:
    return fhir.build_datasets(_parsed(spark, root))


def person(spark: SparkSession, root: str) -> DataFrame:
    return fhir.person(_parsed(spark, root))


def encounters(spark: SparkSession, root: str) -> DataFrame:
    return fhir.encounters(_parsed(spark, root))


def conditions(spark: SparkSession, root: str) -> DataFrame:
    return fhir.conditions(_parsed(spark, root))


def medications(spark: SparkSession, root: str) -> DataFrame:
    return fhir.medications(_parsed(spark, root))


def observations(spark: SparkSession, root: str) -> DataFrame:
    return fhir.observations(_parsed(spark, root))


def diagnosis_patients_per_org(spark: SparkSession, root: str) -> DataFrame:
    return reports.diagnosis_patients_per_org(_raw(spark, root))


def diagnosis_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.diagnosis_monthly_counts(_raw(spark, root))


def medication_patient_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.medication_patient_counts(_raw(spark, root))


def encounter_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    return reports.encounter_length_of_stay(_raw(spark, root))


def observation_abnormal_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.observation_abnormal_rates(_raw(spark, root))


def distinct_patients_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_patients_approx(_raw(spark, root))


def patient_latest_demographics(spark: SparkSession, root: str) -> DataFrame:
    return reports.patient_latest_demographics(_raw(spark, root))


def bundle_ambiguity_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.bundle_ambiguity_report(_raw(spark, root))


def clinical_tables_upsert(spark: SparkSession, root: str, cutoff: str = "2021-01-01 00:00:00") -> DataFrame:
    """Merge bundles written from ``cutoff`` on into those written before it, in all five tables; the person rows."""
    raw, folder = _raw(spark, root), work_folder(spark, "clinical_tables")
    at = F.to_timestamp(F.lit(cutoff))
    judged = stored(reports.merged_bundles(raw.where(F.col("written_at") < at), raw.where(F.col("written_at") >= at)), f"{folder}/bundles")
    for name, table in fhir.clinical_tables(judged).items():
        table.write.parquet(f"{folder}/{name}")
    return reports.current_persons(judged)


def transaction_bundle(spark: SparkSession, root: str) -> DataFrame:
    return delivery.transaction_bundle(_raw(spark, root))


def resource_split(spark: SparkSession, root: str) -> DataFrame:
    return delivery.resource_split(_raw(spark, root))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    from carelake.operators import intake

    landed = read_table(spark, root, "landed_documents").dropDuplicates(
        ["message_id", "request_id", "channel", "bucket", "key", "arrived_at", "content"])
    return intake.classify(landed.select("message_id", "key", "arrived_at", "content"))


def ccd_to_fhir(spark: SparkSession, root: str) -> DataFrame:
    """Bundles of the landed documents classified as CCD."""
    return convert.ccd_to_fhir(_classified(spark, root).where(F.col("doc_format") == "CCD"))


def hl7_to_fhir(spark: SparkSession, root: str) -> DataFrame:
    """Bundles of the landed documents accepted as HL7 v2."""
    return convert.hl7_to_fhir(_classified(spark, root).where(F.col("doc_format") == "HL7"))
