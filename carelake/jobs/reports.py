"""Reports over patients, messages, senders and feeds: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.jobs import capacity as capacity_jobs
from carelake.operators import capacity
from carelake.plans import clinical_reports, exports, forecasts, patient_reports, public_health, trace_reports
from carelake.session import checkpoint_dir, work_folder
from carelake.sources.tables import read_table


def patient_linkage(spark: SparkSession, root: str) -> DataFrame:
    return patient_reports.patient_linkage(read_table(spark, root, "fhir_bundles"), work_folder(spark, "patient_linkage"))


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    return patient_reports.patient_history(read_table(spark, root, "fhir_bundles"))


def readmissions_30d(spark: SparkSession, root: str) -> DataFrame:
    return patient_reports.readmissions_30d(read_table(spark, root, "fhir_bundles"))


def readmission_risk(spark: SparkSession, root: str) -> DataFrame:
    encounters = patient_reports.latest_encounters(read_table(spark, root, "fhir_bundles"))
    return patient_reports.readmission_risk(encounters, work_folder(spark, "readmission_risk"))


def covid_case_report(spark: SparkSession, root: str) -> DataFrame:
    return public_health.covid_case_report(read_table(spark, root, "fhir_bundles"), work_folder(spark, "covid_case_report"))


def outbreak_alerts(spark: SparkSession, root: str) -> DataFrame:
    return public_health.outbreak_alerts(read_table(spark, root, "fhir_bundles"), work_folder(spark, "outbreak_alerts"))


def sender_data_quality(spark: SparkSession, root: str) -> DataFrame:
    return clinical_reports.sender_data_quality(read_table(spark, root, "fhir_bundles"))


def resource_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the current resources as newline-delimited JSON per type and return them."""
    current = exports.resource_export(read_table(spark, root, "fhir_bundles"))
    exports.write_by_type(current, f"{work_folder(spark, 'resource_export')}/ndjson")
    return current


def icu_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    checkpoint_dir(spark)
    return forecasts.icu_forecast(capacity_jobs.capacity_join(spark, root), horizon)


def deidentified_export(spark: SparkSession, root: str, secret: bytes | None = None, as_of: str | None = None) -> DataFrame:
    """Write the five tables without identities and return the patient table.

    Exports with the same ``secret`` can be joined; without one, a new secret
    is drawn and forgotten.
    """
    folder = work_folder(spark, "deidentified_export")
    tables = patient_reports.deidentified_tables(read_table(spark, root, "fhir_bundles"), secret or secrets.token_bytes(32), as_of)
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, name))
    return spark.read.schema(tables["person"].schema).parquet(os.path.join(folder, "person"))


def message_trace(spark: SparkSession, root: str) -> DataFrame:
    tables = ("queue_messages", "landed_documents", "status_events", "failure_events", "hash_registry")
    return trace_reports.message_trace(*(read_table(spark, root, name) for name in tables))


def sender_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return trace_reports.sender_volume_daily(read_table(spark, root, "landed_documents"), work_folder(spark, "sender_volume"))


def capacity_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return trace_reports.capacity_reconciliation(capacity_jobs.capacity_join(spark, root), capacity_jobs.hhs_icu_daily(spark, root))


def capacity_feed_freshness(spark: SparkSession, root: str, as_of: str | None = None, max_hours: float = 24.0) -> DataFrame:
    """Freshness at ``as_of``, by default the last arrival of a capacity file."""
    arrivals = read_table(spark, root, "workbooks").select("arrived_at").union(read_table(spark, root, "feed_csv_files").select("arrived_at"))
    now = F.to_timestamp(F.lit(as_of)) if as_of else F.timestamp_micros(F.lit(arrivals.agg(F.max(F.unix_micros("arrived_at"))).first()[0]))
    return trace_reports.capacity_feed_freshness(
        capacity_jobs.sheet_records(spark, root), capacity_jobs.capacity_csv_rows(spark, root), capacity.route(F.col("key"))[0], now, max_hours)
