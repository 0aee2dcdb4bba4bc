"""Clinical intake jobs over the landing, notification, upload and ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import intake, state
from carelake.plans import intake_reports as reports
from carelake.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def landing_scan(spark: SparkSession, root: str) -> DataFrame:
    return intake.landing_scan(_t(spark, root, "landed_documents"))


def compressed_gate(spark: SparkSession, root: str) -> DataFrame:
    return intake.compressed_gate(_t(spark, root, "landed_documents"))


def document_classify(spark: SparkSession, root: str) -> DataFrame:
    return intake.document_classify(_t(spark, root, "landed_documents"))


def hl7_type_filter(spark: SparkSession, root: str) -> DataFrame:
    return intake.hl7_type_filter(_t(spark, root, "landed_documents"))


def hl7_message_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return intake.hl7_message_type_mix(_t(spark, root, "landed_documents"))


def upload_decode(spark: SparkSession, root: str) -> DataFrame:
    return intake.upload_decode(_t(spark, root, "uploads"))


def upload_intake(spark: SparkSession, root: str) -> DataFrame:
    return intake.upload_intake(_t(spark, root, "uploads"))


def notification_unwrap(spark: SparkSession, root: str) -> DataFrame:
    return intake.notification_unwrap(_t(spark, root, "queue_messages"))


def file_records(spark: SparkSession, root: str) -> DataFrame:
    return intake.file_records(intake.notification_unwrap(_t(spark, root, "queue_messages")))


def message_dedup(spark: SparkSession, root: str) -> DataFrame:
    return intake.message_dedup(_t(spark, root, "queue_messages"), _t(spark, root, "status_events"))


def missing_landings(spark: SparkSession, root: str) -> DataFrame:
    records = intake.file_records(intake.notification_unwrap(_t(spark, root, "queue_messages")))
    return intake.missing_landings(records, _t(spark, root, "landed_documents"))


def stage_gate(spark: SparkSession, root: str, expected: str = "VALID") -> DataFrame:
    return state.stage_gate(_t(spark, root, "landed_documents"), _t(spark, root, "status_events"), expected)


def content_dedup(spark: SparkSession, root: str) -> DataFrame:
    return reports.content_dedup(_t(spark, root, "landed_documents"), _t(spark, root, "hash_registry"),
                                 _t(spark, root, "status_events"))


def intake_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.intake_funnel(_t(spark, root, "landed_documents"), _t(spark, root, "hash_registry"),
                                 _t(spark, root, "status_events"))


def duplicate_content_groups(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_content_groups(_t(spark, root, "landed_documents"))


def file_name_topk(spark: SparkSession, root: str) -> DataFrame:
    return reports.file_name_topk(_t(spark, root, "landed_documents"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarantine_summary(_t(spark, root, "landed_documents"), _t(spark, root, "uploads"),
                                      _t(spark, root, "fhir_bundles"), _t(spark, root, "workbooks"),
                                      _t(spark, root, "failure_events"))


def finalize_backlog(spark: SparkSession, root: str, as_of: str = "2022-01-01 00:00:00") -> DataFrame:
    return state.finalize_backlog(_t(spark, root, "landed_documents"), _t(spark, root, "status_events"),
                                  F.to_timestamp(F.lit(as_of)))
