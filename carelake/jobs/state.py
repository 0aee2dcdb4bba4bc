"""Ledger, claim and failure jobs over the control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import state
from carelake.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def status_ledger(spark: SparkSession, root: str) -> DataFrame:
    return state.status_ledger(_t(spark, root, "status_events"))


def ledger_upsert(spark: SparkSession, root: str, cut_seq: int = 1000) -> DataFrame:
    """Ledger of events below ``cut_seq`` merged with the rest as a new batch."""
    events = _t(spark, root, "status_events")
    stored = state.status_ledger(events.where(F.col("seq") < cut_seq))
    return state.merge_ledger(stored, events.where(F.col("seq") >= cut_seq))


def ledger_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return state.ledger_status_counts(_t(spark, root, "status_events"))


def failure_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return state.failure_reason_counts(_t(spark, root, "status_events"))


def processing_latency(spark: SparkSession, root: str) -> DataFrame:
    return state.processing_latency(_t(spark, root, "status_events"))


def hash_release(spark: SparkSession, root: str) -> DataFrame:
    return state.hash_release(_t(spark, root, "hash_registry"), _t(spark, root, "status_events"))


def exception_log(spark: SparkSession, root: str) -> DataFrame:
    return state.exception_log(_t(spark, root, "failure_events"))


def failure_notices(spark: SparkSession, root: str) -> DataFrame:
    return state.failure_notices(_t(spark, root, "failure_events"), _t(spark, root, "hash_registry"))
