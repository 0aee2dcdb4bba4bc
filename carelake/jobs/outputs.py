"""Jobs that write: archives, bundle files, clinical tables, sheet CSVs, the catalog and delivery.

Each job writes under a fresh folder inside the session's shared checkpoint
folder and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.jobs import capacity as capacity_jobs
from carelake.operators import capacity, delivery, fhir
from carelake.session import stored, work_folder
from carelake.sinks import catalog, writers
from carelake.sinks.outbox import Outbox
from carelake.sources import bundles as bundle_source
from carelake.sources.tables import read_table

DEFAULT_RUN_DATE = "2022-01-01"
DEFAULT_RUN_TIME = 1640995200  # 2022-01-01T00:00:00Z


def raw_archive(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    path = os.path.join(work_folder(spark, "raw_archive"), "archive")
    rows = writers.raw_archive_rows(read_table(spark, root, "landed_documents"), read_table(spark, root, "workbooks"),
                                    run_date)
    writers.write_partitioned(rows, path, ["year", "month", "day"])
    return spark.read.parquet(path).select("area", "feed", "message_id", "key", "content", "year", "month", "day")


def bundle_sink(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    path = os.path.join(work_folder(spark, "bundle_sink"), "bundles")
    files = writers.bundle_files(read_table(spark, root, "fhir_bundles"), run_date)
    writers.write_partitioned(files, path, ["year", "month", "day"])
    return spark.read.parquet(path).select("message_id", "name", "content", "year", "month", "day", "status")


def dataset_sink(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Write the five tables of accepted bundles and report rows per table and message."""
    folder = work_folder(spark, "dataset_sink")
    judged = stored(fhir.with_verdict(bundle_source.parse_bundles(read_table(spark, root, "fhir_bundles"))), os.path.join(folder, "judged"))
    tables = fhir.clinical_tables(judged)
    writers.write_clinical_tables(tables, folder, run_date)
    written = {name: spark.read.schema(table.schema).parquet(os.path.join(folder, name)) for name, table in tables.items()}
    return writers.dataset_counts(written, run_date)


def resource_archive(spark: SparkSession, root: str, run_time: int = DEFAULT_RUN_TIME) -> DataFrame:
    """Archive READY resources by type and date and emit one CREATED receipt each."""
    path = os.path.join(work_folder(spark, "resource_archive"), "resources")
    receipts = delivery.resource_receipts(delivery.resource_split(read_table(spark, root, "fhir_bundles")), run_time)
    writers.write_partitioned(receipts, path, ["resource_type", "year", "month", "day"])
    back = spark.read.parquet(path)
    return back.select("message_id", "filename", "position", "resource_type", "creation_date", "status", "archive_key", "content")


def fhir_delivery(spark: SparkSession, root: str, folder: str | None = None, transport: delivery.Transport | None = None,
                  rate_per_second: float | None = None) -> DataFrame:
    """Deliver the transaction payload of every bundle once and return the receipts.

    Payloads and receipts are kept under ``folder``: a second run over it sends
    only what is new.  Without a ``transport`` (``delivery.http_transport``
    posts to a server), payloads are put into the folder's ``fhir_store``.
    """
    folder = folder or work_folder(spark, "fhir_delivery")
    transport = transport or delivery.folder_transport(os.path.join(folder, "fhir_store"))
    outbox = Outbox(spark, folder, transport, rate_per_second)
    outbox.put(delivery.transaction_bundle(read_table(spark, root, "fhir_bundles"), latest_only=True))
    outbox.deliver()
    return outbox.receipts().select("message_id", "filename", "attempts", "http_status", "outcome")


def _published_sheets(spark: SparkSession, root: str, purpose: str) -> DataFrame:
    """Write and register the sheets of dated, non-duplicate workbooks; their rows, parsed once and stored."""
    folder = work_folder(spark, purpose)
    books = read_table(spark, root, "workbooks").select("key", "arrived_at", "content").withColumn("md5", F.md5("content"))
    kept = books.join(capacity_jobs.duplicate_capacity_files(spark, root), ["key", "arrived_at", "md5"], "left_anti")
    rows = stored(capacity.workbook_table_rows(kept), f"{folder}/rows")
    catalog.publish(spark, rows, capacity.table_discovery(rows), folder)
    return rows


def sheet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write each sheet of each dated, non-duplicate workbook as a headed CSV."""
    rows = _published_sheets(spark, root, "sheet_sink")
    return rows.groupBy("feed", "sheet", "year", "month", "day", "key").agg(F.count(F.lit(1)).alias("n_rows"))


def partition_register(spark: SparkSession, root: str) -> DataFrame:
    """Register one catalog table per feed and sheet name over the written CSVs, and list its partitions."""
    return _published_sheets(spark, root, "partition_register").select("table_name", "year", "month", "day").distinct()


def table_query(spark: SparkSession, root: str, sql: str | None = None) -> DataFrame:
    """Run SQL over the clinical tables and capacity records, registered as temporary views.

    Without ``sql``, the result lists each table with its row count.
    """
    parsed = bundle_source.parse_bundles(read_table(spark, root, "fhir_bundles"))
    views = dict(fhir.clinical_tables(parsed))
    views["sheet_records"] = capacity.sheet_records(read_table(spark, root, "workbooks"))
    views["hhs_reports"] = capacity_jobs.capacity_csv_rows(spark, root)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    if sql is None:
        sql = " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in views)
    return spark.sql(sql)
