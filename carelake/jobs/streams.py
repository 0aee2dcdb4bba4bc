"""Streaming jobs over the raw tables, run to completion with ``availableNow``.

Each job reads its table as a file stream (``maxBytesPerTrigger`` bounds a
micro-batch), keeps its checkpoint in a fresh folder under the shared
checkpoint folder and returns the final result read back from storage.
Restarting a job with the same folder resumes from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carelake.session import work_folder
from carelake.sources.tables import read_table, table_path
from carelake.streaming import arrivals, retry
from carelake.streaming import capacity as capacity_stream
from carelake.streaming import clinical as clinical_stream
from carelake.streaming import ledger


# Bytes of files in a micro-batch.  Each batch has a fixed cost, so many small files share one.
BATCH_BYTES = 256 << 20


def table_stream(spark: SparkSession, root: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over one raw table, be it one file or a folder of part files.

    A batch takes files of up to ``batch_bytes`` together, and at least one.

    The braces make the path a pattern that matches just this name; a stream
    takes a single file only by pattern.
    """
    schema = read_table(spark, root, name).schema
    folder, base = os.path.split(table_path(root, name))
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(os.path.join(folder, "{" + base + "}")))


def document_arrivals_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or work_folder(spark, "arrivals")
    return arrivals.document_arrivals_stream(spark, table_stream(spark, root, "landed_documents"), folder)


def status_ledger_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or work_folder(spark, "ledger_stream")
    return ledger.status_ledger_stream(spark, table_stream(spark, root, "status_events"), folder)


def clinical_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or work_folder(spark, "clinical_ingest")
    return clinical_stream.clinical_ingest(
        spark, table_stream(spark, root, "landed_documents"), read_table(spark, root, "hash_registry"),
        read_table(spark, root, "status_events"), read_table(spark, root, "queue_messages"), folder)


def capacity_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or work_folder(spark, "capacity_ingest")
    files = capacity_stream.capacity_file_stream(table_stream(spark, root, "workbooks"),
                                                 table_stream(spark, root, "feed_csv_files"))
    return capacity_stream.capacity_ingest(spark, files, read_table(spark, root, "hash_registry"),
                                           read_table(spark, root, "status_events"), folder)


def retry_failed_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    tables = ("landed_documents", "status_events", "hash_registry", "queue_messages")
    return retry.retry_failed_documents(spark, *(read_table(spark, root, name) for name in tables), folder or work_folder(spark, "retry"))
