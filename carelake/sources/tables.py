"""Reading the raw input tables.

Each input is one Parquet dataset named after the table inside a root
folder.  Reading goes through ``spark.read.parquet`` so that column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "fhir_bundles",
    "landed_documents",
    "queue_messages",
    "status_events",
    "hash_registry",
    "failure_events",
    "uploads",
    "workbooks",
    "feed_csv_files",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


# Tables whose rows carry whole documents that are parsed row by row.
DOCUMENT_TABLES = {"fhir_bundles", "landed_documents", "uploads", "workbooks", "feed_csv_files"}


def spread_small_input(df: DataFrame) -> DataFrame:
    """Give a scan with fewer splits than cores one partition per core.

    Parsing whole documents is CPU-bound per row.  A large input already
    arrives in many splits and is returned unchanged; a small one (a single
    row group, say) would otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root``; document tables are spread over the cores when small."""
    df = spark.read.parquet(table_path(root, name))
    return spread_small_input(df) if name in DOCUMENT_TABLES else df
