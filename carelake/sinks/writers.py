"""Writers for archives, bundle files and clinical tables.

Every writer partitions by date parts (plus ``batch_id`` where a batch may
be rewritten) and uses dynamic partition overwrite, so replaying a batch
replaces exactly its own partitions and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _date_parts(run_date: str) -> list[Column]:
    d = F.to_date(F.lit(run_date))
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


# Files that a task fills at the same time, and the bytes of rows that each gathers before it writes them out.
OPEN_FILES = 32
GATHERED_BYTES = 16 << 20


def write_partitioned(df: DataFrame, path: str, partitions: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` under ``path``, replacing only the partitions it contains.

    A task keeps a file open for each partition it meets.  With one at a time,
    it would have to sort its rows by partition first, whole documents included.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_FILES)
    try:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", GATHERED_BYTES)
           .partitionBy(*partitions).format(fmt).save(path))
    finally:
        conf.set(setting, before)


def document_archive_rows(landed: DataFrame, run_date: str) -> DataFrame:
    """Original bytes of landed documents, before any check."""
    return landed.select(F.lit("documents").alias("area"), F.lit(None).cast("string").alias("feed"),
                         "message_id", "key", "content", *_date_parts(run_date))


def workbook_archive_rows(workbooks: DataFrame, run_date: str) -> DataFrame:
    """Original bytes of capacity files, with the feed folder after 'juvare/' (null for others)."""
    return workbooks.select(F.lit("workbooks").alias("area"),
                            F.nullif(F.regexp_extract("key", r"^juvare/([^/]+)/", 1), F.lit("")).alias("feed"),
                            F.lit(None).cast("string").alias("message_id"), "key", "content", *_date_parts(run_date))


def raw_archive_rows(landed: DataFrame, workbooks: DataFrame, run_date: str) -> DataFrame:
    """Original bytes of every landed document and workbook, before any check."""
    return document_archive_rows(landed, run_date).unionByName(workbook_archive_rows(workbooks, run_date))


def bundle_files(bundles: DataFrame, run_date: str) -> DataFrame:
    """The latest write per (message_id, file_name), content byte for byte, status CONVERTED."""
    latest = bundles.groupBy("message_id", "file_name").agg(
        F.max_by("bundle", F.struct("written_at", "bundle")).alias("content"))
    return latest.select("message_id", F.col("file_name").alias("name"), "content", *_date_parts(run_date),
                         F.lit("CONVERTED").alias("status"))


def dataset_counts(tables: dict[str, DataFrame], run_date: str) -> DataFrame:
    """(resource_type, message_id, n_rows, year, month, day) of every non-empty table per message."""
    parts = [t.groupBy("message_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("resource_type"), "message_id", "n_rows") for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("*", *_date_parts(run_date))


def write_clinical_tables(tables: dict[str, DataFrame], root: str, run_date: str, batch_id: int = 0) -> None:
    """Write each table as Parquet under ``root/<table>``, partitioned by date and batch."""
    for name, table in tables.items():
        out = table.select("*", *_date_parts(run_date), F.lit(batch_id).alias("batch_id"))
        write_partitioned(out, f"{root}/{name}", ["year", "month", "day", "batch_id"])
