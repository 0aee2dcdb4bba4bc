"""Bed-capacity jobs over the workbook and CSV report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import capacity, state
from carelake.session import checkpoint_dir, stored, work_folder
from carelake.sinks import catalog
from carelake.sources import workbooks as wb
from carelake.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def capacity_files(spark: SparkSession, root: str) -> DataFrame:
    """Every workbook and CSV report row as (key, arrived_at, md5) of its bytes."""
    books = _t(spark, root, "workbooks").select("key", "arrived_at", F.md5("content").alias("md5"))
    reports = _t(spark, root, "feed_csv_files").select(
        "key", "arrived_at", F.md5(F.encode("content", "UTF-8")).alias("md5"))
    return books.unionByName(reports)


def feed_route(spark: SparkSession, root: str) -> DataFrame:
    keys = _t(spark, root, "workbooks").select("key").unionByName(_t(spark, root, "feed_csv_files").select("key"))
    return capacity.feed_route(keys)


def snapshot_date(spark: SparkSession, root: str) -> DataFrame:
    return capacity.snapshot_date(_t(spark, root, "workbooks").select("key")).select(
        "key", "token", "year", "month", "day", "snapshot_date", "status")


def workbook_sheet_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows of readable workbooks; the others go to the quarantine beside them."""
    folder = work_folder(spark, "workbook_sheet_split")
    rows = stored(wb.sheet_rows(_t(spark, root, "workbooks")), f"{folder}/rows")
    rows.where("error is not null").select("key", "arrived_at", "md5", "error").write.parquet(f"{folder}/quarantine")
    return rows.where("error is null").select("key", "sheet", "sheet_index", "row_no", "cells")


def sheet_records(spark: SparkSession, root: str) -> DataFrame:
    return capacity.sheet_records(_t(spark, root, "workbooks"))


def feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    verdicts = state.feed_dedup(capacity_files(spark, root), _t(spark, root, "hash_registry"),
                                _t(spark, root, "status_events"))
    return verdicts.select("key", "md5", "verdict", "status")


def duplicate_capacity_files(spark: SparkSession, root: str) -> DataFrame:
    """(key, arrived_at, md5) of capacity files marked duplicate."""
    verdicts = state.feed_dedup(capacity_files(spark, root), _t(spark, root, "hash_registry"),
                                _t(spark, root, "status_events"))
    return verdicts.where(F.col("verdict") == "DUPLICATED").select("key", "arrived_at", "md5").distinct()


def capacity_cast(spark: SparkSession, root: str, table_name: str = "daily_have_bed_region_11___lakeshore_hospitals",
                  columns: list[str] | None = None) -> DataFrame:
    return capacity.capacity_cast(capacity.sheet_records(_t(spark, root, "workbooks")), table_name, columns)


def _latest_snapshot_date(records: DataFrame) -> DataFrame:
    return records.agg(F.max("snapshot_date").alias("_report_date"))


def file_date_filter(spark: SparkSession, root: str, report_date: str | None = None) -> DataFrame:
    """Records of ``report_date``; by default the latest snapshot date present."""
    recs = capacity.sheet_records(_t(spark, root, "workbooks"))
    if report_date is not None:
        return capacity.file_date_filter(recs, report_date)
    # The compact records are checkpointed so that finding the latest date and
    # keeping its records parse the workbooks once.  The one-row date frame
    # is safe to broadcast.
    checkpoint_dir(spark)
    recs = recs.select("table_name", "key", "row_no", "hospital", "snapshot_date").checkpoint(eager=True)
    latest = _latest_snapshot_date(recs)
    picked = recs.join(F.broadcast(latest), recs.snapshot_date == latest._report_date)
    return picked.select("table_name", "key", "row_no", "hospital", F.col("snapshot_date").alias("file_date"))


def icu_measures(spark: SparkSession, root: str) -> DataFrame:
    return capacity.icu_measures(capacity.sheet_records_full(_t(spark, root, "workbooks")))


def capacity_join(spark: SparkSession, root: str) -> DataFrame:
    joined = capacity.capacity_join(capacity.sheet_records_full(_t(spark, root, "workbooks")))
    return joined.select("region", "hospital", "snapshot_date", "capacity", "occupied", "available", "covid_icu")


def icu_report(spark: SparkSession, root: str, report_date: str | None = None,
               region: str = capacity.DEFAULT_REGION) -> DataFrame:
    """ICU summary of one region and date; by default the region's latest snapshot date."""
    joined = capacity.capacity_join(capacity.sheet_records_full(_t(spark, root, "workbooks")))
    if report_date is not None:
        return capacity.icu_report(joined, report_date, region)
    # Sum per hospital and day first, then keep the latest day.  The daily
    # sums (one row per hospital and day) are checkpointed, so the workbooks
    # are parsed once although both the date and the rows are read from them.
    # The one-row date frame is safe to broadcast.
    measures = ["capacity", "occupied", "available", "covid_icu"]
    checkpoint_dir(spark)
    daily = joined.where(F.col("region") == region).groupBy("hospital", "snapshot_date").agg(
        *[F.sum(c).cast(capacity.CAPACITY_DECIMAL).alias(c) for c in measures]).checkpoint(eager=True)
    latest = daily.agg(F.max("snapshot_date").alias("_report_date"))
    day = daily.join(F.broadcast(latest), daily.snapshot_date == latest._report_date)
    return day.select("hospital", *measures)


def region_icu_daily(spark: SparkSession, root: str) -> DataFrame:
    return capacity.region_icu_daily(capacity.capacity_join(capacity.sheet_records_full(_t(spark, root, "workbooks"))))


def hospital_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return capacity.hospital_reporting_gaps(capacity.icu_measures(capacity.sheet_records_full(_t(spark, root, "workbooks"))))


def icu_capacity_changes(spark: SparkSession, root: str) -> DataFrame:
    return capacity.icu_capacity_changes(capacity.sheet_records_full(_t(spark, root, "workbooks")))


def capacity_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    measures = capacity.icu_measures_full(capacity.sheet_records_full(_t(spark, root, "workbooks")))
    return capacity.capacity_latest_snapshot(measures, duplicate_capacity_files(spark, root))


def capacity_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    files = _t(spark, root, "feed_csv_files").withColumn("md5", F.md5(F.encode("content", "UTF-8")))
    filed = capacity.capacity_csv_ingest(files, duplicate_capacity_files(spark, root))
    return filed.select("type", "day", "name", "key", "arrived_at", "content")


def capacity_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    return capacity.capacity_csv_rows(capacity_csv_ingest(spark, root)).select("type", "day", "name", "line_no", "values")


def hhs_icu_daily(spark: SparkSession, root: str) -> DataFrame:
    return capacity.hhs_icu_daily(capacity.capacity_csv_rows(capacity_csv_ingest(spark, root)))


def table_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Columns of every capacity table; the tables are written and registered with their merged schemas."""
    folder = work_folder(spark, "table_discovery")
    filed = capacity_csv_ingest(spark, root)
    reports = capacity.report_table_rows(capacity.capacity_csv_rows(filed), filed.select("type", "day", "name", "key"))
    rows = stored(capacity.workbook_table_rows(_t(spark, root, "workbooks")).unionByName(reports), f"{folder}/rows")
    found = stored(capacity.table_discovery(rows.where("row_no > 1")), f"{folder}/columns")
    catalog.publish(spark, rows, found, folder)
    return found
