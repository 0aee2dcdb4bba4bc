"""Catalog tables over sheets whose columns change, the reader of large workbooks, and the run log."""

from __future__ import annotations

import tracemalloc

import pytest
from pyspark.sql import functions as F
from test_capacity import make_xlsx

from carelake.operators import capacity
from carelake.sinks import catalog
from carelake.sources import workbooks as wb
from carelake.streaming import changelog
from carelake.streaming.capacity import CapacityIngest

BOOKS = "key string, arrived_at timestamp, content binary"


def _book(spark, files):
    """Workbooks of the availability feed: (day of June 2021, sheets), each with a note as its first row."""
    rows = [(f"juvare/daily_havbed/2021-06-{d:02d} 1100 beds.xlsx", f"2021-06-{d:02d} 12:00:00", make_xlsx({n: [["note"], *r] for n, r in sheets.items()}))
            for d, sheets in files]
    return spark.createDataFrame(rows, BOOKS.replace("timestamp", "string")).selectExpr("key", "to_timestamp(arrived_at) arrived_at", "content")


def _publish(spark, folder, books):
    rows = capacity.workbook_table_rows(books)
    catalog.publish(spark, rows, capacity.table_discovery(rows), folder)


def test_columns_bind_by_name_and_versions_are_kept(spark, tmp_path):
    """Region 1 and Region-1 share a table name; the second day has other columns in another order."""
    folder, table = str(tmp_path / "one"), "daily_have_bed_region_1"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    _publish(spark, folder, _book(spark, [(1, {"Region 1": [["hospital", "beds"], ["A, \"x\"", "1"]], "Region-1": [["hospital", "Beds"], ["B", "2"]]})]))
    second = _book(spark, [(2, {"Region 1": [["icu", "beds", "hospital"], ["7", "3", "A"], ["n/a", "4", "C"]]}), (3, {"Region 1": [["beds"], ["5"]]})])
    for _ in range(2):
        _publish(spark, folder, second)
    rows = {(r.sheet, r.day, r.hospital, r.beds_, r.Beds, r.icu) for r in spark.table(table).collect()}
    assert rows == {("Region 1", 1, 'A, "x"', 1.0, None, None), ("Region-1", 1, "B", None, 2.0, None),
                    ("Region 1", 2, "A", 3.0, None, "7"), ("Region 1", 2, "C", 4.0, None, "n/a"), ("Region 1", 3, None, 5.0, None, None)}
    versions = catalog.SchemaRegistry(spark, f"{folder}/schemas").versions().orderBy("version").collect()
    assert [(v.version, str(v.since), [c.name for c in v["columns"]]) for v in versions] == [
        (1, "2021-06-01", ["hospital", "Beds", "beds"]), (2, "2021-06-02", ["hospital", "Beds", "beds", "icu"])]
    _publish(spark, str(tmp_path / "two"), second)
    assert spark.table(table).count() == 3
    spark.sql(f"DROP TABLE {table}")


def test_files_of_a_day_share_its_partition(spark, tmp_path):
    """Two workbooks of one day give two headed files in one folder; a sheet's name may hold any character."""
    day = [(1, {"Region 1: a/b=50%": [["hospital"], [name]]}) for name in ("A", "B")]
    books = _book(spark, day).withColumn("key", F.concat(F.substring_index("key", ".", 1), F.md5("content"), F.lit(".xlsx")))
    for _ in range(2):
        _publish(spark, str(tmp_path), books)
    files = sorted(tmp_path.glob("files/feed=*/table_name=*/sheet=*/year=2021/month=6/day=1/*"))
    assert sorted(f.read_text() for f in files) == ["hospital\nA\n", "hospital\nB\n"]
    table = catalog.catalog_name("daily_have_bed_region_1:_a/b=50%")
    assert sorted((r.hospital, r.sheet) for r in spark.table(table).collect()) == [("A", "Region 1: a/b=50%"), ("B", "Region 1: a/b=50%")]
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 1
    spark.sql(f"DROP TABLE {table}")


def test_rows_are_read_while_the_sheet_is_unzipped():
    content = make_xlsx({"Big": [[str(i), "cell"] for i in range(60_000)]})
    (_, _, rows), = wb.read_workbook(content)
    tracemalloc.start()
    assert sum(1 for _ in rows) == 60_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 << 20


def test_a_damaged_sheet_gives_no_row(spark):
    content = bytearray(make_xlsx({"Good": [["n"], ["h"], ["1"]], "Bad": [[str(i)] for i in range(30_000)]}))
    content[len(content) // 2] ^= 255
    rows = wb.sheet_rows(spark.createDataFrame([("k", None, bytes(content))], BOOKS)).collect()
    assert len(rows) == 1 and rows[0].error


@pytest.fixture
def stream_files(spark):
    """Three equal rows of one workbook, a copy under a later name, a workbook without a date, a broken one, two reports."""
    book = make_xlsx({"Region 9": [["note"], ["hospital"], ["A"]]})
    other = make_xlsx({"Region 9": [["note"], ["hospital"], ["B"]]})
    name = "juvare/daily_havbed/{}.xlsx".format
    rows = [(name("2021-06-01 a"), 1, "workbook", book)] * 3 + [
        (name("2021-06-01 b"), 2, "workbook", book), (name("someday"), 3, "workbook", other),
        (name("2021-06-01 c"), 4, "workbook", b"no zip"), (name("2021-06-01 c"), 5, "workbook", other), ("elsewhere/x", 6, "csv", b"a"),
        ("hhs/r.csv", 7, "csv", b"hospital_name,icu_beds\r\nA,5"), ("hhs/r2.csv", 8, "csv", b"icu_beds,hospital_name\r\n6,B")]
    return spark.createDataFrame(rows, "key string, s int, kind string, content binary").selectExpr(
        "key", "timestamp_seconds(1622505600 + s) arrived_at", "kind", "content")


def test_run_log_has_one_outcome_per_row(spark, tmp_path, stream_files):
    registry = spark.createDataFrame([], "md5 string, scope string, owner_id string, filename string, creation_date long")
    step = CapacityIngest(spark, str(tmp_path), registry, spark.createDataFrame([], "message_id string, seq long, status string"))
    step(stream_files, 0)
    step(stream_files, 0)
    ended = [(r.key.split("/")[-1], r.reason) for r in changelog.read_all(spark, step.path("run_log")).collect()]
    assert sorted(ended, key=str) == sorted(
        [("2021-06-01 a.xlsx", None)] * 3 + [("2021-06-01 b.xlsx", "duplicate"), ("someday.xlsx", "bad_date"), ("2021-06-01 c.xlsx", "unreadable"),
                                             ("2021-06-01 c.xlsx", None), ("r.csv", None), ("r2.csv", None)], key=str)
    assert step.run_log().where("status = 'IN_PROGRESS'").count() == 9
    assert spark.table("hhs_hhs2").selectExpr("hospital_name", "icu_beds").orderBy("icu_beds").collect() == [("A", 5.0), ("B", 6.0)]
    assert spark.table("daily_have_bed_region_9").count() == 2
    step(stream_files.where("key like '%a.xlsx'"), 1)
    late = changelog.read_all(spark, step.path("run_log")).where("batch_id = 1").collect()
    assert [r.reason for r in late] == ["duplicate"] * 3
    for table in ("hhs_hhs2", "daily_have_bed_region_9"):
        spark.sql(f"DROP TABLE {table}")
