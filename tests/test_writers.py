"""Writing rows into the folders of their partitions."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from carelake.sinks import writers
from carelake.sinks.outbox import Outbox


def test_partitions_are_filled_side_by_side(spark, tmp_path, monkeypatch):
    """One task meets three partitions and keeps their files open, so it does not sort; the session stays as it was."""
    setting, path, save, used = "spark.sql.maxConcurrentOutputFileWriters", str(tmp_path / "t"), DataFrameWriter.save, []
    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a: (used.append(int(spark.conf.get(setting))), save(self, *a)))
    rows = spark.range(9, numPartitions=1).selectExpr("id", "id % 3 AS part")
    writers.write_partitioned(rows, path, ["part"])
    writers.write_partitioned(rows.where("part = 1 AND id > 1"), path, ["part"])
    assert sorted((r.id, r.part) for r in spark.read.parquet(path).collect()) == [(i, i % 3) for i in (0, 2, 3, 4, 5, 6, 7, 8)]
    assert min(used) >= 3 and spark.conf.get(setting) == before


def test_payloads_meet_their_receipts_unsorted(spark, tmp_path):
    """Only what has no receipt is pending, and however many receipts there are, payloads are not sorted to find it."""
    box = Outbox(spark, str(tmp_path), lambda key, payload: 201)
    box.put(spark.createDataFrame([("m1", "a", "{}"), ("m2", "a", "{}")], "message_id string, filename string, payload string"))
    box.deliver()
    box.put(spark.createDataFrame([("m3", "a", "{}")], "message_id string, filename string, payload string"), 1)
    pending = box.pending()
    assert [r.message_id for r in pending.collect()] == ["m3"]
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
