"""Stream state survives replays and restarts: results equal the batch ledger."""

from __future__ import annotations

import os
from datetime import datetime

from carelake.operators import state
from carelake.streaming import arrivals, changelog, ledger

SCHEMA = "message_id string, seq bigint, lambda_id string, status string, error string, creation_date bigint"

# Made-up ledger events for the test; seq 4 and 7 are repeated across files, and m2's events arrive out of order.
FIRST = [("m1", 1, "r1", "IN_PROGRESS", None, 100), ("m1", 2, "r1", "VALID", None, 110),
         ("m2", 5, "r2", "VALID", None, 130), ("m2", 4, "r2", "IN_PROGRESS", None, 120)]
SECOND = [("m1", 3, "r3", "FAILED", '{"Cause": "x"}', 150), ("m2", 4, "r2", "IN_PROGRESS", None, 120),
          ("m3", 7, "r4", "IN_PROGRESS", None, 160)]
THIRD = [("m3", 7, "r4", "IN_PROGRESS", None, 160), ("m3", 8, "r4", "COMPLETED", None, 170),
         ("m2", 6, "r2", "COMPLETED", None, 140)]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*state.LEDGER_COLUMNS).collect())


def _expected(spark, *parts):
    events = spark.createDataFrame([e for p in parts for e in p], SCHEMA)
    return _rows(state.status_ledger(events))


def test_replayed_batch_does_not_count_twice(spark, tmp_path):
    path = str(tmp_path / "ledger")
    merge = ledger.LedgerMerge(spark, path)
    first = spark.createDataFrame(FIRST, SCHEMA)
    second = spark.createDataFrame([e for e in SECOND if e[1] not in {4}], SCHEMA)
    merge(first, 0)
    merge(second, 1)
    merge(second, 1)
    got = _rows(changelog.latest(spark, path, ["message_id"]))
    assert got == _expected(spark, FIRST, SECOND)


def test_restarted_stream_resumes_from_its_checkpoint(spark, tmp_path):
    inbox = tmp_path / "events"
    folder = str(tmp_path / "job")
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(str(inbox / "a"))
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(str(inbox))
    assert _rows(ledger.status_ledger_stream(spark, stream, folder)) == _expected(spark, FIRST)
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.parquet(str(inbox / "b"))
    spark.createDataFrame(THIRD, SCHEMA).coalesce(1).write.parquet(str(inbox / "c"))
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(str(inbox))
    got = _rows(ledger.status_ledger_stream(spark, stream, folder))
    assert got == _expected(spark, FIRST, SECOND, THIRD)
    assert os.path.isdir(os.path.join(folder, "_checkpoint"))
    # The state lies in tables whose partitions follow its size, not in a fixed number of stores.
    assert not os.path.exists(os.path.join(folder, "_checkpoint", "state"))


def test_event_repeated_in_a_later_batch_counts_once(spark, tmp_path):
    path = str(tmp_path / "ledger")
    merge = ledger.LedgerMerge(spark, path)
    for batch_id, events in enumerate([FIRST, SECOND, THIRD, THIRD]):
        merge(spark.createDataFrame(events, SCHEMA), batch_id)
    assert _rows(changelog.latest(spark, path, ["message_id"])) == _expected(spark, FIRST, SECOND, THIRD)


def test_arrivals_count_each_row_once_over_batches_and_restarts(spark, tmp_path):
    schema = "message_id string, request_id string, channel string, bucket string, key string, arrived_at timestamp, content binary"
    hours = [datetime(2021, 6, 1, hour, 5) for hour in (7, 8)]
    # Made-up landed rows for the test; the second file repeats one of the first and brings a late one.
    first = [("m1", None, "sftp", "b", "a.xml", hours[0], b"abc"), ("m2", "r2", "sftp", "b", "b.xml", hours[1], b"de")]
    second = [first[0], ("m3", None, "sftp", "b", "a.xml", hours[0], b"abcd")]
    inbox, folder = tmp_path / "landed", str(tmp_path / "job")
    for name, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(inbox / name))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(inbox))
        totals = arrivals.document_arrivals_stream(spark, stream, folder).collect()
    step = arrivals.ArrivalCounts(spark, folder)
    step(spark.createDataFrame(second, schema), 1)
    for got in (totals, step.totals().collect()):
        assert sorted((r.n_files, r.n_bytes) for r in got) == [(1, 2), (2, 7)]
    assert not os.path.exists(os.path.join(folder, "_checkpoint", "state"))
