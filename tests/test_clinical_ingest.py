"""The clinical stream survives a stop at any step, and the outbox sends every payload once."""

from __future__ import annotations

import os
import time
import uuid

import pytest

from carelake.operators import delivery, fhir
from carelake.sinks.outbox import Outbox
from carelake.streaming import changelog, retry
from carelake.streaming.clinical import ClinicalIngest

LANDED = "message_id string, channel string, bucket string, key string, arrived_at timestamp, content binary"


def _hl7(patient: str) -> bytes:
    """A made-up admission message."""
    return (f"MSH|^~\\&|WARD|H|X|Y|20210301||ADT^A01|1|P|2.5\rPID|1||{patient}||DOE^JANE||19700101|F|||1 A ST^^TOWN^CA^90001\r"
            f"PV1|1|I|||||||||||||||||V{patient}\rDG1|1||I10^Hypertension^ICD10").encode()


def _landed(spark, rows):
    return spark.createDataFrame([(m, "direct", "b", k, f"2021-03-01 00:00:{s:02d}", c) for m, k, s, c in rows],
                                 LANDED.replace("timestamp", "string")).selectExpr(
        "message_id", "channel", "bucket", "key", "to_timestamp(arrived_at) arrived_at", "content")


def _counting(folder: str, refuse: str = "", throttle: int = 0):
    """A transport that notes each call in a file of its own; it turns a payload away ``throttle`` times first."""

    def send(key: str, payload: str) -> int:
        name = key.replace("/", "_")
        seen = sum(f.startswith(name) for f in os.listdir(folder))
        with open(os.path.join(folder, f"{name}@{uuid.uuid4().hex}"), "w") as file:
            file.write(repr(time.time()))
        if refuse and key.startswith(refuse):
            return 400
        return 429 if seen < throttle else 201

    return send


def _calls(folder) -> list[str]:
    return sorted(f.name.split("_")[0] for f in folder.iterdir())


def _ingest(spark, tmp_path, calls):
    """m0 was completed before; md5 of document 'P0' is its claim."""
    events = spark.createDataFrame([("m0", 1, "COMPLETED"), ("old", 2, "FAILED")], "message_id string, seq long, status string")
    known = spark.createDataFrame([(_hl7("P0"),)], "content binary").selectExpr("md5(content) md5", "'document' scope", "'m0' owner_id", "'f' filename", "0L creation_date")
    sent = spark.createDataFrame([("a", "2021-03-01 00:00:00")], "message_id string, sent_at string").selectExpr("message_id", "to_timestamp(sent_at) sent_at")
    return ClinicalIngest(spark, str(tmp_path / "job"), known, events, sent, transport=_counting(str(calls), refuse="bad"))


FIRST = [("a", "a.hl7", 1, _hl7("P1")), ("b", "b.hl7", 2, _hl7("P1")), ("dup", "c.hl7", 3, _hl7("P0")), ("old", "d.hl7", 4, _hl7("P4")),
         ("zip", "x.zip", 5, b"x"), ("junk", "j.txt", 6, b"junk"), ("bad", "e.hl7", 7, _hl7("P5"))]
SECOND = [("late", "f.hl7", 8, _hl7("P1")), ("a", "a.hl7", 1, _hl7("P1")), ("again", "g.hl7", 9, _hl7("P5"))]
EXPECTED = {"a": ("COMPLETED", None), "b": ("COMPLETED", None), "late": ("COMPLETED", None), "dup": ("DUPLICATED", "duplicate"),
            "zip": ("FAILED", "compressed"), "junk": ("FAILED", "format"), "bad": ("FAILED", "delivery"), "again": ("COMPLETED", None)}


@pytest.mark.parametrize("stop", ["delivery", "ledger"])
def test_a_stop_at_any_step_changes_nothing(spark, tmp_path, monkeypatch, stop):
    calls = tmp_path / "calls"
    calls.mkdir()
    step = _ingest(spark, tmp_path, calls)
    first, second = _landed(spark, FIRST), _landed(spark, SECOND)

    def broken(original, name=None):
        def run(*args):
            result = original(*args)
            if name is None or name in args:
                raise RuntimeError("stopped for the test")
            return result
        return run

    with monkeypatch.context() as patch:
        if stop == "delivery":
            patch.setattr(step.outbox, "deliver", broken(step.outbox.deliver))
        else:
            patch.setattr(step, "_write", broken(step._write, stop))
        with pytest.raises(RuntimeError):
            step(first, 0)
    step = _ingest(spark, tmp_path, calls)
    step(first, 0)
    step(second, 1)
    step(second, 1)

    ledger = changelog.latest(spark, step.path("ledger"), ["message_id"]).collect()
    assert {r.message_id: (r.status, r.reason) for r in ledger} == EXPECTED
    assert [r.message_id for r in ledger if r.announced_at] == ["a"]
    assert _calls(calls) == ["a", "again", "bad"]
    assert {(r.message_id, r.reason) for r in step.output("quarantine").collect()} == {(m, r) for m, (s, r) in EXPECTED.items() if s == "FAILED"}
    assert [r.owner_id for r in step.output("releases").collect()] == ["bad"]
    people = spark.read.parquet(step.path("tables/person"))
    assert sorted(r.person_id for r in people.collect()) == ["P1", "P5", "P5"]


def test_a_batch_in_one_block_is_read_once_and_spread(spark, tmp_path):
    calls, reads = tmp_path / "calls", tmp_path / "reads"
    calls.mkdir()
    reads.mkdir()

    def note(batches):
        (reads / uuid.uuid4().hex).touch()
        yield from batches

    rows = _landed(spark, FIRST).coalesce(1)
    step = _ingest(spark, tmp_path, calls)
    step(rows.mapInArrow(note, rows.schema), 0)
    assert len(list(reads.iterdir())) == 1
    assert len(list((tmp_path / "job" / "raw_archive").rglob("*.parquet"))) > 1


def test_retry_takes_up_what_failed_again(spark, tmp_path):
    """'bad' fails in both runs; 'twin' follows it; 'fine' completes in the first run and is left alone after it."""
    landed = _landed(spark, [("bad", "a.hl7", 1, _hl7("P1")), ("twin", "b.hl7", 2, _hl7("P1")), ("fine", "c.hl7", 3, _hl7("P2")), ("zip", "x.zip", 4, b"x"),
                             ("other", "d.hl7", 5, _hl7("P3"))])
    events = spark.createDataFrame([(m, i, "FAILED", f"e-{m}", 0) for i, m in enumerate(["bad", "twin", "fine", "zip"])] + [("other", 9, "VALID", None, 0)],
                                   "message_id string, seq long, status string, error string, creation_date long")
    claims = spark.createDataFrame([(_hl7("P2"),)], "content binary").selectExpr("md5(content) md5", "'document' scope", "'fine' owner_id", "'f' filename", "0L creation_date")
    sent = spark.createDataFrame([], "message_id string, sent_at timestamp")
    refuse = lambda key, payload: 400 if key.startswith("bad") else 201
    runs = [retry.retry_failed_documents(spark, landed, events, claims, sent, str(tmp_path), transport=refuse).collect() for _ in range(2)]
    assert {tuple(r) for r in runs[0]} == {("bad", "e-bad", "lead", "FAILED"), ("twin", "e-twin", "follow", "FAILED"), ("fine", "e-fine", "lead", "COMPLETED"),
                                           ("zip", "e-zip", "compressed", "FAILED")}
    assert {(r.message_id, r.verdict, r.status) for r in runs[1]} == {("bad", "lead", "FAILED"), ("twin", "follow", "FAILED"), ("zip", "compressed", "FAILED")}


def test_outbox_sends_once_within_the_rate(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    payloads = spark.createDataFrame([(f"m{i}", "f", f"p{i}") for i in range(12)], "message_id string, filename string, payload string")
    box = lambda: Outbox(spark, str(tmp_path / "box"), _counting(str(calls), throttle=1), rate_per_second=20, first_wait=0.1)
    for run in range(2):
        outbox = box()
        outbox.put(payloads, run)
        outbox.deliver()
    receipts = outbox.receipts().collect()
    assert len(receipts) == 12 and {(r.attempts, r.outcome) for r in receipts} == {(2, "CREATED")}
    assert len(_calls(calls)) == 24  # each payload was turned away once
    times = sorted(float(f.read_text()) for f in calls.iterdir())
    assert all(b - a >= 0.5 for a, b in zip(times, times[14:]))


def test_folder_transport_stores_the_payload(tmp_path):
    store = tmp_path / "store"
    send = delivery.folder_transport(str(store))
    assert [send("k", "one"), send("k", "one"), send("l", "two")] == [201] * 3
    assert sorted(f.read_text() for f in store.iterdir()) == ["one", "two"]


def test_snapshots_hold_the_state(spark, tmp_path):
    path = str(tmp_path / "log")
    for i in range(7):
        changelog.compact(spark, path, ["k"], i, every=2)
        changelog.write_batch(spark.createDataFrame([(i % 3, i)], "k int, v int"), path, i)
    assert changelog._snapshots(spark, path, None) == [1, 3, 5]
    assert {tuple(r) for r in changelog.latest(spark, path, ["k"]).collect()} == {(0, 6), (1, 4), (2, 5)}
    assert {tuple(r) for r in changelog.latest(spark, path, ["k"], before=3).collect()} == {(0, 0), (1, 1), (2, 2)}
