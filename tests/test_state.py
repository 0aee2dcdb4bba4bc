"""Ledger reduction and merge, and the content-hash truth table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import state

T0 = dt.datetime(2021, 1, 8, 12, 0, 0)
EVENTS = "message_id string, seq bigint, lambda_id string, status string, error string, creation_date bigint"
REGISTRY = "md5 string, scope string, owner_id string, filename string, creation_date bigint"


def test_ledger_latest_by_seq_with_repeats(spark):
    rows = [("a", 3, "l", "VALID", None, 30), ("a", 1, "l", "IN_PROGRESS", None, 10),
            ("a", 3, "l", "VALID", None, 30), ("a", 2, "l", "SINGLE_FILE", None, 20),
            ("b", 7, "l", "FAILED", '{"Error": "E", "Cause": "x"}', 5)]
    events = spark.createDataFrame(rows, EVENTS)
    got = {r.message_id: tuple(r) for r in state.status_ledger(events).collect()}
    assert got["a"] == ("a", "VALID", None, 3, 3, 10, 30)
    assert got["b"][1:4] == ("FAILED", '{"Error": "E", "Cause": "x"}', 7)
    for cut in (0, 2, 3, 4, 100):
        merged = state.merge_ledger(state.status_ledger(events.where(F.col("seq") < cut)),
                                    events.where(F.col("seq") >= cut))
        assert {r.message_id: tuple(r) for r in merged.collect()} == got


def test_dedup_truth_table(spark):
    # Owners: c is COMPLETED, f FAILED, p IN_PROGRESS, n has no ledger row.
    events = spark.createDataFrame([("c", 1, "l", "COMPLETED", None, 1), ("f", 2, "l", "FAILED", None, 1),
                                    ("p", 3, "l", "IN_PROGRESS", None, 1)], EVENTS)
    registry = spark.createDataFrame([("h_c", "document", "c", "x", 1), ("h_f", "document", "f", "x", 1),
                                      ("h_p", "document", "p", "x", 1), ("h_n", "document", "n", "x", 1),
                                      ("h_cap", "capacity", "c", "x", 1)], REGISTRY)
    docs = spark.createDataFrame([
        ("d1", "h_c", T0), ("d2", "h_f", T0), ("d3", "h_p", T0), ("d4", "h_n", T0), ("d5", "h_new", T0),
        ("d6", "h_twice", T0 + dt.timedelta(seconds=1)), ("d7", "h_twice", T0), ("d8", "h_cap", T0)],
        "message_id string, md5 string, arrived_at timestamp")
    got = {r.message_id: (r.verdict, r.owner_id) for r in state.content_dedup(docs, registry, events).collect()}
    assert got == {"d1": ("DUPLICATED", "c"), "d2": ("LEAD", "d2"), "d3": ("LEAD", "d3"), "d4": ("LEAD", "d4"),
                   "d5": ("LEAD", "d5"), "d6": ("FOLLOW", "d7"), "d7": ("LEAD", "d7"), "d8": ("LEAD", "d8")}


def test_hash_release_only_failed_owners(spark):
    events = spark.createDataFrame([("f", 2, "l", "FAILED", None, 1), ("d", 3, "l", "DUPLICATED", None, 1)], EVENTS)
    registry = spark.createDataFrame([("h1", "document", "f", "x", 1), ("h1", "capacity", "g", "x", 1),
                                      ("h2", "document", "d", "x", 1), ("h3", "document", "n", "x", 1)], REGISTRY)
    kept = sorted((r.md5, r.scope) for r in state.hash_release(registry, events).collect())
    assert kept == [("h1", "capacity"), ("h2", "document"), ("h3", "document")]


def test_exception_log_unpacks_twice_encoded_cause(spark):
    import json
    # Made-up failure event.
    event = {"Source": {"sqs_message_id": "s1", "aws_request_id": "r1"},
             "Object": {"bucket": "b", "key": "k", "Type": "CCD", "md5_digest": "h"}, "Status": "VALID"}
    cause = json.dumps({"errorMessage": json.dumps({"error": "boom", "event": event})})
    rows = [("x1", T0, json.dumps({"Error": "KeyError", "Cause": cause})),
            ("x2", T0, json.dumps({"Error": "KeyError", "Cause": "plain text"})),
            ("x3", T0, json.dumps({"Cause": cause}))]
    df = spark.createDataFrame(rows, "execution_id string, failed_at timestamp, failure string")
    got = {r.execution_id: r for r in state.exception_log(df).collect()}
    assert set(got) == {"x1", "x2"}
    assert (got["x1"].error, got["x1"].sqs_message_id, got["x1"].stage, got["x1"].parse_ok) == ("boom", "s1", "VALID", True)
    assert got["x2"].parse_ok is False and got["x2"].error is None
    registry = spark.createDataFrame([("h", "document", "s1", "k", 1)], REGISTRY)
    notices = {r.execution_id: r for r in state.failure_notices(df, registry).collect()}
    assert notices["x3"].status == "MISSING_ERROR"
    assert notices["x1"].is_dup_hash_deleted is True
