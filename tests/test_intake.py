"""Classification, HL7 header rules, uploads and notification unwrapping."""

from __future__ import annotations

import base64
import datetime as dt
import json
from carelake.operators import intake

WHEN = dt.datetime(2021, 1, 8, 12, 0, 0)

# (key, content, expected status, expected doc_format); contents are made up for the test.
CASES = [
    ("a.xml", b"<ClinicalDocument/>", "VALID", "CCD"),
    ("b.txt", b"<note/>", "VALID", "CCD"),
    ("c.xml", b"MSH|^~\\&|A|H|B|H|20210108||ADT^A01|1", "VALID", "HL7"),
    ("d.hl7", b"MSH|^~\\&|A|H|B|H|20210108||ACK^A01^ACK|1", "VALID", "HL7"),
    ("e.hl7", b"MSH|^~\\&|A|H|B|H|20210108||ACK^ADT|1", "FAILED", None),
    ("f.hl7", b"MSH|^~\\&|A|H|B|H|20210108||DFT^P03|1", "FAILED", None),
    ("g.hl7", b"MSH|short", "FAILED", None),
    ("h.xml", b"<a/>junk", "FAILED", None),
    ("i.tar.gz", b"<note/>", "FAILED", None),
    ("j.ZIP", b"<note/>", "VALID", "CCD"),
    ("k.hl7", b"EVN|A01\r\nMSH|^~\\&|A|H|B|H|2021||ORU^R01|1\rPID|1", "VALID", "HL7"),
    ("l.xml", b"", "FAILED", None),
    ("m.xml", b'<?xml version="1.0"?><!DOCTYPE a [<!ENTITY x "y">]><a>&x;</a>', "FAILED", None),
    ("n.bin", bytes([0xFF, 0xFE, 0x00, 0x4D]), "FAILED", None),
]


def landed(spark, cases):
    rows = [(f"m{i}", None, "direct", "bucket", f"in/{k}", WHEN, c) for i, (k, c, *_rest) in enumerate(cases)]
    return spark.createDataFrame(rows, "message_id string, request_id string, channel string, bucket string, "
                                       "key string, arrived_at timestamp, content binary")


def test_classification_cases(spark):
    got = {r.key.split("/")[-1]: (r.status, r.doc_format, r.reason)
           for r in intake.document_classify(landed(spark, CASES)).collect()}
    for key, _content, status, fmt in CASES:
        assert got[key][:2] == (status, fmt), key
    assert got["i.tar.gz"][2] == "compressed"
    assert got["h.xml"][2] == "format"


def test_hl7_type_field(spark):
    rows = {r.key.split("/")[-1]: r for r in intake.hl7_type_filter(landed(spark, CASES)).collect()}
    assert rows["d.hl7"].hl7_type == "ACK" and rows["d.hl7"].type_field == "ACK^A01^ACK"
    assert rows["e.hl7"].hl7_type is None and rows["e.hl7"].status == "FAILED"
    assert rows["k.hl7"].hl7_type == "ORU"
    assert "a.xml" not in rows


def test_compressed_suffix(spark):
    keys = ["x/a.zip", "x/a.gz", "x/a.tar.gz", "x/a.ZIP", "x/.gz", "x/noext", "a.b.c"]
    df = spark.createDataFrame([(f"m{i}", k) for i, k in enumerate(keys)], "message_id string, key string")
    got = {r.key: (r.suffix, r.status) for r in intake.compressed_gate(df).collect()}
    assert got["x/a.tar.gz"] == (".gz", "FAILED")
    assert got["x/a.ZIP"] == (".ZIP", "SINGLE_FILE")
    assert got["x/.gz"] == ("", "SINGLE_FILE")
    assert got["a.b.c"] == (".c", "SINGLE_FILE")


def test_upload_decode(spark):
    good = base64.b64encode(b"<a/>").decode()
    rows = [("r1", good, WHEN), ("r2", "not base64!", WHEN), ("r3", "", WHEN), ("r4", "QUJD=", WHEN)]
    df = spark.createDataFrame(rows, "request_id string, body string, received_at timestamp")
    got = {r.request_id: (r.file_name, r.content, r.status) for r in intake.upload_decode(df).collect()}
    assert got["r1"] == ("r1.xml", bytearray(b"<a/>"), "VALID")
    assert got["r2"][2] == "FAILED" and got["r4"][2] == "FAILED"
    assert got["r3"] == ("r3.xml", bytearray(b""), "VALID")
    verdicts = {r.request_id: (r.doc_format, r.status, r.reason) for r in intake.upload_intake(df).collect()}
    assert verdicts["r1"] == ("CCD", "VALID", None)
    assert verdicts["r3"] == (None, "FAILED", "format")
    assert verdicts["r2"] == (None, "FAILED", "base64")


def test_notifications_keep_every_record_and_drop_redeliveries(spark):
    # Made-up notification bodies.
    rec = lambda key: {"eventSource": "aws:s3", "s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": 3}}}
    body = json.dumps({"Records": [rec("in/a+b.xml"), rec("in/100%25.xml"), {"eventSource": "other"}]})
    rows = [("q1", "h1", body, WHEN), ("q1", "h2", body, WHEN + dt.timedelta(seconds=5)),
            ("q2", "h3", "{not json", WHEN), ("q3", "h4", json.dumps({"test": 1}), WHEN)]
    df = spark.createDataFrame(rows, "message_id string, receipt_handle string, body string, sent_at timestamp")
    events = intake.notification_unwrap(df)
    got = sorted((r.message_id, r.position, r.event_source) for r in events.collect())
    assert got == [("q1", 0, "aws:s3"), ("q1#1", 1, "aws:s3"), ("q1#2", 2, "other")]
    files = {r.message_id: (r.key, r.file_name) for r in intake.file_records(events).collect()}
    assert files == {"q1": ("in/a b.xml", "a b.xml"), "q1#1": ("in/100%.xml", "100%.xml")}


def test_trailing_text_is_no_notification(spark):
    body = '{"Records": [{"eventSource": "aws:s3", "s3": {"bucket": {"name": "b"}, "object": {"key": "k", "size": 1}}}]}'
    rows = [("good", "r1", body), ("junk", "r2", body + " junk"), ("quotes", "r3", body.replace('"', "'"))]
    queue = spark.createDataFrame(rows, "message_id string, receipt_handle string, body string").selectExpr("*", "timestamp_seconds(0) sent_at")
    assert [r.message_id for r in intake.notification_unwrap(queue).collect()] == ["good"]
