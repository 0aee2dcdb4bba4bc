"""Latest-file and latest-write choices, checked against brute-force versions on built rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal, InvalidOperation

from carelake.operators import capacity, delivery, fhir
from carelake.sources.bundles import parse_bundles

LEFT = capacity.AVAILABILITY_PREFIX
RIGHT = capacity.COVID_PREFIX
CELLS = ["20.0", "5", "12.5", "0", "--", "N/A", ""]


def _dec(text):
    try:
        value = Decimal(text)
    except (InvalidOperation, TypeError):
        return None
    return value.quantize(Decimal("0.0001")) if value.is_finite() else None


def _records(seed: int):
    """Made-up capacity records: several files per side and day, arrival ties, repeated hospital rows."""
    rnd = random.Random(seed)
    base = dt.datetime(2021, 3, 1, 8, 0)
    rows = []
    for sheet in ["Region A", "Region B"]:
        for day in [dt.date(2021, 3, 1), dt.date(2021, 3, 2)]:
            for prefix in [LEFT, RIGHT]:
                for f in range(rnd.randint(0, 3)):
                    key = f"{prefix}{sheet}/{day}/{f}-{rnd.randint(0, 2)}.xlsx"
                    arrived = base + dt.timedelta(hours=rnd.choice([0, 0, 1]))
                    for row_no, hospital in enumerate(rnd.sample(["Alpha", "Beta", "Gamma", "Alpha"], 3), start=2):
                        if prefix == LEFT:
                            values = {capacity.CAPACITY_COLUMN: rnd.choice(CELLS),
                                      capacity.AVAILABILITY_COLUMN: rnd.choice(CELLS)}
                            if rnd.random() < 0.2:
                                del values[capacity.AVAILABILITY_COLUMN]
                        else:
                            values = {capacity.COVID_COLUMN: rnd.choice(CELLS)}
                        rows.append((prefix + sheet.lower().replace(" ", "_"), key, sheet, day, arrived, row_no,
                                     hospital, values))
    return rows


def _brute_force_join(rows):
    """Each side's latest file per (sheet, hospital, day), then a left join of their rows."""
    def latest(prefix):
        best = {}
        for r in rows:
            if r[0].startswith(prefix):
                k = (r[2], r[6], r[3])
                if k not in best or (r[4], r[1]) > best[k]:
                    best[k] = (r[4], r[1])
        picked = {}
        for r in rows:
            k = (r[2], r[6], r[3])
            if r[0].startswith(prefix) and best[k] == (r[4], r[1]):
                picked.setdefault(k, []).append(r)
        return picked

    out = []
    rights = latest(RIGHT)
    for k, lrows in latest(LEFT).items():
        for r in lrows:
            cap = _dec(r[7].get(capacity.CAPACITY_COLUMN))
            avail = _dec(r[7].get(capacity.AVAILABILITY_COLUMN))
            occupied = None if cap is None or avail is None else cap - avail
            available = None if occupied is None else cap - occupied
            covids = [_dec(x[7].get(capacity.COVID_COLUMN)) for x in rights.get(k, [])] or [None]
            for covid in covids:
                out.append((k[0], k[1], k[2], cap, occupied, available, covid, r[1]))
    return sorted(out, key=repr)


def test_capacity_join_matches_brute_force(spark):
    schema = ("table_name string, key string, sheet string, snapshot_date date, arrived_at timestamp, "
              "row_no int, hospital string, values map<string,string>")
    for seed in range(4):
        rows = _records(seed)
        if not rows:
            continue
        joined = capacity.capacity_join(spark.createDataFrame(rows, schema))
        got = sorted((tuple(r) for r in joined.select(
            "region", "hospital", "snapshot_date", "capacity", "occupied", "available", "covid_icu", "key").collect()),
            key=repr)
        assert got == _brute_force_join(rows), seed


# Made-up bundles for the test: one file written twice with different content, an exact repeat,
# and a later write that is truncated JSON.
def _bundle(doc_id: str, n_obs: int) -> str:
    entries = [{"resource": {"resourceType": "Composition", "id": doc_id, "type": {"coding": [{"display": "Note"}]}}}]
    entries += [{"resource": {"resourceType": "Observation", "code": {"coding": [{"code": f"O{i}"}]}}}
                for i in range(n_obs)]
    return json.dumps({"fhirResource": {"resourceType": "Bundle", "type": "batch", "entry": entries}})


def test_replayed_bundle_file_reports_its_latest_write(spark):
    t0 = dt.datetime(2021, 1, 1, 10, 0)
    rows = [("m1", "a.xml.fhir.json", t0, _bundle("old", 1)),
            ("m1", "a.xml.fhir.json", t0 + dt.timedelta(days=3), _bundle("new", 3)),
            ("m1", "a.xml.fhir.json", t0 + dt.timedelta(days=3), _bundle("new", 3)),
            ("m2", "b.xml.fhir.json", t0, _bundle("kept", 2)),
            ("m2", "b.xml.fhir.json", t0 + dt.timedelta(days=1), '{"fhirResource": {"entry": ['),
            ("m3", "c.xml.fhir.json", t0, _bundle("tie-a", 0)),
            ("m3", "c.xml.fhir.json", t0, _bundle("tie-b", 0))]
    raw = spark.createDataFrame(rows, "message_id string, file_name string, written_at timestamp, bundle string")
    docs = {(r.message_id, r.filename): r.doc_id for r in fhir.bundle_composition(parse_bundles(raw)).collect()}
    assert docs[("m1", "a.xml.fhir")] == "new" and docs[("m2", "b.xml.fhir")] == "kept"
    assert docs[("m3", "c.xml.fhir")] in {"tie-a", "tie-b"}
    split = delivery.resource_split(raw).collect()
    tie = [json.loads(r.resource)["id"] for r in split if r.message_id == "m3"]
    assert tie == [docs[("m3", "c.xml.fhir")]]
    per_file = {}
    for r in split:
        per_file.setdefault((r.message_id, r.filename), []).append((r.position, r.resource_type, r.status))
    assert sorted(per_file[("m1", "a.xml.fhir")]) == [(0, "Composition", "FAILED")] + [
        (i, "Observation", "READY") for i in range(1, 4)]
    assert len(per_file[("m2", "b.xml.fhir")]) == 3
    assert len(split) == 4 + 3 + 1


def test_latest_csv_report_wins_per_name_and_day(spark):
    t0 = dt.datetime(2020, 8, 9, 6, 0)
    rows = [("hhs/emr/r.csv", t0, "a"), ("hhs/emr/r.csv", t0 + dt.timedelta(hours=2), "b"),
            ("hhs/other/r.csv", t0 + dt.timedelta(hours=1), "c"),
            ("hhs/EMR/r.csv", t0, "d"), ("hhs/emr/r.csv", t0 + dt.timedelta(days=1), "e")]
    files = spark.createDataFrame(rows, "key string, arrived_at timestamp, content string")
    got = {(r.type, str(r.day), r.name): (r.key, r.content) for r in capacity.capacity_csv_ingest(files).collect()}
    assert got == {("emr", "2020-08-09", "r.csv"): ("hhs/emr/r.csv", "b"),
                   ("hhs2", "2020-08-09", "r.csv"): ("hhs/other/r.csv", "c"),
                   ("emr", "2020-08-10", "r.csv"): ("hhs/emr/r.csv", "e")}


def _timeline_records(seed: int):
    """Made-up availability records over two weeks: skipped days, two files on one day, junk capacities."""
    rnd = random.Random(100 + seed)
    rows = []
    for hospital in ["Alpha", "Beta", "Gamma"]:
        for offset in sorted(rnd.sample(range(14), rnd.randint(1, 8))):
            day = dt.date(2021, 5, 1) + dt.timedelta(days=offset)
            for f in range(rnd.choice([1, 1, 2])):
                key = f"{LEFT}x/{day}/{hospital}-{f}.xlsx"
                arrived = dt.datetime(2021, 5, 1, 8) + dt.timedelta(days=offset, hours=rnd.choice([0, 1]))
                values = {capacity.CAPACITY_COLUMN: rnd.choice(["10", "10", "12", "--", "8.5"]),
                          capacity.AVAILABILITY_COLUMN: "1"}
                rows.append((LEFT + "x", key, "x", day, arrived, 2, hospital, values))
    return rows


def test_gaps_and_capacity_changes_match_brute_force(spark):
    schema = ("table_name string, key string, sheet string, snapshot_date date, arrived_at timestamp, "
              "row_no int, hospital string, values map<string,string>")
    for seed in range(3):
        rows = _timeline_records(seed)
        records = spark.createDataFrame(rows, schema)
        by_hospital = {}
        for r in rows:
            by_hospital.setdefault(r[6], []).append(r)
        want_gaps, want_changes = set(), set()
        for hospital, hrows in by_hospital.items():
            days = sorted({r[3] for r in hrows})
            d = days[0]
            while d < days[-1]:
                if d not in days:
                    want_gaps.add((hospital, d))
                d += dt.timedelta(days=1)
            previous = None
            for day in days:
                latest = max((r for r in hrows if r[3] == day), key=lambda r: (r[4], r[1]))
                cap = _dec(latest[7][capacity.CAPACITY_COLUMN])
                if cap is None:
                    continue
                if previous is not None and previous[1] != cap:
                    want_changes.add((hospital, day, previous[0], previous[1], cap, cap - previous[1]))
                previous = (day, cap)
        gaps = {(r.hospital, r.missing_date) for r in capacity.hospital_reporting_gaps(records).collect()}
        changes = {(r.hospital, r.snapshot_date, r.previous_date, r.previous, r.capacity, r.delta)
                   for r in capacity.icu_capacity_changes(records).collect()}
        assert gaps == want_gaps, seed
        assert changes == want_changes, seed


def _aggregations(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate(" in line]


def test_latest_write_is_chosen_without_sorting_bundle_texts(spark):
    # Made-up bundles for the test: a file written twice and one written once.
    text = '{"fhirResource": {"entry": [{"resource": {"resourceType": "%s"}}]}}'
    rows = [("m1", "a.json", dt.datetime(2021, 6, 1, hour), text % kind) for hour, kind in ((7, "Patient"), (9, "Encounter"), (8, "Condition"))]
    raw = spark.createDataFrame([*rows, rows[1], ("m2", "a.json", dt.datetime(2021, 6, 1), text % "Patient")],
                                "message_id string, file_name string, written_at timestamp, bundle string")
    split = delivery.resource_split(raw)
    assert sorted((r.message_id, r.resource_type) for r in split.collect()) == [("m1", "Encounter"), ("m2", "Patient")]
    assert not [line for line in _aggregations(split) if "bundle#" in line]
