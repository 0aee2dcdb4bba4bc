"""Case reports, alerts, sender quality, exports, risk and forecasts; all patients and hospitals are made up."""

from __future__ import annotations

import datetime as dt
import json
import statistics

import numpy as np
import pytest

from carelake.plans import clinical_reports, exports, public_health

WRITTEN = dt.datetime(2021, 5, 1)
BUNDLES = "message_id string, file_name string, written_at timestamp, bundle string"


def _raw(spark, bundles):
    """Rows of (message, hours after the first write, resources)."""
    rows = [(m, f"{m}.json", WRITTEN + dt.timedelta(hours=h), json.dumps({"fhirResource": {"entry": [{"resource": r} for r in e]}})) for m, h, e in bundles]
    return spark.createDataFrame(rows + rows[:1], BUNDLES)


def _patient(i, **other):
    return {"resourceType": "Patient", "id": i, **other}


def _condition(code):
    return {"resourceType": "Condition", "code": {"coding": [{"code": code, "system": "icd", "display": "d"}]}}


def _test(result, date):
    return {"resourceType": "Observation", "effectiveDateTime": date, "code": {"coding": [{"code": "94500-6"}]}, "interpretation": [{"coding": [{"code": result}]}]}


def _stay(i, start, end=None, kind="Inpatient ward", dispo=None):
    left = {"hospitalization": {"dischargeDisposition": {"coding": [{"display": dispo}]}}} if dispo else {}
    return {"resourceType": "Encounter", "id": i, "class": {"display": kind}, "period": {"start": start, "end": end}, **left}


def test_cases_with_stays_and_deaths(spark, tmp_path):
    raw = _raw(spark, [
        ("a1", 0, [_patient("a", gender="female"), _condition("U07.1")]),
        ("a2", 5, [_patient("a", gender="other"), _test("POS", "2021-04-02"), _test("POS", "2021-04-01T10:00:00Z"), _test("NEG", "2021-01-01")]),
        ("a3", 6, [_patient("a"), _stay("s", "2021-03-01", None)]),
        ("b1", 1, [_patient("b"), _test("POS", "soon"), _stay("s", "2021-04-01", "2021-04-30", dispo="Expired")]),
        ("c1", 2, [_patient("c"), _condition("U07.1"), _stay("s", "2021-05-02", "2021-05-20", "emergency", "Expired")]),
        ("d1", 2, [_patient("d"), _test("NEG", "2021-04-02"), _condition("U07.10")]),
        ("e1", 2, [_patient(""), _condition("U07.1")]),
    ])
    rows = public_health.covid_case_report(raw, str(tmp_path / "facts")).collect()
    assert {(r.person_id, r.case_time, r.confirmed, r.gender, r.hospitalized, r.died) for r in rows} == {
        ("a", dt.datetime(2021, 4, 1, 10), True, None, True, False),
        ("b", WRITTEN + dt.timedelta(hours=1), True, None, False, False),
        ("c", WRITTEN + dt.timedelta(hours=2), False, None, False, True)}


def test_alerts_match_a_plain_count(spark):
    rng = np.random.default_rng(3)
    first = dt.date(2021, 1, 1)
    counts = {(s, d): int(n) for s in ("IL", None) for d in range(60) if (n := rng.poisson(1.5) + (9 if d == 40 else 0))}
    daily = spark.createDataFrame([(s, "icd", "x", first + dt.timedelta(days=d), n) for (s, d), n in counts.items()], "state string, dxsystem string, dxcode string, day date, n_new long")
    found = {(r.state, (r.day - first).days): r for r in public_health.alerts(daily, first).collect()}
    assert set(found) == set(counts)
    for (state, day), row in found.items():
        if day < 9:
            assert (row.baseline_mean, row.baseline_sd, row.threshold, row.alert) == (None,) * 4
            continue
        base = [counts.get((state, d), 0) for d in range(day - 9, day - 2)]
        limit = statistics.mean(base) + 3 * statistics.stdev(base)
        assert row.threshold == pytest.approx(limit) and row.alert == (row.n_new >= 3 and row.n_new > limit + 1e-9)
    assert found["IL", 40].alert


def test_new_patients_count_once_in_their_current_state(spark, tmp_path):
    home = lambda state: [{"use": "home", "line": ["1 Main St"], "city": "X", "state": state}]
    raw = _raw(spark, [("1", 0, [_patient("a", address=home("IL")), _condition("I10"), _condition("I10")]),
                       ("2", 30, [_patient("a", address=home("IN")), _condition("I10")]), ("3", 1, [_patient("b", address=home("IN")), _condition("I10")])])
    assert [(r.state, r.dxcode, r.day, r.n_new, r.alert) for r in public_health.outbreak_alerts(raw, str(tmp_path / "facts")).collect()] == [("IN", "I10", WRITTEN.date(), 2, None)]


def test_sender_quality_counts_bundles_and_missing_details(spark):
    org = {"resourceType": "Organization", "name": "North"}
    raw = _raw(spark, [("1", 0, [org, _patient("a", birthDate="1980-01-01"), _patient("b", birthDate="")]), ("2", 1, [org, _condition("x")]), ("3", 1, [org, _condition("x")]),
                       ("4", 1, [org, {"resourceType": "Patient"}]), ("5", 1, [org]), ("6", 1, [None])])
    rows = {r.orgName: tuple(r)[2:] for r in clinical_reports.sender_data_quality(raw).collect()}
    assert rows == {"North ": (5, 3, 0.6, "no_patient", 2, 1.0, 1.0, 0.5, 1.0), None: (1, 1, 1.0, "bundle_shape", 0, None, None, None, None)}


def test_export_keeps_the_current_version_of_each_resource(spark, tmp_path):
    raw = _raw(spark, [("m1", 0, [_patient("a", note=1.10), _condition("x")]), ("m1", 3, [_patient("a", note="new"), _condition("x")]), ("m2", 1, [_patient("a", note="old")]),
                       ("m3", 9, [_patient("a"), {"resourceType": "Encounter"}]), ("m4", 2, [_patient("b", id2=1), {"resourceType": "Condition", "id": "a"}])])
    current = exports.resource_export(raw)
    found = {(r.resource_type, r.id, r.message_id, r.position, r.n_documents, json.loads(r.resource).get("note")) for r in current.collect()}
    assert found == {("Patient", "a", "m1", 0, 2, "new"), ("Condition", None, "m1", 1, 1, None), ("Patient", "b", "m4", 0, 1, None), ("Condition", "a", "m4", 1, 1, None)}
    exports.write_by_type(current, str(tmp_path / "out"))
    lines = spark.read.text(str(tmp_path / "out")).collect()
    assert sorted(r.resource_type for r in lines) == ["Condition", "Condition", "Patient", "Patient"] and all(json.loads(r.value)["resourceType"] == r.resource_type for r in lines)


def test_export_is_read_as_stored(spark):
    """Each reader of the result scans two stored tables, those with and those without an id, and chooses nothing again."""
    raw = _raw(spark, [("m1", 0, [_patient("a"), _condition("x")]), ("m2", 1, [_patient("a")])])
    current = exports.resource_export(raw)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2 and "Join" not in plan and "Exchange" not in plan
    assert {(r.resource_type, r.id, r.message_id, r.n_documents) for r in current.collect()} == {("Patient", "a", "m2", 2), ("Condition", None, "m1", 1)}


@pytest.mark.parametrize("resources", [[], [_patient("a")], [{"resourceType": "Basic"}, {"resourceType": "Basic", "id": ""}, {"resourceType": "Basic", "id": None}]])
def test_export_of_one_kind_or_nothing(spark, resources):
    """Bundles without any entry, with ids only, and with absent, empty and null ids only."""
    rows = exports.resource_export(_raw(spark, [("m1", 0, resources)])).collect()
    assert sorted((r.position, r.id, r.n_documents) for r in rows) == [(i, r.get("id") or None, 1) for i, r in enumerate(resources)]


def test_latest_writes_take_the_greatest_text_of_equal_times(spark):
    at = [dt.datetime(2021, 5, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    rows = [("m1", "a", at[0], "z"), ("m1", "a", at[1], "b"), ("m1", "a", at[1], "c"), ("m2", "a", at[1], "b"), ("m2", "a", at[1], "b"),
            ("m2", "b", at[0], "x"), (None, "a", at[0], "p"), (None, "a", at[0], "q"), ("m3", "a", None, "n")]
    last = exports.latest_writes(spark.createDataFrame(rows, "message_id string, filename string, written_at timestamp, bundle string"))
    assert sorted((str(r.message_id), r.filename, r.bundle) for r in last.collect()) == [
        ("None", "a", "q"), ("m1", "a", "c"), ("m2", "a", "b"), ("m2", "b", "x"), ("m3", "a", "n")]


def _stays(rng, patients):
    """Patients with odd numbers return soon after most stays."""
    rows = []
    for p in range(patients):
        t = dt.datetime(2021, 1, 1) + dt.timedelta(days=int(rng.integers(0, 60)))
        for e in range(8):
            end = [None, t, t - dt.timedelta(days=1), *[t + dt.timedelta(days=int(rng.integers(1, 9)))] * 7][int(rng.integers(0, 10))]
            rows.append((f"p{p}", f"e{e}", t, end, "long" if p % 2 else "short"))
            t = (end if end and end >= t else t) + dt.timedelta(days=int(rng.choice([0, 10, 20] if p % 2 else [60, 90, 20])))
    return rows
