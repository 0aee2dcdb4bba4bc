"""Flattening a golden bundle into the five tables, and whole-bundle rejection."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest

from carelake.operators import fhir
from carelake.plans import clinical_reports
from carelake.sources.bundles import bundle_scan, parse_bundles

RACE = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race"

# Made-up clinical content for the test; no real patient.
GOLDEN = {"fhirResource": {"resourceType": "Bundle", "type": "batch", "entry": [
    {"resource": {"resourceType": "Composition", "id": "d1", "type": {"coding": [{"display": "Summary"}]}}},
    {"resource": {"resourceType": "Organization", "name": "North"}},
    {"resource": {"resourceType": "Patient", "id": "p1", "birthDate": "1980-04", "gender": "female",
                  "name": [{"use": "usual", "family": "Doe", "given": ["Sam", "Lee"]},
                           {"use": "official", "family": "Roe", "given": ["S"]}],
                  "extension": [{"url": RACE, "extension": [{"url": "text", "valueString": "Asian"}]}],
                  "address": [{"use": "home", "line": ["1 Oak"], "city": "Alton", "state": "IL", "postalCode": "60000"},
                              {"use": "home", "line": ["2 Elm", "Flat 3"], "city": "Berg", "state": "WI"}]}},
    {"resource": {"resourceType": "Encounter", "id": "e1", "class": {"display": "inpatient"},
                  "type": [{"coding": [{"display": "Admission"}]}], "period": {"start": "2021-01-02", "end": "2021-01-05"},
                  "hospitalization": {"dischargeDisposition": {"coding": [{"display": "Home"}]}}}},
    {"resource": {"resourceType": "Condition", "encounter": {"reference": "Encounter/e1"}, "code": {"coding": [
        {"code": "X1", "display": "Cough", "system": "urn:a"}, {"code": "Y1", "display": "Cough", "system": "urn:b"}]}}},
    {"resource": {"resourceType": "Condition"}},
    {"resource": {"resourceType": "Encounter", "id": "e2"}},
    {"resource": {"resourceType": "Medication", "code": {"coding": [{"code": "M1"}]}}},
    {"resource": {"resourceType": "Observation", "status": "final", "effectiveDateTime": "2021-01-03",
                  "interpretation": [{"coding": [{"code": "H"}]}],
                  "code": {"coding": [{"code": "O1", "display": "Glucose", "system": "urn:c"}]}}},
    {"resource": {"resourceType": "Observation", "code": {"coding": [{"code": "O2"}]}}},
    {"resource": {"resourceType": "Organization", "name": "South"}},
]}}

TAIL = ["a.xml.fhir", "North South ", "d1", "Summary"]
WHEN = dt.datetime(2021, 1, 8, 12, 0, 0)


def bundles_df(spark, bundles: list[tuple[str, str]]):
    rows = [(f"m{i}", name, WHEN, text) for i, (name, text) in enumerate(bundles)]
    return spark.createDataFrame(rows, "message_id string, file_name string, written_at timestamp, bundle string")


def tables_of(spark, bundle: dict):
    parsed = parse_bundles(bundles_df(spark, [("a.xml.fhir.json", json.dumps(bundle))]))
    return {name: [tuple(r)[:-1] for r in df.collect()] for name, df in fhir.clinical_tables(parsed).items()}


def test_golden_bundle_rows(spark):
    t = tables_of(spark, GOLDEN)
    assert t["person"] == [("p1", "1980-04", "female", "Doe", "Sam", "Asian", None, "2 Elm", "Berg", "WI", None,
                            "60000", *TAIL)]
    assert sorted(t["encounters"]) == [("p1", "e1", "inpatient", "Admission", "2021-01-02", "2021-01-05", "Home", *TAIL),
                                       ("p1", "e2", None, None, None, None, None, *TAIL)]
    assert sorted(t["conditions"]) == [("p1", "e2", "X1", "Cough", "urn:a", *TAIL), ("p1", "e2", "Y1", "Cough", "urn:b", *TAIL)]
    assert t["medications"] == [("Medication", "p1", "e2", "M1", None, None, *TAIL)]
    assert sorted(t["observations"]) == [
        ("Observation", "p1", "e2", "O1", "Glucose", "urn:c", "H", "2021-01-03", "final", *TAIL),
        ("Observation", "p1", "e2", "O2", None, None, "", None, None, *TAIL)]


def _variant(mutate):
    b = copy.deepcopy(GOLDEN)
    mutate(b["fhirResource"]["entry"])
    return b


def _res(entries, rtype, n=0):
    return [e["resource"] for e in entries if e["resource"]["resourceType"] == rtype][n]


REJECTIONS = {
    "composition": lambda es: _res(es, "Composition").pop("id"),
    "organization": lambda es: _res(es, "Organization").update(name=None),
    "patient": lambda es: _res(es, "Patient")["address"][0].pop("city"),
    "no_patient": lambda es: es.remove(next(e for e in es if e["resource"]["resourceType"] == "Patient")),
    "encounter": lambda es: _res(es, "Encounter").pop("id"),
    "condition": lambda es: _res(es, "Condition")["code"]["coding"][0].pop("display"),
    "medication": lambda es: _res(es, "Medication").update(code={"text": "x"}),
    "observation": lambda es: _res(es, "Observation").update(interpretation=[{"text": "high"}]),
}


@pytest.mark.parametrize("reason", sorted(REJECTIONS))
def test_each_rejection_empties_all_tables(spark, reason):
    bundle = _variant(REJECTIONS[reason])
    parsed = parse_bundles(bundles_df(spark, [("a.xml.fhir.json", json.dumps(bundle))]))
    verdict = fhir.build_datasets(parsed).collect()
    assert [(r.accepted, r.reason) for r in verdict] == [(False, reason)]
    assert all(df.count() == 0 for df in fhir.clinical_tables(parsed).values())


def test_empty_code_and_null_are_absent(spark):
    def mutate(es):
        _res(es, "Condition", 1).update(code={})
        _res(es, "Medication").update(code=None)
    t = tables_of(spark, _variant(mutate))
    assert len(t["conditions"]) == 2 and t["medications"] == []


def test_bundle_scan_shapes_and_repeats(spark):
    # Made-up bundle texts covering each shape rule.
    texts = [
        ("ok.json", json.dumps(GOLDEN)),
        ("ok.json", json.dumps(GOLDEN)),
        ("nowrap.json", json.dumps(GOLDEN["fhirResource"])),
        ("trunc.json", json.dumps(GOLDEN)[:120]),
        ("noresource.json", json.dumps({"fhirResource": {"type": "batch", "entry": [{"fullUrl": "x"}]}})),
        ("empty.json", json.dumps({"fhirResource": {"type": "batch", "entry": []}})),
        ("nullentry.json", json.dumps({"fhirResource": {"type": "batch", "entry": None}})),
    ]
    rows = [(f"m{i if i else 1}", name, WHEN, text) for i, (name, text) in enumerate(texts)]
    df = spark.createDataFrame(rows, "message_id string, file_name string, written_at timestamp, bundle string")
    got = {r.filename: (r.status, r.reason, r.n_entries) for r in bundle_scan(df).collect()}
    assert bundle_scan(df).count() == 6
    assert got["ok"] == ("OK", None, 11)
    assert got["empty"] == ("OK", None, 0)
    for bad in ("nowrap", "trunc", "noresource", "nullentry"):
        assert got[bad] == ("REJECTED", "bundle_shape", None)


def test_context_last_patient_and_org_names(spark):
    def mutate(es):
        es.append({"resource": {"resourceType": "Patient", "id": "p2"}})
    parsed = parse_bundles(bundles_df(spark, [("a.xml.fhir.json", json.dumps(_variant(mutate)))]))
    subj = fhir.bundle_subject(parsed).collect()[0]
    assert (subj.person_id, subj.encounter_id, subj.n_patients, subj.n_encounters) == ("p2", "e2", 2, 2)
    org = fhir.bundle_organizations(parsed).collect()[0]
    assert (org.orgName, org.n_organizations, org.valid) == ("North South ", 2, True)


def test_flattening_plan_has_no_python_and_one_exchange(spark):
    parsed = parse_bundles(bundles_df(spark, [("a.xml.fhir.json", json.dumps(GOLDEN))]))
    plan = fhir.conditions(parsed)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") <= 1


def test_approximate_patients_are_counted_from_ids_alone(spark):
    """Repeats and rewrites count once, an empty id is no patient, and no patient details are carried along."""
    def bundle(*patients):
        entries = [e for e in GOLDEN["fhirResource"]["entry"] if e["resource"]["resourceType"] not in ("Patient", "Encounter")]
        return json.dumps({"fhirResource": {"type": "batch", "entry": entries + [{"resource": {"resourceType": "Patient", "id": p}} for p in patients]}})

    at = dt.datetime(2021, 5, 3, tzinfo=dt.timezone.utc)
    rows = [("m1", "a.json", at, bundle("p1", "p2"))] * 2 + [
        ("m1", "b.json", at, bundle("p2")), ("m2", "a.json", at, bundle("p3")), ("m3", "a.json", at, bundle(""))]
    raw = spark.createDataFrame(rows, "message_id string, file_name string, written_at timestamp, bundle string")
    counted = clinical_reports.distinct_patients_approx(raw)
    assert [(r.n_documents, r.approx_patients) for r in counted.collect()] == [(3, 3)]
    assert "raceVal" not in counted._jdf.queryExecution().executedPlan().toString()
