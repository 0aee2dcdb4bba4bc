"""Reports that follow a patient, against plain versions; the patients are made up."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np

from carelake.operators.components import component_roots

BUNDLES = "message_id string, file_name string, written_at timestamp, bundle string"
WRITTEN = dt.datetime(2021, 5, 1)


def _bundles(spark, entries):
    """One bundle per list of resources, each written a minute after the one before."""
    rows = [(f"m{i}", f"{i}.json", WRITTEN + dt.timedelta(minutes=i), json.dumps({"fhirResource": {"entry": [{"resource": r} for r in e]}}))
            for i, e in enumerate(entries)]
    return spark.createDataFrame(rows, BUNDLES)


def _patient(i, birth=None, family=None, given=None, identifiers=(), **other):
    name = [{"use": "usual", "family": family, "given": [given]}] if family is not None else []
    return {"resourceType": "Patient", "id": i, "birthDate": birth, "name": name, "identifier": [{"system": s, "value": v} for s, v in identifiers], **other}


def test_components_of_a_long_chain(spark, tmp_path):
    order = np.random.default_rng(1).permutation(500).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (7, 7)], "a int, b int")
    assert {(r.id, r.root) for r in component_roots(links, str(tmp_path)).collect()} == {(i, 0) for i in range(1, 500)} | {(1001, 1000)}


def _plain_readmissions(stays):
    month = dt.timedelta(days=30)
    return {(p, e): any(q == p and f != e and end and end >= start and dt.timedelta(0) <= begin - end <= month for q, f, start, end in stays)
            for p, e, begin, _ in stays}
