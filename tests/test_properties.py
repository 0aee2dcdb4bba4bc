"""Properties over the smallest tables: partitioning never changes results, every input gets one verdict."""

from __future__ import annotations

import os

import pytest

from carelake.operators import fhir, intake
from carelake.sources.bundles import parse_bundles
from carelake.sources.tables import table_path


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("table", ["person", "conditions", "observations", "encounters", "medications"])
def test_flattening_does_not_depend_on_partitioning(spark, data_dir, table):
    raw = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "fhir_bundles"))
    results = [_rows(fhir.clinical_tables(parse_bundles(raw.repartition(n)))[table]) for n in (1, 3, 7)]
    assert results[0] == results[1] == results[2]


def test_every_landed_document_gets_one_verdict(spark, data_dir):
    landed = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "landed_documents"))
    judged = intake.document_classify(landed)
    assert judged.count() == landed.count()
    statuses = {r.status for r in judged.select("status").distinct().collect()}
    assert statuses <= {"VALID", "FAILED"}
    bad = judged.where("(status = 'VALID') != (doc_format IS NOT NULL) OR (status = 'FAILED') != (reason IS NOT NULL)")
    assert bad.count() == 0
