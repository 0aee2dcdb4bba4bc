"""Inputs that once broke a job: tables as folders, odd headers, re-sent files, long fields."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from carelake.jobs import streams
from carelake.operators import capacity


def _value(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_table_of_several_files(spark, data_dir, tmp_path, parts):
    source = spark.read.parquet(os.path.join(data_dir, "sf0.001", "landed_documents.parquet"))
    source.repartition(parts).write.parquet(str(tmp_path / "landed_documents.parquet"))
    got = streams.document_arrivals_stream(spark, str(tmp_path), str(tmp_path / "state"))
    assert got.agg(F.sum("n_files")).first()[0] == source.distinct().count()
