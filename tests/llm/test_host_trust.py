"""Rank that links pass between hosts."""

from __future__ import annotations

import pytest

from carelake.llm.host_trust import personalised_rank
from carelake.llm.storage import Scratch


def test_rank_reaches_hosts_many_links_away(spark):
    edges = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(12)], "src string, dst string, n long")
    seeds = spark.createDataFrame([("h0", 1.0)], "host string, seed double")
    rank = {r.host: r.rank for r in personalised_rank(edges, seeds, Scratch(spark, "hosts")).collect()}
    assert rank == pytest.approx({f"h{i}": 0.15 * 0.85**i for i in range(13)})
