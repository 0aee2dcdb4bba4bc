"""Benchmark windows in documents against a plain search."""

from __future__ import annotations

import re

import numpy as np
import pytest

from carelake.llm.benchmark_overlap import find_overlaps

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _prose(rng: np.random.Generator, words: int) -> str:
    return " ".join(str(w) for w in rng.choice(["a", "b", "the", "né", "of", "x1", "long", "words"], words))


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text: str | None, items: list[tuple], size: int) -> tuple:
    words, hit, found = _words(text), set(), set()
    for item, content in items:
        wanted = _words(content)
        width = min(size, len(wanted))
        for k in range(len(wanted) - width + 1 if wanted else 0):
            for i in range(len(words) - width + 1):
                if words[i : i + width] == wanted[k : k + width]:
                    hit |= set(range(i, i + width))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [1000, 7])
def test_hits_match_a_plain_search(spark, block):
    rng = np.random.default_rng(5)
    items = [(i, _prose(rng, int(rng.integers(4, 14)))) for i in range(12)]
    items += [(20, "One"), (21, "zwei, drei"), (22, ""), (23, None), (None, "no id here"), (24, items[0][1]), (0, items[1][1])]
    texts = {i: _prose(rng, int(rng.integers(0, 120))) for i in range(40)}
    texts |= {50: None, 51: "", 52: "!?", 53: "ONE", 54: "drei zwei", 55: "Zwei x zwei--DREI", 56: "no id", 57: "so no id here one", 58: items[3][1], 59: items[3][1]}
    texts[60] = " ".join([_prose(rng, 3000), items[2][1].upper(), _prose(rng, 3000)])
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, item_id int, copy string").repartition(3)
    found = find_overlaps(documents, spark.createDataFrame(items, "item_id long, text string"), 6, block)
    sets = {r.item_set: r["items"] for r in found.item_sets.collect()}
    rows = {r.doc_id: (r.n_words, r.n_hit, sets.get(r.item_set, [])) for r in found.documents.collect()}
    assert rows == {i: _plain(t, items, 6) for i, t in texts.items()}


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "some text")], "doc_id long, text string"), spark.createDataFrame([(1, "some text")], "item_id long, text string")
    none = find_overlaps(documents, items.limit(0))
    assert [(r.n_words, r.n_hit, r.item_set) for r in none.documents.collect()] == [(2, 0, None)]
    assert find_overlaps(documents.limit(0), items).documents.collect() == []
