"""The prefix trie against a plain one built with dictionaries."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from carelake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, block long, key string"


def _plain(sequences: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for i, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    rows = set()
    for node, inside in members.items():
        ends = ",".join(str(i) for i in sorted(inside) if len(sequences[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(inside), len(node), parent, len(inside), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up turns of few kinds, so that many conversations start alike or are copies; a third are one conversation."""
    rng = np.random.default_rng(seed)
    turn = lambda: (str(rng.choice(["user", "assistant", ""])), str(rng.choice(["", "yes", "né"])))
    made = {int(i): [turn() for _ in range(rng.integers(1, 5))] for i in rng.permutation(90) * 7 - 50}
    hot = [("user", "hello"), ("assistant", "hello you"), ("user", "bye")]
    return made | {1000 + i: hot for i in range(45)} | {2000: hot * 60, 2001: hot[:2]}


@pytest.mark.parametrize("block_bits", [1, 4, 15])
def test_nodes_match_a_plain_trie(spark, block_bits):
    sequences = _conversations(3)
    rows = [(i, k, r or None, t or None, 1, "x") for i, turns in sequences.items() for k, (r, t) in enumerate(turns)]
    sequences |= {5: [], 1_000_000: []}
    ids = spark.createDataFrame([(i,) for i in sequences], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, block_bits).collect()
    assert len(found) == len(_plain(sequences))
    assert {tuple(r) for r in found} == _plain(sequences)


def test_order_of_turns_and_odd_rows(spark):
    """A null turn comes first; a repeated row is one more turn; a row without a conversation is left out."""
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 0, "user", "a")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    a, b = ("user", "a"), ("user", "b")
    assert {tuple(r) for r in found} == _plain({1: [a, b], 2: [a, b, b]})


def test_only_empty_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(nothing).collect() == []
    found = prefix_trie(nothing, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert {tuple(r) for r in found} == _plain({3: [], 4: []})
