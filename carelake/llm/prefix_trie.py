"""Prefix trie of conversations: which share their first turns, and how much text that saves.

Conversations are sorted by their turns, so that the members of every prefix
lie side by side.  The length of the common prefix of two neighbours (LCP) and
a sparse table of range minima over it are all that is needed: each candidate
prefix finds the left and the right end of its members by binary search, on
its own and without a stack.

The sorted table is cut into blocks of bounded size.  A prefix whose members
reach over a border leaves a part in each block; only these parts, at most two
per depth and block, are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import Scratch

NOTHING = hashlib.sha256(b"").hexdigest()
SUMS = ("n_convs", "n_children", "n_leaves", "shared")
PARTS = (
    "key binary, parent_key binary, block long, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, shared long, above long, ends string"
)


# ---------------------------------------------------------------------------
# One block of sorted conversations
# ---------------------------------------------------------------------------

def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry ``i`` of level ``k`` is the least of the 2**k values from ``i`` on."""
    levels, width = [values], 1
    while 2 * width <= len(values):
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
        width *= 2
    return levels


def _extents(lcp: np.ndarray, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depth`` turns with row ``at``, for many candidates at once."""
    levels = _minima(lcp)
    left, right = at.copy(), at.copy()
    for k in reversed(range(len(levels))):
        step, least = 1 << k, levels[k]
        can = np.flatnonzero(right + step < len(lcp))
        can = can[least[right[can] + 1] >= depth[can]]
        right[can] += step
        can = np.flatnonzero(left >= step)
        can = can[least[left[can] - step + 1] >= depth[can]]
        left[can] -= step
    return left, right


def _range_least(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    levels = _minima(values)
    level = np.frexp(right - left + 1)[1] - 1
    least = np.empty(len(left), values.dtype)
    for k in np.unique(level):
        rows = level == k
        least[rows] = np.minimum(levels[k][left[rows]], levels[k][right[rows] - (1 << int(k)) + 1])
    return least


def _neighbour_lcp(turns: np.ndarray, start: np.ndarray, length: np.ndarray, before: int) -> np.ndarray:
    """Number of first turns that each row shares with the row before it."""
    shorter = np.minimum(length[1:], length[:-1])
    row = np.repeat(np.arange(1, len(length)), shorter)
    at = np.arange(len(row)) - np.repeat(np.cumsum(shorter) - shorter, shorter)
    differ = np.flatnonzero((turns[start[row] + at] != turns[start[row - 1] + at]).any(axis=1))
    rows, first = np.unique(row[differ], return_index=True)
    lcp = np.append(before, shorter)
    lcp[rows] = at[differ[first]]
    return lcp


def _prefix_keys(turns: np.ndarray) -> np.ndarray:
    """A key of each prefix of one conversation, the same in every block."""
    state, keys = hashlib.sha256(), [hashlib.sha256().digest()]
    for turn in turns:
        state.update(turn.tobytes())
        keys.append(state.digest())
    return np.array(keys, object)


def _block_nodes(rows: pa.Table) -> pa.Table:
    """Every prefix of a block of sorted conversations, or the block's part of it if it has a ``key``."""
    rows = rows.sort_by("rank").combine_chunks()
    before, after, block = (rows.column(c)[0].as_py() for c in ("before", "after", "block"))
    conv, digests = rows.column("conv_id").to_numpy(), rows.column("digests")
    length = np.array([len(d) for d in digests.to_pylist()], np.int64)
    start = np.cumsum(length) - length
    turns = np.frombuffer(b"".join(t for d in digests.to_pylist() for t in d), np.uint64).reshape(-1, 2)
    chars = np.append(0, np.cumsum([c for row in rows.column("chars").to_pylist() for c in row], dtype=np.int64))
    n = len(conv)
    lcp = _neighbour_lcp(turns, start, length, before)

    # Candidates: every prefix of every row.  Those that start at their own left end are the prefixes.
    base = np.cumsum(length + 1) - length - 1
    at = np.repeat(np.arange(n), length + 1)
    depth = np.arange(len(at)) - base[at]
    left, right = _extents(lcp, at, depth)
    own = np.flatnonzero(left == at)
    l, r, d = at[own], right[own], depth[own]
    continued = (l == 0) & (before >= d)
    open_ = continued | ((r == n - 1) & (after >= d))

    least = _range_least(conv, l, r)
    parent = np.where(d > 0, base[left[own - 1]] + d - 1, 0)
    by_candidate = np.zeros(len(at), np.int64)
    by_candidate[own] = np.arange(len(own))
    up = by_candidate[parent]
    children = np.bincount(up[~continued & (d > 0)], minlength=len(own))
    leaves = np.append(0, np.cumsum(np.append(lcp[1:], after) < length))
    # Characters of each row that the row before it has too.
    repeated = chars[start + np.maximum(lcp, 0)] - chars[start]
    total = np.append(0, np.cumsum(repeated))
    shared = total[r + 1] - total[l] - np.where(continued, 0, repeated[l])
    above = chars[start[l] + np.maximum(d - 1, 0)] - chars[start[l]]

    copies = np.append(np.flatnonzero(np.append(True, (lcp[1:] < length[1:]) | (length[:-1] < length[1:]))), n)
    ends = np.full(len(own), "", object)
    for i in np.flatnonzero(length[l] == d):
        last = copies[np.searchsorted(copies, l[i], side="right")]
        ends[i] = ",".join(map(str, conv[l[i] : last].tolist()))
    for i in np.flatnonzero(~open_):
        ends[i] = hashlib.sha256(ends[i].encode()).hexdigest() if ends[i] else NOTHING

    head, tail = _prefix_keys(turns[: length[0]]), _prefix_keys(turns[start[-1] :])
    name = lambda first, level: head[level] if first == 0 else tail[level]
    keys = [name(a, b) if o else None for a, b, o in zip(l, d, open_)]
    parent_keys = [name(l[u], b - 1) if b and open_[u] else None for u, b in zip(up, d)]
    values = (
        keys, parent_keys, np.full(len(own), block), d, least, pa.array(least[up], mask=(d == 0) | open_[up]),
        r - l + 1, children, leaves[r + 1] - leaves[l], shared, above, ends,
    )
    names = [c.split()[0] for c in PARTS.split(", ")]
    kinds = {"key": pa.binary(), "parent_key": pa.binary(), "ends": pa.string()}
    return pa.table([v if isinstance(v, pa.Array) else pa.array(v, kinds.get(c, pa.int64())) for c, v in zip(names, values)], names=names)


# ---------------------------------------------------------------------------
# All blocks
# ---------------------------------------------------------------------------

def _common(a: Column, b: Column) -> Column:
    """Number of equal first elements of two arrays; -1 if one is missing."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(a.isNull() | b.isNull(), -1).when(differ == 0, F.size(a)).otherwise(differ - 1).cast("long")


def _sorted_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation, sorted by its turns, each as a 128-bit hash and its number of characters."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    order = ("digests", "conv_id")
    sequences = gathered.select("conv_id", F.col("items.digest").alias("digests"), F.col("items.chars").alias("chars"))
    return sequences.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("rank", F.monotonically_increasing_id())


def _joined_hashes(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ``ends`` of each key, put together in block order as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, some = None, None, False
        made = lambda: pa.record_batch([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends"])
        for batch in batches:
            for now, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if now != key:
                    if state:
                        yield made()
                    key, state, some = now, hashlib.sha256(), False
                if ends:
                    state.update(f",{ends}".encode() if some else ends.encode())
                    some = True
        if state:
            yield made()

    return parts.select("key", "block", "ends").repartition("key").sortWithinPartitions("key", "block").mapInArrow(run, "key binary, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_bits: int = 15) -> DataFrame:
    """Every distinct sequence of first turns, from the empty one on, with its members.

    ``turns`` has ``conv_id``, ``turn`` (their order, null first), ``role`` and
    ``text``; null roles and texts count as empty, turns of equal number are
    put in a fixed order, repeated rows are turns of their own, and rows without
    ``conv_id`` belong to no conversation.  ``conversations`` may name further
    ``conv_id`` that have no turns.  Blocks hold 2**``block_bits``
    conversations; the hashed turns of one conversation must fit a task.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (prefixes below or at
    this one that no conversation continues), ``saved_tokens`` (characters of
    this turn and those below that are stored once instead of once a member)
    and ``ends_sha256`` (of the ids of members that end here).
    """
    scratch = Scratch(turns.sparkSession, "trie")
    ranked = scratch.store(_sorted_sequences(turns, conversations)).withColumn("block", F.shiftright("rank", block_bits))
    edges = ranked.groupBy("block").agg(F.min_by("digests", "rank").alias("first"), F.max_by("digests", "rank").alias("last"))
    in_order = Window.orderBy("block")  # one row per block
    borders = scratch.store(edges.select(
        "block", _common(F.lag("last").over(in_order), F.col("first")).alias("before"),
        _common(F.col("last"), F.lead("first").over(in_order)).alias("after"),
    ))
    parts = scratch.store(ranked.join(borders, "block").groupBy("block").applyInArrow(_block_nodes, PARTS))

    columns = ["depth", "conv_id", "parent_conv_id", "parent_key", *SUMS, "above", "ends"]
    cut = parts.where("key is not null")
    added = cut.groupBy("key").agg(
        *(F.min(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "parent_key", "above")), *(F.sum(c).alias(c) for c in SUMS))
    whole = scratch.store(added.join(_joined_hashes(cut), "key").select("key", *columns))
    nodes = parts.where("key is null").select(columns).union(whole.select(columns))
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("up"))
    named = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("up")).select(columns)
    return nodes.where("parent_key is null").union(named).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens"), F.col("ends").alias("ends_sha256"),
    )
