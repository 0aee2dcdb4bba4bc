"""Near-duplicate vectors by NN-descent.

Every vector keeps a list of its nearest neighbours so far.  The lists start
from small blocks of vectors that random hyperplanes put on the same side.
Then each round joins the neighbours of every vector with each other: what is
near to the same vector is likely near to each other.  Pairs at or above the
threshold become links, and the links make groups.  Lists have a fixed length,
so links between groups may be missing.  Therefore all vectors of a label are
compared once, tile by tile: that counts every link and joins the groups that
the descent left apart.  The groups keep that step small in what it writes: of
the links inside a group only their number leaves a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.storage import Scratch


@dataclass(frozen=True)
class Descent:
    """How far the search goes."""

    threshold: float = 0.93
    neighbours: int = 12
    # Random splits that the lists start from, and vectors of one block.
    splits: int = 16
    block: int = 256
    rounds: int = 2


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of a matrix, scaled to length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors, equal ones once: ``node`` (smallest id), ``label``, ``vec``, ``copies``."""
    component = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("label").isNotNull() & ~F.exists("embedding", component) & F.exists("embedding", lambda x: x != 0)
    return (
        vectors.where(usable)
        .select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vec"))
        .groupBy("label", "vec")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )


def _nearest(ids: np.ndarray, sims: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``keep`` columns of each row of a similarity matrix, without the vector itself."""
    np.fill_diagonal(sims, -2)
    k = min(keep, len(ids) - 1)
    best = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    return np.repeat(ids, k), ids[best.ravel()], np.take_along_axis(sims, best, 1).ravel()


def _edges(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b, sim = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sim, pa.float64())], names=["a", "b", "sim"])


def _top(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` most similar neighbours of each vector; ties go to the smaller id."""
    # A list never holds more than its candidates of one round, whose number the list length bounds.
    ranked = F.slice(F.sort_array(F.collect_set(F.struct("sim", (-F.col("b")).alias("b"))), asc=False), 1, keep)
    return edges.groupBy("a").agg(ranked.alias("near")).select("a", F.explode("near").alias("n")).select("a", (-F.col("n.b")).alias("b"), "n.sim")


def first_lists(nodes: DataFrame, how: Descent, size: int, dimension: int, seed: int) -> DataFrame:
    """Neighbours within blocks: vectors of a label on the same side of random hyperplanes, cut to ``how.block``."""
    # A label has as many hyperplanes as its size asks for.
    bits = max(1, math.ceil(math.log2(max(1, size / how.block))))
    planes = np.random.default_rng(seed).standard_normal((how.splits, bits, dimension))
    sizes = nodes.groupBy("label").agg(F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / how.block))).cast("int").alias("bits"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = np.einsum("nd,sbd->snb", _matrix(batch.column("vec")), planes) > 0
            used = np.arange(bits) < batch.column("bits").to_numpy()[:, None]
            codes = (sides & used) @ (1 << np.arange(bits))
            for k, code in enumerate(codes):
                yield pa.record_batch(
                    [batch.column("node"), batch.column("label").cast(pa.string()), batch.column("vec"), pa.array(code * how.splits + k, pa.int64())], names=["node", "label", "vec", "cell"]
                )

    cells = nodes.join(sizes, "label").select("node", "label", "vec", "bits").mapInArrow(split, "node long, label string, vec array<double>, cell long")
    crowd = cells.groupBy("label", "cell").agg(F.ceil(F.count("*") / how.block).alias("blocks"))
    placed = cells.join(crowd, ["label", "cell"]).select(
        "node", "vec", F.xxhash64("label", "cell", F.pmod(F.xxhash64("node", "cell"), F.col("blocks"))).alias("block")
    )
    shards = max(1, math.ceil(size * how.splits / 20_000))

    def compare(table: pa.Table) -> pa.Table:
        ids, blocks, vecs = table.column("node").to_numpy(), table.column("block").to_numpy(), _matrix(table.column("vec"))
        order = np.argsort(blocks, kind="stable")
        found = []
        for rows in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            if len(rows) > 1:
                found.append(_nearest(ids[rows], vecs[rows] @ vecs[rows].T, how.neighbours))
        return pa.Table.from_batches([_edges(found)])

    shard = F.pmod(F.col("block"), F.lit(shards)).alias("shard")
    return _top(placed.withColumn("shard", shard).groupBy("shard").applyInArrow(compare, "a long, b long, sim double"), how.neighbours)


def next_lists(nodes: DataFrame, lists: DataFrame, how: Descent) -> DataFrame:
    """One round: join the neighbours of every vector, in either direction, with each other."""
    back = lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "sim")
    # Reverse lists can be long; each keeps its nearest, as the forward ones do.
    around = lists.union(_top(back, how.neighbours)).select("a", "b").distinct()
    members = around.union(lists.select("a", F.col("a").alias("b")).distinct())
    gathered = members.join(nodes.select(F.col("node").alias("b"), "vec"), "b").groupBy("a").agg(F.collect_list(F.struct("b", "vec")).alias("near"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, found = batch.column("near"), []
            flat = near.flatten()
            ids, vecs = flat.field("b").to_numpy(), _matrix(flat.field("vec"))
            ends = np.cumsum(near.value_lengths().to_numpy())
            for begin, end in zip([0, *ends], ends):
                if end - begin > 1:
                    found.append(_nearest(ids[begin:end], vecs[begin:end] @ vecs[begin:end].T, how.neighbours))
            yield _edges(found)

    return _top(lists.union(gathered.mapInArrow(join, "a long, b long, sim double")), how.neighbours)


def compare_all(members: DataFrame, how: Descent, cells: int = 1 << 22) -> DataFrame:
    """Links of every vector to all others of its label: ``node``, ``links`` and ``other``.

    ``members`` has ``label``, ``node``, ``vec``, ``copies`` and ``part``, the
    group known so far.  Rows without ``other`` add up to a vector's links,
    itself included; the others name two parts that a link joins.  Blocks
    grow with the square root of a label, and every pair of blocks is one unit
    of work, which holds at most ``cells`` similarities at a time.
    """
    sizes = members.groupBy("label").agg(F.ceil(F.sqrt(F.count("*") / how.block)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    copies = members.join(sizes, "label").select("label", "node", "vec", "copies", "part", own.alias("own"), other)
    tiles = copies.select("label", "node", "vec", "copies", "part", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        ids, own, weight, part = (table.column(name).to_numpy() for name in ("node", "own", "copies", "part"))
        vecs, low, high = _matrix(table.column("vec")), table.column("low")[0].as_py(), table.column("high")[0].as_py()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        links, joined = np.zeros(len(ids)), [np.zeros((0, 2), np.int64)]
        opposite = vecs[right].T
        step = max(1, cells // max(1, len(right)))
        for begin in range(0, len(left), step):
            rows = left[begin : begin + step]
            a, b = np.divmod(np.flatnonzero(vecs[rows] @ opposite >= how.threshold), max(1, len(right)))
            a, b = rows[a], right[b]
            links += np.bincount(a, weight[b], len(ids))
            if low != high:
                links += np.bincount(b, weight[a], len(ids))
            apart = part[a] != part[b]
            joined.append(np.unique(np.sort(np.stack([part[a[apart]], part[b[apart]]], 1), 1), axis=0))
        pairs = np.unique(np.concatenate(joined), axis=0)
        return pa.table(
            {
                "node": np.concatenate([ids, pairs[:, 0]]),
                "links": np.concatenate([links.astype(np.int64), np.zeros(len(pairs), np.int64)]),
                "other": pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(pairs[:, 1], pa.int64())]),
            }
        )

    return tiles.groupBy("label", "low", "high").applyInArrow(compare, "node long, links long, other long")


def vector_groups(vectors: DataFrame, how: Descent = Descent()) -> DataFrame:
    """Links and group of every vector.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Vectors are linked if their labels are equal and their cosine is
    at least ``how.threshold``.  A vector without label, that is null or zero
    or has a null or non-finite component, links with nothing.  All usable
    vectors have one length.  Returns ``vec_id``, ``n_links``,
    ``component_id`` (smallest id reachable) and ``kept``.
    """
    scratch = Scratch(vectors.sparkSession, "nn-descent")
    copies = scratch.store(distinct_vectors(vectors))
    size, dimension = copies.agg(F.count("*"), F.max(F.size("vec"))).first()
    parted = copies.withColumn("part", F.col("node"))
    if size:
        lists = scratch.store(first_lists(copies, how, size, dimension, 0))
        for _ in range(how.rounds):
            lists = scratch.store(next_lists(copies, lists, how))
        near = connected_components(lists.where(F.col("sim") >= how.threshold).select("a", "b"), scratch)
        parted = scratch.store(copies.join(near, "node", "left").select(*copies.columns, F.coalesce("root", "node").alias("part")))
    compared = scratch.store(compare_all(parted, how))
    joined = connected_components(compared.where("other is not null").select("node", "other"), scratch)
    counted = compared.where("other is null").groupBy("node").agg((F.sum("links") - 1).alias("links"))
    nodes = scratch.store(
        parted.join(counted, "node")
        .join(joined.select(F.col("node").alias("part"), "root"), "part", "left")
        .select("label", "vec", "links", F.coalesce("root", "part").alias("component"))
    )
    vec: Column = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    return (
        vectors.select("vec_id", "label", vec.alias("vec"))
        .join(nodes, ["label", "vec"], "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").cast("long").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
