"""SimHash near-duplicates found through the anchor points of a covering code.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
that differ in at most three bits differ in at most one bit of their left or
of their right half.  Each half (31 of its bits) is covered by the Hamming
code of length 31: every value lies within one bit of exactly one code word,
its home anchor, and within two bits (covering radius plus the half's share
of the distance) of at most sixteen.  A fingerprint is copied to all of
these anchors and compared with the fingerprints at home there, so no close
pair is missed and far ones hardly ever meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.storage import Scratch
from carelake.llm.words import slices

SEED = 42
MAX_BITS = 3
_PAIRED = np.uint64(0x0000000100000001)


def _shingle_hashes(text: bytes, size: int) -> list[int]:
    words = text.lower().split()
    if not words:
        return []
    if len(words) < size:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    digest, pattern = xxhash.xxh64_intdigest, b" ".join([b"%b"] * size)
    return [digest(pattern % run, SEED) for run in zip(*(words[i:] for i in range(size)))]


def _majority(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits set in over half of each text's hashes; every text has at least one."""
    result = np.zeros(len(first), np.uint64)
    for shift in map(np.uint64, range(32)):
        sums = np.add.reduceat((hashes >> shift) & _PAIRED, first)
        for lane in map(np.uint64, (0, 32)):
            more = 2 * ((sums >> lane) & np.uint64(0xFFFFFFFF)) > counts
            result |= more.astype(np.uint64) << (shift + lane)
    return result


def fingerprints(documents: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the SimHash ``bits`` (a signed 64-bit number) of every whole text.

    Letters A-Z count as a-z.  Repeated shingles count each time.  A text of
    fewer words is one shingle; a null or wordless text has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes = [_shingle_hashes(t or b"", shingle) for t in batch.column("text").to_pylist()]
            counts = np.array([len(h) for h in hashes])
            bits = np.zeros(len(hashes), np.uint64)
            some = np.flatnonzero(counts)
            if len(some):
                flat = np.fromiter((x for h in hashes for x in h), np.uint64, counts.sum())
                bits[some] = _majority(flat, (np.cumsum(counts) - counts)[some], counts[some].astype(np.uint64))
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, bits long")


def _syndrome(half: np.ndarray) -> np.ndarray:
    """Position (1-31) of the bit to flip to reach the code word next to each value; 0 for code words."""
    s = np.zeros(len(half), np.uint64)
    for i in map(np.uint64, range(1, 32)):
        s ^= ((half >> (i - np.uint64(1))) & np.uint64(1)) * i
    return s


def _flip(half: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Flip the bit at each position; position 0 flips nothing."""
    return half ^ ((np.uint64(1) << position) >> np.uint64(1))


def anchors(bits: np.ndarray, home: bool) -> tuple[np.ndarray, np.ndarray]:
    """Anchor keys of 64-bit fingerprints and the row each belongs to.

    ``home`` gives the nearest anchor of either half, else all anchors within
    two bits.  The half is part of the key.
    """
    keys, rows = [], []
    for side in map(np.uint64, (0, 1)):
        half = (bits >> (side * np.uint64(32))) & np.uint64(0x7FFFFFFF)
        s = _syndrome(half)
        if home:
            keys.append(_flip(half, s) | side << np.uint64(31))
            rows.append(np.arange(len(bits)))
            continue
        for i in map(np.uint64, range(32)):
            # Each pair {i, i ^ s} of flips leads to one anchor; a code word has itself only.
            take = np.flatnonzero((i < (i ^ s)) | ((s == 0) & (i == 0)))
            near = _flip(_flip(half[take], np.full(len(take), i)), i ^ s[take])
            near = np.where(s[take] == 0, half[take], near)
            keys.append(near | side << np.uint64(31))
            rows.append(take)
    return np.concatenate(keys), np.concatenate(rows)


def _with_anchors(distinct: DataFrame, home: bool, bits: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            keys, rows = anchors(values, home)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(values[rows].view(np.int64))], names=["anchor", bits])

    return distinct.select("bits").mapInArrow(run, f"anchor long, {bits} long")


def near_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of different fingerprints within ``max_bits`` (at most 3) of each other."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover distances of up to {MAX_BITS} bits")
    homes, copies = _with_anchors(distinct, True, "a"), _with_anchors(distinct, False, "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Each fingerprint becomes up to 34 rows here, which its table's size does not show: left alone, Spark would broadcast them.
    return homes.join(copies.hint("merge"), "anchor").where(close).select("a", "b").distinct()


def simhash_groups(
    documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest id that can be reached over links of at
    most ``max_bits`` differing bits.  Equal fingerprints are one node of the
    graph, however many documents share them.  An empty table gives an empty
    result; other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "simhash")
    prints = scratch.store(fingerprints(documents, shingle, id_column, text_column))
    distinct = scratch.store(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    pairs = near_pairs(distinct, max_bits)
    # Merge joins throughout: all these tables grow with the documents, and a broadcast one would pass through the driver.
    links = (
        pairs.join(distinct.select(F.col("bits").alias("a"), F.col("first_id").alias("a_id")).hint("merge"), "a")
        .join(distinct.select(F.col("bits").alias("b"), F.col("first_id").alias("b_id")).hint("merge"), "b")
        .select("a_id", "b_id")
    )
    roots = connected_components(links, scratch)
    named = distinct.join(roots.hint("merge"), distinct.first_id == roots.node, "left").select("bits", F.coalesce("root", "first_id").alias("component_id"))
    return prints.join(named.hint("merge"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
