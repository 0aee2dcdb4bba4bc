"""Benchmark items that occur in documents, by a prefix-filtered join of word windows.

An item is cut into windows of ``size`` words.  A text can only contain a
window if it contains the window's rarest shingle, so each window is joined to
the texts on that one shingle.  The places of the shingle in window and text
fix where the window would have to lie; it must fit into the text there, and
every word is then compared.

The windows are the query set: they are held against all texts in blocks of
bounded size, so the join broadcasts one block at a time however large the
benchmark is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import Scratch
from carelake.llm.words import Words, gram_hashes, slices, split_words

# Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
BREAKS = np.ones(256, bool)
BREAKS[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = False
BREAKS[0x80:] = False

SHINGLE = 3
# Windows that one broadcast holds, about 100 bytes each.
BLOCK = 200_000


@dataclass(frozen=True)
class Overlaps:
    """Documents with the id of their set of items, and the items of each set.

    ``documents``: ``doc_id``, ``n_words``, ``n_hit`` (words that lie in any
    benchmark window), ``spans`` (where they are: from word ``starts`` up to
    ``ends``) and ``item_set``, null where no window occurs.  ``item_sets``:
    ``item_set`` and its sorted ``items``.  Copies of a document share one set.
    """

    documents: DataFrame
    item_sets: DataFrame


def _split(column: pa.Array) -> Words:
    return split_words(column, lower=True, breaks=BREAKS)


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of every item as 64-bit word hashes; an item of fewer words is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = _split(batch.column("text"))
            hashes, ends = words.hashes(), np.cumsum(words.counts)
            names, found = [], []
            for item, start, end in zip(batch.column("item").to_pylist(), ends - words.counts, ends):
                made = {hashes[i : min(i + size, end)].tobytes() for i in range(start, max(end - size, start) + 1) if end > start}
                names += [item] * len(made)
                found += made
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(found, pa.binary())], names=["item", "words"])

    texts = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "item string, words binary").select("item", F.xxhash64("words").alias("window"), "words")


class _Block:
    """Some windows, and the shingles by which texts are searched for them."""

    def __init__(self, windows: pa.Table, size: int):
        self.ids = windows.column("window").to_numpy()
        rows = windows.column("words").to_pylist()
        self.lengths = np.array([len(r) // 8 for r in rows], np.int64)
        self.words = np.frombuffer(b"".join(r.ljust(8 * size, b"\0") for r in rows), np.uint64).reshape(len(rows), size)
        # Items shorter than a shingle are searched by all their words.
        self.grams = np.minimum(self.lengths, SHINGLE)

    def shingles(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Shingle length, place in the window, numbers of the windows that have one there, and its hashes."""
        for gram in np.unique(self.grams):
            for at in range(self.words.shape[1] - gram + 1):
                rows = np.flatnonzero((self.grams == gram) & (self.lengths >= at + gram))
                if len(rows):
                    yield gram, at, rows, _grams(self.words[rows, at : at + gram])


def _grams(words: np.ndarray) -> np.ndarray:
    """Hash of each row of words, the same that a text's run of these words has."""
    width = words.shape[1]
    return gram_hashes(words.ravel(), width)[::width]


def _occurrences(texts: DataFrame, keys: np.ndarray, sizes: list[int]) -> np.ndarray:
    """How often each shingle of the sorted ``keys`` occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(keys), np.int64)
        for batch in slices(batches, "text"):
            words = _split(batch.column("text")).hashes()
            for size in sizes:
                grams = gram_hashes(words, size)
                place = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
                counts += np.bincount(place[keys[place] == grams], minlength=len(keys))
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found, pa.int64()), pa.array(counts[found], pa.int64())], names=["key", "n"])

    total = np.zeros(len(keys), np.int64)
    counted = texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    total[counted.column("key").to_numpy()] = counted.column("n").to_numpy()
    return total


def _rarest(texts: DataFrame, block: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the rarest shingle of each window; ties go to the first."""
    shingles = list(block.shingles())
    if not shingles:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys = np.unique(np.concatenate([hashes for *_, hashes in shingles]))
    counts = _occurrences(texts, keys, [int(g) for g in np.unique(block.grams)])
    least = np.full(len(block.ids), np.iinfo(np.int64).max)
    chosen, place = np.zeros(len(block.ids), np.uint64), np.zeros(len(block.ids), np.int64)
    for _, at, rows, hashes in shingles:
        n = counts[np.searchsorted(keys, hashes)]
        better = n < least[rows]
        rows = rows[better]
        least[rows], chosen[rows], place[rows] = n[better], hashes[better], at
    return chosen, place


def _search(texts: DataFrame, block: _Block) -> DataFrame:
    """Covered stretches and windows of every text: ``doc_id``, ``copy``, ``n_words``, ``starts``, ``ends``, ``windows``."""
    keys, place = _rarest(texts, block)
    order = np.argsort(keys, kind="stable")
    keys, place = keys[order], place[order]
    ids, lengths, rows = block.ids[order], block.lengths[order], block.words[order]
    sizes = [int(g) for g in np.unique(block.grams)]

    def occurrences(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of every window that occurs."""
        starts, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in sizes:
            grams = gram_hashes(hashes, size)
            low = np.searchsorted(keys, grams)
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == grams)
            low = low[hit]
            times = np.searchsorted(keys, grams[hit], side="right") - low
            number = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            at = np.repeat(hit, times)
            start = at - place[number]
            fits = (start >= first[text[at]]) & (start + lengths[number] <= last[text[at]])
            start, number = start[fits], number[fits]
            for k in range(rows.shape[1]):
                same = (lengths[number] <= k) | (hashes[np.minimum(start + k, len(hashes) - 1)] == rows[number, k])
                start, number = start[same], number[same]
            starts.append(start)
            numbers.append(number)
        return np.concatenate(starts), np.concatenate(numbers)

    def lists(values: np.ndarray, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values, kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, n = _split(batch.column("text")), batch.num_rows
            last = np.cumsum(words.counts)
            first = last - words.counts
            start, number = occurrences(words.hashes(), first, last, words.text)
            edge = np.zeros(len(words.text) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + lengths[number], -1)
            covered = np.cumsum(edge)[:-1] > 0
            border = np.zeros(len(words.text) + 1, bool)
            border[first], border[last] = True, True
            begins = np.flatnonzero(covered & (border[:-1] | ~np.append(False, covered[:-1])))
            ends = np.flatnonzero(covered & (border[1:] | ~np.append(covered[1:], False))) + 1
            owner = words.text[begins]
            pairs = np.unique(np.stack([words.text[start], ids[number]], axis=1), axis=0)
            yield pa.record_batch(
                [
                    batch.column("doc_id"), batch.column("copy"), pa.array(words.counts, pa.int64()),
                    lists(begins - first[owner], owner, n, pa.int64()), lists(ends - first[owner], owner, n, pa.int64()),
                    lists(pairs[:, 1], pairs[:, 0], n, pa.int64()),
                ],
                names=["doc_id", "copy", "n_words", "starts", "ends", "windows"],
            )

    schema = "doc_id long, copy long, n_words long, starts array<long>, ends array<long>, windows array<long>"
    return texts.mapInArrow(run, schema)


def _covered(spans: str) -> Column:
    """Number of words in sorted stretches, which overlap where they come from different blocks."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    add = lambda a, s: F.struct(
        F.greatest(a["end"], s["ends"]).alias("end"),
        (a["total"] + F.greatest(F.lit(0).cast("long"), s["ends"] - F.greatest(a["end"], s["starts"]))).alias("total"),
    )
    return F.aggregate(spans, start, add, lambda a: a["total"])


def find_overlaps(documents: DataFrame, items: DataFrame, size: int = 10, block: int = BLOCK) -> Overlaps:
    """Find every window of ``size`` item words in every whole text.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Null and empty texts have no words.
    Document rows equal in id and text give one row.  Items that repeat an id
    count as one, and an item without an id marks words but is not listed.
    """
    scratch = Scratch(documents.sparkSession, "overlap")
    windows = scratch.store(item_windows(items, size))
    distinct = scratch.store(windows.select("window", "words").distinct())
    blocks = max(1, math.ceil(distinct.count() / block))
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), F.col("text").cast("binary").alias("text"))
    parts = []
    for k in range(blocks):
        held = distinct.where(F.pmod("window", F.lit(blocks)) == k).toArrow()
        parts.append(_search(texts, _Block(held, size)))
    found = reduce(DataFrame.union, parts).groupBy("doc_id", "copy").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip("starts", "ends")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("windows")))).alias("windows"),
    )
    found = scratch.store(found.withColumn("item_set", F.when(F.size("windows") > 0, F.xxhash64("windows"))))
    sets = found.where("item_set is not null").groupBy("item_set").agg(F.first("windows").alias("windows"))
    named = sets.select("item_set", F.explode("windows").alias("window")).join(windows.select("item", "window"), "window")
    item_sets = scratch.store(named.groupBy("item_set").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return Overlaps(found.select("doc_id", "n_words", _covered("spans").alias("n_hit"), "spans", "item_set"), item_sets)
