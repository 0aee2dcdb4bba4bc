"""Substring deduplication: passages of many words that an earlier document already has.

Every window of ``window`` words picks its anchor phrase: the phrase in it with
the smallest hash.  Equal windows pick equal phrases, so only phrases found in
several documents can lie in a repeated window.  These are compiled into one
Aho-Corasick automaton per group of documents, which finds all their
occurrences there.  The stretch of windows around an occurrence is then looked
up by hash: whole stretches first, single windows only where stretches around
one phrase differ.  Hashes have 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import Scratch
from carelake.llm.words import Words, gram_hashes, mix, slices, split_words

PHRASE = 8
# Text handled by one group; bounds the memory of a task.
GROUP_BYTES = 12 << 20
# Low bits of an anchor key that hold its position.
_PLACE = np.uint64(28)


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[: len(x) - (size - width)], x[size - width :]) if size > width else x


@dataclass
class Windows:
    """Windows of several texts: first word, position of the anchor phrase, and the words' hashes."""

    words: Words
    hashes: np.ndarray
    first: np.ndarray
    anchor: np.ndarray


def anchored_windows(column: pa.Array, window: int) -> Windows:
    """All windows that lie within one text."""
    words = split_words(column)
    hashes = words.hashes()
    n = len(hashes) - window + 1
    if n <= 0:
        return Windows(words, hashes, np.zeros(0, np.int64), np.zeros(0, np.int64))
    phrases = gram_hashes(hashes, PHRASE)
    keys = phrases >> _PLACE << _PLACE | np.arange(len(phrases), dtype=np.uint64)
    anchor = (_sliding_min(keys, window - PHRASE + 1) & np.uint64((1 << int(_PLACE)) - 1)).astype(np.int64)
    first = np.flatnonzero(words.text[:n] == words.text[window - 1 :])
    return Windows(words, hashes, first, anchor[first])


def _phrases(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words of the phrases at ``at`` as 32-bit numbers, one phrase a row."""
    return hashes.astype(np.uint32)[at[:, None] + np.arange(PHRASE)]


def _stretches(found: Windows, window: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor position out of ``wanted``: first row, number, hash, and all windows' hashes."""
    rows = np.flatnonzero(np.isin(found.anchor, wanted))
    if not len(rows):
        return rows, rows, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    cut = np.flatnonzero(np.append(True, np.diff(found.anchor[rows]) != 0))
    number = np.diff(np.append(cut, len(rows)))
    hashes = gram_hashes(found.hashes, window)
    start = rows[cut]
    # First and last window of a stretch cover all of its words.
    a, b = hashes[found.first[start]], hashes[found.first[start + number - 1]]
    return start, number, mix(a * np.uint64(3) + mix(b) + number.astype(np.uint64)), hashes


def _letters(words: np.ndarray) -> str:
    """One of 256 letters for each 32-bit word number.

    The automaton tries the branches of a node one after another, so words
    themselves as letters would cost a search through the vocabulary each.
    Phrases that share their letters by chance are only looked up once more.
    """
    return words.astype(np.uint8).tobytes().decode("latin-1")


def _automaton(phrases: list[bytes]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    letters = _letters(np.frombuffer(b"".join(phrases), np.uint32))
    for at in range(0, len(letters), PHRASE):
        automaton.add_word(letters[at : at + PHRASE])
    automaton.make_automaton()
    return automaton


def _occurrences(automaton: ahocorasick.Automaton, hashes: np.ndarray) -> np.ndarray:
    """First word of every occurrence of a phrase."""
    if not len(automaton) or not len(hashes):
        return np.zeros(0, np.int64)
    ends = (end for end, _ in automaton.iter(_letters(hashes)))
    return np.fromiter(ends, np.int64) - PHRASE + 1


def _keep_words(text: bytes, words: np.ndarray, removed: np.ndarray) -> bytes:
    """``text`` without its removed words and the white space after them; ``words`` holds where each word starts."""
    edge = np.append(words, len(text))
    change = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]]).astype(np.int8)))
    return b"".join(text[edge[a] : edge[b]] for a, b in zip(change[::2], change[1::2]))


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a window that also starts in a document of smaller id.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Windows are judged on the input.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and the ``text`` left, with its white space between kept
    words; null and empty texts have no words and stay empty.
    """
    if window < 2 * PHRASE:
        raise ValueError(f"a window needs {2 * PHRASE} words at least")
    scratch = Scratch(documents.sparkSession, "phrases")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, math.ceil(size / GROUP_BYTES)))).cast("int")
    grouped = texts.withColumn("part", part)

    def find_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = anchored_windows(batch.column("text"), window)
            at = np.unique(found.anchor)
            phrases = np.ascontiguousarray(_phrases(found.hashes, at)).view(f"V{4 * PHRASE}").ravel()
            owner = pa.array(found.words.text[at])
            yield pa.record_batch(
                [pa.array(phrases.tolist(), pa.binary()), batch.column("doc_id").take(owner), batch.column("part").take(owner)], names=["phrase", "doc_id", "part"]
            )

    recurring = (
        grouped.mapInArrow(find_phrases, "phrase binary, doc_id long, part int")
        .groupBy("phrase")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.collect_set("part").alias("parts"))
        .where("low < high")
    )
    recurring = scratch.store(recurring.select("phrase", "parts")).select("phrase", F.explode("parts").alias("part"))

    def find_stretches(left: pa.Table, right: pa.Table) -> pa.Table:
        automaton = _automaton(right.column("phrase").to_pylist())
        seen: dict[int, list] = {}
        for batch in slices(iter(left.to_batches()), "text"):
            found = anchored_windows(batch.column("text"), window)
            start, number, keys, hashes = _stretches(found, window, _occurrences(automaton, found.hashes))
            ids = batch.column("doc_id").to_numpy()[found.words.text[found.first[start]]]
            anchors = gram_hashes(found.hashes, PHRASE)[found.anchor[start]] if len(start) else keys
            for key, anchor, doc_id, a, n in zip(keys.tolist(), anchors.tolist(), ids.tolist(), start.tolist(), number.tolist()):
                if key not in seen:
                    seen[key] = [anchor, doc_id, hashes[found.first[a : a + n]].view(np.int64)]
                elif doc_id < seen[key][1]:
                    seen[key][1] = doc_id
        signed = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
        rows = list(seen.values())
        owner = left.column("part")[0].as_py() if len(left) else 0
        return pa.table(
            {
                "stretch": signed(list(seen)), "anchor": signed([r[0] for r in rows]), "doc_id": pa.array([r[1] for r in rows], pa.int64()),
                "part": pa.array([owner] * len(rows), pa.int32()), "windows": pa.array([r[2] for r in rows], pa.list_(pa.int64())),
            }
        )

    stretches = scratch.store(
        grouped.groupBy("part").cogroup(recurring.groupBy("part"))
        .applyInArrow(find_stretches, "stretch long, anchor long, doc_id long, part int, windows array<long>")
        .groupBy("stretch")
        .agg(F.min("doc_id").alias("first_id"), F.collect_set("part").alias("parts"), F.first("anchor").alias("anchor"), F.first("windows").alias("windows"))
    )
    # Where several stretches share a phrase, their single windows are compared.
    shared = stretches.groupBy("anchor").count().where("count > 1").select("anchor")
    single = scratch.store(stretches.join(shared, "anchor", "left_semi").select("stretch", "first_id", F.posexplode("windows").alias("place", "hash")))
    earliest = single.groupBy("hash").agg(F.min("first_id").alias("earliest"))
    covered = single.join(earliest, "hash").where("earliest < first_id").groupBy("stretch").agg(F.collect_list("place").alias("covered"))
    answers = stretches.join(covered, "stretch", "left").select(F.explode("parts").alias("part"), "stretch", "first_id", "covered")

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        known = {k: (i, c) for k, i, c in zip(right.column("stretch").to_numpy().view(np.uint64).tolist(), right.column("first_id").to_pylist(), right.column("covered").to_pylist())}
        done = []
        for batch in slices(iter(left.to_batches()), "text"):
            found = anchored_windows(batch.column("text"), window)
            start, number, keys, _ = _stretches(found, window, found.anchor)
            ids = batch.column("doc_id").to_numpy()
            owners = ids[found.words.text[found.first[start]]]
            edge = np.zeros(len(found.hashes) + 1, np.int64)
            for key, doc_id, a, n in zip(keys.tolist(), owners.tolist(), start.tolist(), number.tolist()):
                if key not in known:
                    continue
                first_id, places = known[key]
                rows = range(n) if first_id < doc_id else places or ()
                for k in rows:
                    edge[found.first[a + k]] += 1
                    edge[found.first[a + k] + window] -= 1
            removed = np.cumsum(edge)[:-1] > 0
            counts = found.words.counts
            ends = np.cumsum(counts)
            gone = np.bincount(found.words.text[removed], minlength=len(counts))
            kept = [
                _keep_words(text, found.words.start[b - n : b] - offset, removed[b - n : b]) if g else text
                for text, n, b, g, offset in zip(batch.column("text").to_pylist(), counts, ends, gone, found.words.offsets)
            ]
            done.append(pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], schema=shape))
        return pa.Table.from_batches(done, shape)

    shape = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
    return grouped.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
