"""Packing token sequences under several limits at once.

Each task packs the examples it reads: whole sequences are cut off long
examples, and the tails are placed by the dot-product heuristic of vector bin
packing.  Of the examples that fit, the one whose demand (tokens, segments,
tokens that bear loss) points most in the direction of the room left goes
next; when none fits whole, one is cut to fill the sequence.
"""

from __future__ import annotations

import json
import struct
import threading
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, loss_tokens long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    # Tails that wait for a place at the same time; bounds memory and the search.
    waiting: int = 512


def _byte_signs() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_BYTE_SIGNS = _byte_signs()
# Printable ASCII and the composed Latin letters, whose lower case and normal form need no context.
_LATIN = regex.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0132-\u0148\u014a-\u017e]*")


class WordTokenizer(dict):
    """Token ids of whole texts for vocabularies that never join words across white space.

    Maps each word met so far to its ids, as little-endian unsigned 32-bit
    numbers, so a repeated word costs one lookup.  Where the vocabulary splits
    words by a pattern, words of ASCII and Latin letters are split here and their parts
    go straight to its merge model; every other word takes the whole way.
    """

    def __init__(self, vocabulary: bytes, max_words: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        self.max_words = max_words
        described = json.loads(vocabulary)
        self.special = [t["content"] for t in described["added_tokens"]]
        self.has_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)").search
        steps = (described.get("pre_tokenizer") or {}).get("pretokenizers", [])
        plain = {n["type"] for n in (described.get("normalizer") or {}).get("normalizers", [])} == {"NFC", "Replace", "Lowercase"}
        split = plain and [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"]) if split else None
        # A word of ASCII letters is one part, unless a special token could stand inside it.
        self.letters = bool(split) and not any(s.isascii() and s.isalpha() for s in self.special)

    def __missing__(self, word: bytes) -> bytes:
        if self.letters and word.isalpha():
            found = self[word] = self._part(word.lower().decode("ascii"))
            return found
        text = word.decode("utf-8", "replace")
        if self.pattern and _LATIN.fullmatch(text) and not self.has_special(text):
            text = text.lower()
            found = b"".join(map(self._part, (text,) if text.isalpha() else self.pattern.findall(text)))
        else:
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            found = [t.id for t in self.model.tokenize(part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_SIGNS))]
            ids = self.parts[part] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > self.max_words:
            self.clear()
        if len(self.parts) > self.max_words:
            self.parts.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: bytes) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, which keeps the words it knows."""
    return WordTokenizer(vocabulary)


# Seconds after which a worker without a packing task gives the tokenizer's memory back to other work.
IDLE_SECONDS = 2
_release: list[threading.Timer] = []


def _borrow_tokenizer(vocabulary: bytes) -> WordTokenizer:
    while _release:
        _release.pop().cancel()
    return _tokenizer(vocabulary)


def _return_tokenizer() -> None:
    timer = threading.Timer(IDLE_SECONDS, _tokenizer.cache_clear)
    timer.daemon = True
    timer.start()
    _release.append(timer)


class Packer:
    """Places examples one after another and gives back finished sequences as lists of pieces."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.waiting: list[list] = []  # doc_id, start, ids, tokens of the document, first ids without loss
        self.sizes = np.zeros((0, 3))

    def add(self, doc_id: int, ids: bytes, no_loss: int) -> Iterator[list[tuple]]:
        tokens, start, full = len(ids) // 4, 0, self.limits.tokens
        while tokens - start >= full and self._loss(start, full, no_loss) <= self.limits.loss_tokens:
            yield [(doc_id, start, full, ids[4 * start : 4 * (start + full)], tokens, 0, self._loss(start, full, no_loss))]
            start += full
        if start < tokens:
            self.waiting.append([doc_id, start, ids[4 * start :], tokens, no_loss])
        if len(self.waiting) >= self.limits.waiting:
            yield from self._pack(self.limits.waiting // 2)

    def finish(self) -> Iterator[list[tuple]]:
        yield from self._pack(0)

    @staticmethod
    def _loss(start: int, length: int, no_loss: int) -> int:
        return max(0, start + length - max(start, no_loss))

    def _pack(self, leave: int) -> Iterator[list[tuple]]:
        """Fill sequences until ``leave`` examples wait."""
        while len(self.waiting) > leave:
            total = sum(len(w[2]) for w in self.waiting) // 4
            # What is left in the end goes into sequences of a power of two, which need no padding.
            room = min(self.limits.tokens, 1 << (total.bit_length() - 1))
            yield self._fill(room)

    def _fill(self, room: int) -> list[tuple]:
        limits = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        left = np.array([room, self.limits.segments, self.limits.loss_tokens], float)
        demand = np.array([(len(w[2]) // 4, 1, self._loss(w[1], len(w[2]) // 4, w[4])) for w in self.waiting], float)
        placed, pieces, offset = np.zeros(len(demand), bool), [], 0
        while left[0] >= 1 and left[1] >= 1:
            fits = ~placed & (demand <= left).all(axis=1)
            if left[1] == 1:
                fits &= demand[:, 0] == left[0]  # the last segment has to fill the sequence
            if fits.any():
                score = np.where(fits, (demand / limits) @ (left / limits), -1.0)
                i = int(score.argmax())
                length = int(demand[i, 0])
            else:
                i = int(np.where(placed, -1.0, demand[:, 0]).argmax())
                if placed[i]:
                    break
                spare = max(0, self.waiting[i][4] - self.waiting[i][1]) + int(left[2])
                length = min(int(left[0]), int(demand[i, 0]), spare)
                if not length:
                    break
            doc_id, start, ids, tokens, no_loss = self.waiting[i]
            loss = self._loss(start, length, no_loss)
            pieces.append((doc_id, start, length, ids[: 4 * length], tokens, offset, loss))
            offset += length
            left -= (length, 1, loss)
            if length == demand[i, 0]:
                placed[i] = True
            else:
                self.waiting[i] = [doc_id, start + length, ids[4 * length :], tokens, no_loss]
                demand[i] = (demand[i, 0] - length, 1, demand[i, 2] - loss)
        self.waiting = [w for w, gone in zip(self.waiting, placed) if not gone]
        return pieces


def pack_documents(documents: DataFrame, vocabulary: bytes, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and pack all ids into sequences.

    ``documents`` has ``doc_id``, ``text`` and, for instruction data,
    optionally ``no_loss_tokens``: how many of its first ids bear no loss.
    ``vocabulary`` is the content of a tokenizers JSON file.  A null or empty
    text is its end id alone.  Returns one row per piece; ``ids`` holds its
    little-endian unsigned 32-bit ids.  Every id lies in exactly one piece.
    Only the last sequences of a task are shorter than ``limits.tokens``, and
    these have a power of two of ids unless another limit ends them first.
    """
    no_loss = F.col("no_loss_tokens").cast("long") if "no_loss_tokens" in documents.columns else F.lit(0).cast("long")
    end = np.array([end_id], "<u4").tobytes()
    names = [c.split()[0] for c in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _borrow_tokenizer(vocabulary), Packer(limits)
        number, rows, size = TaskContext.get().partitionId() << 40, [], 0

        def table() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for c, n in zip(columns, names)], names=names)

        def sequences() -> Iterator[list[tuple]]:
            for batch in batches:
                for doc_id, text, skip in zip(batch.column("doc_id"), batch.column("text"), batch.column("no_loss").to_pylist()):
                    yield from packer.add(doc_id.as_py(), tokenizer.encode(text.as_py() or b"") + end, skip or 0)
            yield from packer.finish()

        for pieces in sequences():
            rows += [(*p[:5], number, *p[5:]) for p in pieces]
            size += sum(len(p[3]) for p in pieces)
            number += 1
            if size > 4 << 20:
                yield table()
                rows, size = [], 0
        yield table()
        _return_tokenizer()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), no_loss.alias("no_loss")).mapInArrow(run, PIECES)
