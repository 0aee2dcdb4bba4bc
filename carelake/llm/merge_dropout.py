"""SentencePiece BPE with seeded merge-dropout.

A word's symbols are merged best pair first.  When its turn comes, a candidate
merge is skipped with a set chance: a hash keyed by seed, document id, the
word's place in the text and the turn decides.  So every occurrence of a word is
split on its own, and the same seed gives the same pieces again.  Whatever is
skipped, the pieces spell the text: unknown characters become byte pieces, and
decoding returns the input.

Thousands of words are merged side by side, one turn of each at a time, in
numpy arrays.  Only words of very many symbols keep an agenda of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.words import slices

# Stands for a space inside pieces.
SPACE = "▁"
# Pieces with lower scores exist for user symbols, not for merges.
_MIN_SCORE = -1e8
# Symbols of the words that are merged side by side, and words merged at once.
_WIDTHS = (8, 12, 18, 32)
_BLOCK = 1 << 14
# A pair is one number: two symbols of 21 bits.
_SYMBOL_BITS = 21
_NO_MERGE = np.iinfo(np.int32).max
_SLOT_BITS = 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers scattered over their range (the last steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceEncoder:
    """Merges of one SentencePiece model, as arrays.

    A symbol is the id of its piece; characters without a piece have their code
    point above all ids.
    """

    def __init__(self, model: bytes, dropout: float):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.bytes = np.zeros(256, np.uint32)
        ids: dict[str, int] = {}
        scores: dict[str, float] = {}
        for i in range(self.size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not processor.is_control(i) and not processor.is_unknown(i):
                ids[piece] = i
                if processor.get_score(i) > _MIN_SCORE:
                    scores[piece] = processor.get_score(i)
        # The space sign itself may stand in a text; it is no space there and stays alone.
        self.symbols = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, i in ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.symbols[ord(piece)] = i
        self.symbols[32] = ids.get(SPACE, self.size + 32)

        # Better scores have lower ranks, equal ones the same; the last rank is that of no merge.
        self.ranks = np.full(self.size + 1, _NO_MERGE, np.int32)
        self.ranks[[ids[p] for p in scores]] = np.unique([-s for s in scores.values()], return_inverse=True)[1]
        symbol = lambda part: ids.get(part, -1) if len(part) > 1 else int(self.symbols[32 if part == SPACE else ord(part)])
        pairs = {(symbol(p[:i]) << _SYMBOL_BITS) | symbol(p[i:]): ids[p] for p in scores for i in range(1, len(p))
                 if all(len(part) == 1 or part in scores for part in (p[:i], p[i:]))}
        self._keep_pairs(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32))
        self.limit = np.uint64(min(int(dropout * 2**53), 2**53))

    def _keep_pairs(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """A hash table of all pairs; a pair whose slot is taken goes to the next free one."""
        self.slot_bits = max(_SLOT_BITS, int(4 * len(keys)).bit_length())
        self.keys, self.merged = np.full(1 << self.slot_bits, -1, np.int64), np.full(1 << self.slot_bits, -1, np.int32)
        slot = self._slots(keys)
        while keys.size:
            first = np.zeros(len(keys), bool)
            first[np.unique(slot, return_index=True)[1]] = True
            first &= self.keys[slot] < 0
            self.keys[slot[first]], self.merged[slot[first]] = keys[first], merged[first]
            keys, merged, slot = keys[~first], merged[~first], (slot[~first] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.slot_bits)).astype(np.int64)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two symbols make, or -1; -1 stands for no symbol, too."""
        keys = left.astype(np.int64) << _SYMBOL_BITS | right
        slot = self._slots(keys)
        seen = self.keys[slot]
        found = np.where(seen == keys, self.merged[slot], -1)
        going = np.flatnonzero((seen != keys) & (seen >= 0))
        while going.size:
            slot[going] = (slot[going] + 1) & (len(self.keys) - 1)
            seen, wanted = self.keys[slot[going]], keys[going]
            found[going] = np.where(seen == wanted, self.merged[slot[going]], -1)
            going = going[(seen != wanted) & (seen >= 0)]
        return found

    def _skipped(self, words: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
        """Whether words, given by their keys, skip the candidate of a turn."""
        return _mixed(words + np.uint64(0x9E3779B97F4A7C15) * np.asarray(turn + 1, np.uint64)) >> np.uint64(11) < self.limit

    def _merge_block(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Symbols left of each row; -1 stands where none is.  The first and last column hold none."""
        shape = symbols.shape
        now = symbols.ravel()
        after, before = np.arange(1, now.size + 1, dtype=np.int32), np.arange(-1, now.size - 1, dtype=np.int32)
        made = np.append(self._merge(now[:-1], now[1:]), np.int32(-1))
        ranks = self.ranks[made]
        rows, turn = np.arange(len(symbols)), 0
        table = ranks.reshape(shape)
        while rows.size:
            at = table[rows].argmin(1) + rows * shape[1]
            going = ranks[at] < _NO_MERGE
            rows, at = rows[going], at[going]
            skipped = self._skipped(words[rows], turn)
            ranks[at[skipped]] = _NO_MERGE
            left = at[~skipped]
            right = after[left]
            following, previous = after[right], before[left]
            now[left], now[right], ranks[right] = made[left], -1, _NO_MERGE
            after[left], before[following] = following, left
            for first, second in ((left, following), (previous, left)):
                made[first] = new = self._merge(now[first], now[second])
                ranks[first] = self.ranks[new]
            turn += 1
        return now.reshape(shape)

    def _merge_long(self, symbols: list[int], word: np.ndarray) -> list[int]:
        """The same for one word of any length, with its candidates in a heap."""
        n = len(symbols)
        # A word has fewer candidates than three for each symbol.
        skipped = self._skipped(word, np.arange(3 * n))
        after, before, turn = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        found = self._merge(np.array(symbols[:-1]), np.array(symbols[1:]))
        # A candidate holds for as long as its position makes this very candidate.
        made = dict(enumerate(found.tolist()))
        version = [0] * n
        agenda = [(int(self.ranks[m]), i, 0) for i, m in made.items() if m >= 0]
        heapq.heapify(agenda)
        while agenda:
            _, i, drawn = heapq.heappop(agenda)
            if version[i] != drawn:
                continue
            turn += 1
            if skipped[turn - 1]:
                continue
            j = after[i]
            symbols[i], symbols[j] = made[i], -1
            version[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((i, k), (before[i], i)):
                if a < 0:
                    continue
                version[a] += 1
                made[a] = int(self._merge(np.array([symbols[a]]), np.array([symbols[b]]))[0]) if b < n else -1
                if made[a] >= 0:
                    heapq.heappush(agenda, (int(self.ranks[made[a]]), a, version[a]))
        return symbols

    def encode(self, texts: list[str], keys: list[str]) -> list[np.ndarray]:
        """Ids of each text; its key decides what is skipped.  An empty text has none."""
        codes = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32)
        length = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        end = np.cumsum(length)
        symbols = self.symbols[codes]
        start = np.flatnonzero(codes == 32)
        size = np.diff(np.append(start, len(codes)))
        text = np.searchsorted(end, start, "right")
        place = np.arange(len(start)) - np.searchsorted(start, end - length)[text]
        text_keys = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        words = _mixed(text_keys[text] + np.uint64(0xD1B54A32D192ED03) * place.astype(np.uint64))

        shorter = 1
        for width in _WIDTHS:
            chosen = np.flatnonzero((size > shorter) & (size <= width))
            shorter = width
            for i in range(0, len(chosen), _BLOCK):
                block = chosen[i : i + _BLOCK]
                held = np.arange(width) < size[block, None]
                where = (start[block, None] + np.arange(width))[held]
                rows = np.full((len(block), width + 2), -1, np.int32)
                rows[:, 1:-1][held] = symbols[where]
                symbols[where] = self._merge_block(rows, words[block])[:, 1:-1][held]
        for w in np.flatnonzero(size > shorter):
            span = slice(start[w], start[w] + size[w])
            symbols[span] = self._merge_long(symbols[span].tolist(), words[w])

        left = symbols >= 0
        ends = np.append(0, np.cumsum(left))[end]
        return self._ids(symbols[left], ends)

    def _ids(self, symbols: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Ids of texts whose symbols end at ``ends``; characters without a piece are spelled in UTF-8."""
        code = np.where(symbols >= self.size, symbols - self.size, 0)
        n = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        after = np.cumsum(n)
        each = np.repeat(np.arange(len(symbols)), n)
        later = after[each] - 1 - np.arange(len(each))
        lead = np.array([0, 0xC0, 0xE0, 0xF0])[n - 1][each]
        bits = code[each] >> 6 * later
        byte = np.where(later == n[each] - 1, bits | lead, bits & 0x3F | 0x80)
        ids = np.where(symbols[each] < self.size, symbols[each], self.bytes[byte & 0xFF]).astype("<u4")
        return np.split(ids, np.append(0, after)[ends])[:-1]


@lru_cache(maxsize=2)
def _encoder(model: bytes, dropout: float) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(model, dropout)


def encode_texts(documents: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """``doc_id``, ``n_pieces`` and ``ids`` (little-endian unsigned 32-bit) of every whole text.

    ``model`` is the content of a SentencePiece BPE model with byte fallback.
    Copies of a text differ, as do the occurrences of a word in one text.
    Null and empty texts have no pieces; other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model, dropout)
        for batch in slices(batches, "text"):
            docs = batch.column("doc_id")
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()], [f"{seed}/{d}" for d in docs.to_pylist()])
            yield pa.record_batch([docs.cast(pa.int64()), pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())], names=["doc_id", "n_pieces", "ids"])

    return texts.mapInArrow(run, "doc_id long, n_pieces long, ids binary")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            ids = [np.frombuffer(i, "<u4").tolist() for i in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array([processor.decode(i) if i else "" for i in ids], pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
