"""Quality rules: plain counts, and distance of a text's make-up from its language.

Each text gives two histograms: classes of characters and common words.  The
reference of a language is the mean histogram over its distinct profiles, so
that a mass of copies does not become the norm.  A text whose Jensen-Shannon
distance from the reference of its language is too large is rejected; texts
below a minimum length are too noisy for the comparison and pass it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import Scratch
from carelake.llm.words import gram_hashes, mix, slices, split_words

SYMBOLS = "#*$%&|<>"
# Bytes of text counted at a time; the counts take some 60 bytes for each.
SLICE_BYTES = 1 << 20

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that it was for on are as with he be at by this had not but from or have an they which "
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son "
    "der die und den von zu das mit sich auf ist im dem nicht ein eine als auch es werden aus er hat dass sie nach bei "
    "el y los del las por con no su para una al lo como o pero sus le ha me si sin sobre este ya entre"
)

# Classes of characters, by UTF-8 byte; continuation bytes belong to the character before.
LOWER, UPPER, DIGIT, SPACE, POINT, SIGN, OTHER = range(7)


def _classes() -> np.ndarray:
    table = np.full(256, SIGN, np.uint8)
    for chars, kind in (("abcdefghijklmnopqrstuvwxyz", LOWER), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER), ("0123456789", DIGIT), (" \t\n\v\f\r", SPACE), (".,;:!?'\"()-", POINT)):
        table[list(chars.encode())] = kind
    table[0xC0:] = OTHER
    table[0x80:0xC0] = 255
    return table


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    # Shorter texts are not compared with the reference.
    min_chars_compared: int = 200
    min_words_compared: int = 40
    max_char_distance: float = 0.18
    max_word_distance: float = 0.5


def _vocabulary() -> tuple[np.ndarray, int]:
    """Sorted hashes of the common words."""
    hashes = split_words(pa.array([" ".join(sorted(set(COMMON_WORDS.split())))])).hashes()
    return np.sort(hashes), len(hashes)


def text_profiles(documents: DataFrame, window: int = 5) -> DataFrame:
    """Counts and histograms of every whole text; a null text has no words.

    Returns ``doc_id``, ``lang``, ``n_words``, ``n_chars``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``chars`` and ``words`` (arrays).
    """
    counts = ("n_words", "n_chars", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in counts) + ", chars array<int>, words array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, symbols = _classes(), np.isin(np.arange(256), list(SYMBOLS.encode()))
        common, n_common = _vocabulary()
        for batch in slices(batches, "text", SLICE_BYTES):
            n = batch.num_rows
            split = split_words(batch.column("text"))
            owner = np.repeat(np.arange(n), np.diff(split.offsets))
            kind = classes[split.data]
            whole = kind != 255
            chars = np.bincount(owner[whole] * 7 + kind[whole], minlength=7 * n).reshape(n, 7)
            per_text = lambda mask: np.bincount(owner[mask], minlength=n)

            grams = gram_hashes(split.hashes(), window)
            same = split.text[: len(grams)] == split.text[window - 1 :][: len(grams)]
            at = np.flatnonzero(same)
            keys = grams[at] ^ mix(split.text[at].astype(np.uint64) + np.uint64(1))
            _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
            edge = np.zeros(len(split.text) + 1, np.int64)
            repeated = at[times[back] > 1]
            np.add.at(edge, repeated, 1)
            np.add.at(edge, repeated + window, -1)
            covered = np.cumsum(edge)[:-1] > 0

            known = split_words(batch.column("text"), lower=True).hashes()
            place = np.minimum(np.searchsorted(common, known), n_common - 1)
            place = np.where(common[place] == known, place, n_common)
            words = np.bincount(split.text * (n_common + 1) + place, minlength=n * (n_common + 1)).reshape(n, -1)

            dup_lines = []
            for text in batch.column("text").to_pylist():
                lines = [x for x in (text or b"").split(b"\n") if x and not x.isspace()]
                dup_lines.append(len(lines) - len(set(lines)))
            values = (split.counts, chars.sum(1), chars.sum(1) - chars[:, SPACE], per_text(symbols[split.data]), np.array(dup_lines), np.bincount(split.text[covered], minlength=n))
            lists = [
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * x.shape[1], pa.int32()), pa.array(x.ravel(), pa.int32())) for x in (chars, words)
            ]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("lang"), *(pa.array(v, pa.int64()) for v in values), *lists],
                names=["doc_id", "lang", *counts, "chars", "words"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, schema)


def _shares(counts: str, total: str) -> Column:
    """A histogram as shares of its total, which is another column."""
    return F.transform(counts, lambda x: x / F.col(total))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of shares."""
    term = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: term(x, (x + y) / 2) + term(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2))


def _mean_profiles(profiles: DataFrame) -> DataFrame:
    mean = lambda name, total, n: F.array(*(F.avg(F.col(name)[i] / F.col(total)) for i in range(n)))
    return profiles.groupBy("lang").agg(
        mean("chars", "n_chars", 7).alias("char_ref"), mean("words", "n_words", _vocabulary()[1] + 1).alias("word_ref")
    )


def _distances() -> tuple[Column, Column]:
    """Distances of a profile's characters and common words from the references beside it."""
    return _distance(_shares("chars", "n_chars"), F.col("char_ref")), _distance(_shares("words", "n_words"), F.col("word_ref"))


def language_references(profiles: DataFrame, scratch: Scratch, rules: Rules = Rules()) -> DataFrame:
    """Reference histograms (``char_ref``, ``word_ref``) of each ``lang``.

    Each distinct profile of enough length counts once.  The mean of all of
    them still holds the junk; the reference is the mean of the half that
    lies nearest to it.
    """
    long_enough = profiles.where((F.col("n_words") >= rules.min_words_compared) & (F.col("word_chars") >= rules.min_chars_compared))
    distinct = scratch.store(long_enough.select("lang", "n_chars", "n_words", "chars", "words").distinct())
    first = scratch.store(_mean_profiles(distinct))
    ranked = scratch.store(distinct.join(first, "lang").select(*distinct.columns, sum(_distances()).alias("away")))
    middle = scratch.store(ranked.groupBy("lang").agg(F.percentile_approx("away", 0.5).alias("middle")))
    return scratch.store(_mean_profiles(ranked.join(middle, "lang").where("away <= middle")))


def quality_verdicts(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Counts, distances and verdict of every document.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``; other columns are
    ignored.  ``base_failed``: too few words or too many words in repeated
    windows.  ``char_distance`` and ``word_distance`` are null where the text
    is too short to compare or its language has no reference.  Null languages
    form a language of their own.
    """
    scratch = Scratch(documents.sparkSession, "quality")
    profiles = scratch.store(text_profiles(documents, rules.window))
    references = language_references(profiles, scratch, rules)
    guard = (F.col("n_words") >= rules.min_words_compared) & (F.col("word_chars") >= rules.min_chars_compared)
    char_distance, word_distance = _distances()
    compared = profiles.join(references, "lang", "left").select(
        *(c for c in profiles.columns if c not in ("lang", "n_chars", "chars", "words")),
        ((F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))).alias("base_failed"),
        F.when(guard, char_distance).alias("char_distance"),
        F.when(guard, word_distance).alias("word_distance"),
    )
    near = (F.coalesce("char_distance", F.lit(0.0)) <= rules.max_char_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= rules.max_word_distance)
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "char_distance", "word_distance",
    )
