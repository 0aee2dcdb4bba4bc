"""Toxicity: gradient-boosted trees over dense features of a text, with calibrated scores.

The features are densities: toxic vocabulary, how close it stands to second-
person words, capitals, punctuation and disguised spellings.  The vocabulary
is learned from labelled texts, as words and beginnings of words, so it covers
inflected forms and any language that has labels.  Half of the
labelled sample serves the lexicon, a quarter the trees and a quarter the
isotonic calibration, so none learns from texts that an earlier step has seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from carelake.llm.storage import Scratch

# Second-person words of English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch tú ti tus usted ustedes vosotros".split()
)

FEATURES = (
    "hits", "hit_density", "evidence_density", "strongest", "hits_near_you", "you_density",
    "capitals", "exclamations", "punctuation", "disguised_density", "disguised_hits", "log_words",
)

# Signs that stand for letters in disguised words.
_DISGUISE = str.maketrans("013457@$!|", "oieastasii")
_LETTERS = re.compile(r"[^\W\d_]+")
_HIDDEN = re.compile(r"[^\W\d_][\d@$!|*#.-]+[^\W\d_]")
_UPPER = bytes(range(65, 91))
_POINTS = b"!?.,;:'\"()[]{}*#%&$@|~^_-+=<>/\\"


@dataclass(frozen=True)
class Training:
    """How the model is learned."""

    # About so many labelled texts are drawn, by hash of their id.
    max_labelled: int = 30_000
    # Beginnings of words that may enter the lexicon, in characters.
    prefixes: tuple[int, ...] = (3, 4, 5, 6)
    # A lexicon entry is in so many toxic texts at least, and so much likelier there (natural logarithm).
    min_texts: int = 4
    min_log_odds: float = 2.0
    max_lexicon: int = 5_000
    trees: int = 15
    depth: int = 3


@dataclass
class Model:
    """A fitted model; ``constant`` is the score of every text if the labels had one class only."""

    lexicon: dict[str, float] = field(default_factory=dict)
    prefixes: tuple[int, ...] = ()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0


def _plain(word: str) -> tuple[str, bool]:
    """Letters of a word in lower case, and whether signs inside it hid some of them."""
    if word.isalpha():
        return word.lower(), False
    hidden = bool(_HIDDEN.search(word))
    if hidden:
        word = word.translate(_DISGUISE)
    found = _LETTERS.findall(word.lower())
    return ("".join(found) if hidden else max(found, key=len, default="")), hidden


def _stems(word: str, prefixes: tuple[int, ...]) -> set[str]:
    """The word itself and its beginnings, which carry a trailing ``-``."""
    return {word, *(word[:k] + "-" for k in prefixes if len(word) > k)} if word else set()


def _text_stems(labelled: DataFrame, prefixes: tuple[int, ...]) -> DataFrame:
    """In how many toxic and clean texts each stem stands: ``stem``, ``toxic``, ``clean``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {_plain(w)[0] for w in set((text or "").split())}
                found[int(toxic)].update(set().union(*(_stems(w, prefixes) for w in words)))
            stems = list(found[0].keys() | found[1].keys())
            yield pa.record_batch(
                [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in (found[1], found[0]))],
                names=["stem", "toxic", "clean"],
            )

    return labelled.select("text", "toxic").mapInArrow(run, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _lexicon(labelled: DataFrame, how: Training) -> dict[str, float]:
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_toxic, n_clean = totals[0] or 0, totals[1] or 0
    if not n_toxic or not n_clean:
        return {}
    odds = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1)))
    best = (
        _text_stems(labelled, how.prefixes)
        .where(F.col("toxic") >= how.min_texts)
        .select("stem", "toxic", odds.alias("odds"))
        .where(F.col("odds") >= how.min_log_odds)
        .orderBy(F.desc(F.col("toxic") * F.col("odds")), "stem")
        .limit(how.max_lexicon)
    )
    return {r.stem: r.odds for r in best.collect()}


def text_features(documents: DataFrame, lexicon: dict[str, float], prefixes: tuple[int, ...]) -> DataFrame:
    """Replace ``text`` by ``features``, an array in the order of ``FEATURES``; null and empty texts give zeros."""
    keep = [f for f in documents.schema.fields if f.name != "text"]
    schema = documents.drop("text").schema.add("features", ArrayType(DoubleType()))

    def describe(word: bytes) -> int:
        """Evidence of a word in sixteenths, with flags for second person and disguise below it."""
        plain, hidden = _plain(word.decode("utf-8", "replace"))
        weight = max((lexicon.get(s, 0.0) for s in _stems(plain, prefixes)), default=0.0)
        return round(weight * 16) << 2 | (plain in SECOND_PERSON) << 1 | hidden

    def features(text: bytes, known: dict[bytes, int]) -> list[float]:
        words = text.split()
        if not words:
            return [0.0] * len(FEATURES)
        for w in set(words).difference(known):
            known[w] = describe(w)
        codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        evidence, you, hidden = (codes >> 2) / 16, (codes & 2) > 0, (codes & 1) > 0
        n, hit = len(words), evidence > 0
        near = np.convolve(you, np.ones(11), "same")[: len(words)] > 0 if you.any() and n >= 11 else np.full(n, you.any())
        size = len(text)
        return [
            float(min(hit.sum(), 50)), hit.mean(), evidence.mean(), evidence.max(), float(min((hit & near).sum(), 50)), you.mean(),
            1 - len(text.translate(None, _UPPER)) / size, text.count(b"!") / size, 1 - len(text.translate(None, _POINTS)) / size,
            hidden.mean(), float(min((hit & hidden).sum(), 50)), math.log1p(n),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                rows.append(features(text.as_py() or b"", known))
                if len(known) > 500_000:
                    known.clear()
            yield pa.record_batch([*(batch.column(f.name) for f in keep), pa.array(rows, pa.list_(pa.float64()))], names=[*(f.name for f in keep), "features"])

    return documents.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, schema)


def _margin(model: GBTClassificationModel, described: DataFrame) -> DataFrame:
    ready = described.withColumn("features", array_to_vector("features"))
    return model.transform(ready).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("features", "rawPrediction", "probability", "prediction")


def fit(documents: DataFrame, labels: DataFrame, how: Training = Training()) -> Model:
    """Learn from the texts of ``documents`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    Null labels are ignored.  The sample is bounded by ``how.max_labelled``,
    so it can be sent to every task that reads the texts.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    labels = labels.where(F.col("toxic").isNotNull()).select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
    place = F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) / (1 << 30)
    share = min(1.0, how.max_labelled / max(1, labels.count()))
    sample = F.broadcast(labels.where(place < share).withColumn("part", F.pmod(F.xxhash64("labelled_id", F.lit(1)), F.lit(4))))
    labelled = scratch.store(documents.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("labelled_id")).select("text", "toxic", "part"))
    classes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        return Model(constant=float(next(iter(classes), 0)))
    lexicon = _lexicon(labelled.where("part < 2"), how)
    described = scratch.store(text_features(labelled.where("part >= 2"), lexicon, how.prefixes))
    tree_rows, calibration_rows = (described.where(F.col("part") == k).coalesce(2) for k in (2, 3))
    if any(rows.select("toxic").distinct().count() < 2 for rows in (tree_rows, calibration_rows)):
        return Model(constant=classes[1] / sum(classes.values()))
    ready = tree_rows.withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=how.trees, maxDepth=how.depth, seed=1).fit(ready)
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(_margin(trees, calibration_rows))
    return Model(lexicon, how.prefixes, trees, calibration)


def toxic_scores(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every whole text."""
    if model.trees is None:
        scored = documents.select("doc_id", F.lit(model.constant).alias("score"))
    else:
        described = text_features(documents.select("doc_id", "text"), model.lexicon, model.prefixes)
        scored = model.calibration.transform(_margin(model.trees, described)).select(
            "doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")).alias("score")
        )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
