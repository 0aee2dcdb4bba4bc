"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of input tables.  Its result is written as Parquet and read again
before the next stage, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import divergence, packing, repeated_phrases, simhash, toxicity
from carelake.llm.storage import Scratch, read_table
from carelake.sources.tables import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not in ``rejected``, which is stored first so that its size is known."""
    ids = Scratch(docs.sparkSession, "rejected").store(rejected.select("doc_id"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the model learned from the labelled ones calls toxic."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _without(docs, toxicity.toxic_scores(docs, model).where("predicted = 1"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    return _without(docs, divergence.quality_verdicts(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates; rows that repeat an id become one."""
    groups = simhash.simhash_groups(docs)
    return _without(docs, groups.where("doc_id <> component_id")).dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of documents that an earlier document has."""
    kept = repeated_phrases.remove_repeats(docs).select("doc_id", "text")
    joined = docs.drop("text", "n_chars").join(kept, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return joined.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return packing.pack_documents(docs, file.read())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
