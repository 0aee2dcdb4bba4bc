"""One query per operator over a folder of tables, ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import benchmark_overlap, context_tree, divergence, host_trust, merge_dropout, nn_descent, packing, repeated_phrases, simhash, site_style, toxicity
from carelake.llm.storage import read_table
from carelake.sources.tables import table_path

# Folder of public tokenizer files.
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name))


def _fold(parts: int) -> Column:
    """Fixed fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _vocabulary(name: str, folder: str) -> bytes:
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = site_style.extract_main_text(_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the texts of fold 0 are held out from training."""
    documents = _table(spark, root, "documents")
    model = toxicity.fit(documents, _table(spark, root, "labels").where(_fold(5) != 0))
    return toxicity.toxic_scores(documents, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, root: str, tokenizers: str = TOKENIZERS) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), _vocabulary("word_bpe_49k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document under the distribution rules."""
    return divergence.quality_verdicts(_table(spark, root, "documents"))


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by URL rules and host trust."""
    return host_trust.url_verdicts(_table(spark, root, "pages"))


def simhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, root, "documents"))


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; the texts of fold 2 of 7 are held out from the models."""
    scores = context_tree.score_texts(_table(spark, root, "documents"), _fold(7) != 2)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def dropout_pieces(spark: SparkSession, root: str, tokenizers: str = TOKENIZERS) -> DataFrame:
    """Pieces of every document under seeded merge-dropout."""
    return merge_dropout.encode_texts(_table(spark, root, "documents"), _vocabulary("piece_bpe_32k.model", tokenizers))


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to passages of 50 words that earlier documents have, and a checksum of the rest."""
    kept = repeated_phrases.remove_repeats(_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def vector_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Number of links and near-duplicate group of every vector."""
    return nn_descent.vector_groups(_table(spark, root, "embeddings"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in windows of benchmark items, and a checksum of these items' ids."""
    found = benchmark_overlap.find_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    named = found.item_sets.select("item_set", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"))
    return found.documents.join(named, "item_set", "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
