"""The corpus operators applied to a folder of tables: one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navsentry.llm import (
    infilling, line_dedup, lm_scoring, mixing, near_duplicates, packing, quality_net, quality_rules, sharding, sketch_dedup,
    templates, vector_search)
from navsentry.llm.frames import remainder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, by a network over its bytes."""
    scored = quality_net.quality_classifier(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.select("doc_id", quality_net.held_out().alias("held_out"), "score", "predicted")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard, of 16 with nearly equal bytes, and its slot there."""
    placed = sharding.shard(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without what its site repeats."""
    return templates.extract_text(_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return vector_search.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document under a model of the corpus, and under single-word counts."""
    held_out = remainder("doc_id", 5) == 1
    scored = lm_scoring.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near-duplicate texts, its copies and its links to different texts."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, one of an earlier document or line."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_repeats", "text")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document as a fill-in-the-middle example and of the text rebuilt from it."""
    examples = infilling.restored(infilling.fill_in_middle(_table(spark, data_dir, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("restored", 256).alias("restored_sha256"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one that stays."""
    return sketch_dedup.near_copies(_table(spark, data_dir, "documents"))
