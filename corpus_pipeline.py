"""A corpus made ready for training: good documents, without repeats, mixed by source and packed into sequences.

Each stage takes what the one before has kept.  ``run`` writes every stage's documents to the shared
checkpoint folder and reads them again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navsentry.llm import line_dedup, mixing, near_duplicates, packing, quality_net
from navsentry.session import tables_root

# Below one half, since a good document lost costs more than a bad one kept.
KEEP_FROM = 0.3


def _keeping_columns(docs: DataFrame, operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operate`` leaves of ``docs``; columns that are named like one of its results keep their own values."""
    needed = ("doc_id", "text")
    apart = {c: c if c in needed else f"_own_{c}" for c in docs.columns}
    return operate(docs.withColumnsRenamed(apart)).select(*(F.col(own).alias(c) for c, own in apart.items()))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the byte-level classifier does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _keeping_columns(docs, lambda own: quality_net.quality_classifier(own, labels, keep=own.columns).filter(F.col("score") >= KEEP_FROM))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document or line already has."""
    left = _keeping_columns(docs, line_dedup.drop_repeated_lines)
    return left.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else left


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weights of the sources ask for."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", distinct_lines),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{tables_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
