"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navsentry.llm.text import Texts, slices
from navsentry.session import checkpoint_dir, tables_root


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there.

    Later steps neither compute it again nor lose it with an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``settle``, as a compressed table: for frames about as large as the corpus."""
    spark = df.sparkSession
    folder = f"{tables_root(spark)}/corpus-{uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def remainder(key: str, parts: int) -> Column:
    """CRC-32 of the key as text, modulo ``parts``: a split of the rows that never moves."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % parts


def map_texts(docs: DataFrame, text: str, keep: Sequence[str], results: str,
              compute: Callable[[Texts], Sequence[np.ndarray]]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the columns ``results`` (DDL) computed from each whole text.

    ``compute`` gets many texts at a time and returns one array per result column.  A kept
    column named like a result is replaced by it.  The text itself returns from Python only
    if ``keep`` names it.
    """
    added = T.StructType.fromDDL(results)
    kept = [c for c in keep if c not in added.fieldNames()]
    chosen = docs.select(*kept, *([] if text in kept else [text]))
    schema = T.StructType([chosen.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in slices(batch.column(text)):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(x) for x in compute(texts)], names=schema.fieldNames())

    return chosen.mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int,
                    text: str = "text", key: str = "doc_id") -> pd.DataFrame:
    """Up to ``per_class`` labelled texts of each class (0 and 1), to fit a classifier on.

    The rows with the smallest hashes of their keys are taken, whatever the size of the corpus, so
    the sample is the same on every run.  Longer texts than ``max_chars`` are left out of the sample,
    which bounds its size; they are scored like all others.  Columns: ``text`` and ``label``.
    """
    known = (labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
             .dropDuplicates(["_key"]))
    order = F.xxhash64("_key")
    chosen = known.filter("label = 0").orderBy(order, "_key").limit(per_class).unionByName(
        known.filter("label = 1").orderBy(order, "_key").limit(per_class))
    found = (docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .filter(F.length("text") <= max_chars)
             .join(F.broadcast(chosen), "_key"))
    return (found.toPandas().sort_values(["_key", "text"]).drop_duplicates("_key")[["text", "label"]]
            .reset_index(drop=True))
