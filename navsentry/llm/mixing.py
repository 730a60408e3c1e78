"""Mix sources to target weights by dependent rounding, so that every source meets its share of words.

A source whose target is 2.3 times its size takes each of its documents twice and 30% of them once more.
Which ones is settled in pairs: a random transfer of words between two fractional documents makes one of
them whole (taken or not) and leaves the source's total as it was.  Each group of documents ends with one
fractional document at most; those meet again higher up a tree, and the last one of a source is rounded.
A source would then miss its target by up to half of one document, so a few last choices are changed to
make up for it.

A null source is a source of its own, the last in order.  Null texts have no words; documents without words
are taken as often as the whole part of their source's rate says.  Equal rows are taken equally often.  The
choice depends on the rows alone, not on their order or partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navsentry.llm.frames import settle
from navsentry.operators.ranking import with_row_number

WORDS = r"[^\x20\x09-\x0D]+"
GROUP_DOCS = 2_000
_SEED = 11


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Per source: ``_source`` (its rank), size, and target words.

    The weights repeat over the sources in order and share the words of all sources.  A target stops at
    ``max_repeats`` times its source's size; the excess is shared again by weight until none is above.
    """
    totals = sizes.groupBy("_name").agg(F.sum(F.col("size") * F.col("_rows")).alias("source_size"), F.sum("_rows").alias("_docs"))
    ranked = with_row_number(totals, [F.col("_name").asc_nulls_last()], "_source", start=0)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_source") % len(weights) + 1).cast("int"))
    ranked = settle(ranked.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(max_repeats)))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        above = F.lit(level) * F.col("_weight") >= F.col("_cap")
        n, held, free = ranked.agg(F.count(F.when(above, 1)), F.coalesce(F.sum(F.when(above, F.col("_cap"))), F.lit(0.0)),
                                   F.coalesce(F.sum(F.when(~above, F.col("_weight"))), F.lit(0.0))).first()
        if n == capped or not free:
            break
        capped, level = n, max(level, (total - held) / free)
    if not free:
        level = float("inf")
    return ranked.select("_name", "_source", "source_size", "_docs",
                         F.least(F.lit(level) * F.col("_weight"), F.col("_cap")).alias("target"))


def _settle_pairs(sizes: np.ndarray, parts: np.ndarray, rng: np.random.Generator) -> int:
    """Make all but one of the fractional ``parts`` 0 or 1 in place, keeping the sum of size times part.

    Returns the position of the one left, or -1.
    """
    kept = -1
    chances = rng.random(len(parts))
    for i in range(len(parts)):
        if not 1e-9 < parts[i] < 1 - 1e-9:
            parts[i] = round(parts[i])
            continue
        if kept < 0:
            kept = i
            continue
        a, b = sizes[kept], sizes[i]
        up = min((1 - parts[kept]) * a, parts[i] * b)  # words that may move to the kept one
        down = min(parts[kept] * a, (1 - parts[i]) * b)
        moved = up if chances[i] * (up + down) < down else -down
        parts[kept] += moved / a
        parts[i] -= moved / b
        if 1e-9 < parts[i] < 1 - 1e-9:
            parts[kept], kept = round(parts[kept]), i
        else:
            parts[i] = round(parts[i])
            if not 1e-9 < parts[kept] < 1 - 1e-9:
                parts[kept], kept = round(parts[kept]), -1
    return kept


def _nearest(words: np.ndarray, parts: np.ndarray, fractional: np.ndarray, wanted: float) -> np.ndarray:
    """Change single choices among the ``fractional`` documents while that brings the words taken nearer to ``wanted``."""
    missing = wanted - float(parts @ words)
    while fractional.any():
        gain = np.where(fractional, np.where(parts == 0, words, -words), 0)
        best = int(np.argmin(np.abs(missing - gain)))
        if abs(missing - gain[best]) > abs(missing) - 0.5:
            break
        parts[best] = 1 - parts[best]
        missing -= float(gain[best])
    return parts


def _choosing(level: int, columns: list[str]) -> Callable[[pa.Table], pa.Table]:
    """Settles one group of a source's documents; the one left fractional stays open if other groups remain."""

    def choose(rows: pa.Table) -> pa.Table:
        # Largest first: the document left over at the end tends to be a small one.
        words = rows["size"].to_numpy() * rows["_rows"].to_numpy()
        rows = rows.take(np.lexsort((rows["_row"].to_numpy(), -words)))
        words = rows["size"].to_numpy() * rows["_rows"].to_numpy()
        parts = rows["_part"].to_numpy().copy()
        rng = np.random.default_rng([_SEED, level, rows["_source"][0].as_py(), rows["_group"][0].as_py()])
        wanted, fractional = float(parts @ words), (parts > 1e-9) & (parts < 1 - 1e-9)
        left = np.arange(len(parts)) == _settle_pairs(words.astype(np.float64), parts, rng)
        if rows["_groups"][0].as_py() == 1:
            left[:] = False
            parts = _nearest(words, np.round(parts), fractional, wanted)
        found = {"_part": parts, "_open": left,
                 "copies": rows["copies"].to_numpy() + np.where(left, 0, np.round(parts)).astype(np.int64)}
        return pa.table([pa.array(found[c]) if c in found else rows[c] for c in columns], columns)

    return choose


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3.0, text: str = "text",
                source: str = "source", key: str = "doc_id", group_docs: int = GROUP_DOCS) -> DataFrame:
    """How often to take each document: key, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    One row per row of ``docs``; ``_row`` identifies rows with equal key, source and text.
    """
    sizes = settle(
        docs.select(F.col(key).alias("_key"), F.col(source).alias("_name"), F.xxhash64(key, source, text).alias("_row"),
                    F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size"))
        .groupBy("_key", "_name", "_row", "size").agg(F.count(F.lit(1)).alias("_rows")))
    targets = settle(source_targets(sizes, weights, max_repeats))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.ceil(F.col("_docs") / group_docs)
    waiting = (_with_targets(sizes, targets)
               .withColumn("copies", F.floor(rate).cast("bigint"))
               .withColumn("_part", F.when(F.col("size") > 0, rate - F.col("copies")).otherwise(0.0))
               .withColumn("_groups", groups.cast("int"))
               .withColumn("_group", F.pmod(F.col("_row"), F.col("_groups")).cast("int"))
               .drop("_docs"))
    schema = T.StructType([*waiting.schema.fields, T.StructField("_open", T.BooleanType())])
    done, level = [], 0
    while True:
        placed = settle(waiting.groupBy("_source", "_group").applyInArrow(_choosing(level, schema.fieldNames()), schema))
        done.append(placed.filter(~F.col("_open")))
        waiting = (placed.filter("_open").drop("_open")
                   .withColumn("_groups", F.ceil(F.col("_groups") / group_docs).cast("int"))
                   .withColumn("_group", F.pmod(F.col("_group"), F.col("_groups")).cast("int")))
        level += 1
        if waiting.isEmpty():
            break
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return (result.withColumn("_each", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))))
            .select(F.col("_key").alias(key), "_row", "size", "source_size", "target", "copies"))


def _with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Attach each row's source target; the join splits a source that holds much of the corpus."""
    named = targets.withColumnRenamed("_name", "_other")
    return sizes.join(named, sizes["_name"].eqNullSafe(named["_other"])).drop("_name", "_other")


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; rows not taken are gone."""
    chosen = (mix_sources(docs, text=text, source=source, key=key, **options).filter("copies > 0")
              .select(F.col(key).alias("_key"), "_row", F.col("copies").alias("_copies")).dropDuplicates(["_key", "_row"]))
    rows = docs.withColumn("_own", F.xxhash64(key, source, text))
    return (rows.join(chosen, (rows["_own"] == chosen["_row"]) & rows[key].eqNullSafe(chosen["_key"]))
            .withColumn("_each", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*docs.columns))
