"""Shards of nearly equal bytes, by a histogram sort: find the borders by counting, then move rows once.

Rows are ordered by a key made of hashes of their text and their id.  To find the borders between shards,
every partition counts the bytes it holds between candidate keys; around each border the candidates get
closer until the bytes below it are right within a tolerance.  Equal texts have neighbouring keys and
share a shard, unless they take more than ``WHOLE_GROUP`` of one: then a border may run among them.

A row's size is the UTF-8 length of its text plus one; null counts as an empty text.  Repeated rows are
placed like all others.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navsentry.llm.frames import settle

SHARDS = 16
TOLERANCE = 0.001  # of a shard's bytes
WHOLE_GROUP = 0.1  # of a shard's bytes, up to which equal texts stay together
PROBES = 64  # candidates around each border in a round
SLOT_ROWS = 100_000
_LOW = (1 << 24) - 1


def _size(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def _order(text: str, key: str) -> Column:
    """The upper 40 bits come from the text, the lower 24 from the id."""
    return (F.xxhash64(F.coalesce(F.col(text), F.lit(""))).bitwiseAND(F.lit(~_LOW))
            .bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit(_LOW))))


def _bytes_below(rows: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact bytes of the rows whose key is below each of the sorted ``probes``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(probes) + 1, dtype=np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(), side="right")
            np.add.at(total, at, batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "bytes"])

    counted = rows.mapInArrow(count, "at bigint, bytes bigint").groupBy("at").agg(F.sum("bytes")).collect()
    total = np.zeros(len(probes) + 1, dtype=np.int64)
    for at, found in counted:
        total[at] = found
    return np.cumsum(total)[:-1]


def borders(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE, text: str = "text",
            key: str = "doc_id") -> list[int]:
    """The keys at which shards 1, 2, ... begin, each right within ``tolerance`` of a shard's bytes."""
    rows = settle(docs.select(_order(text, key).alias("key"), _size(text).alias("size")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / shards for i in range(1, shards)]
    low, high = [-(1 << 63)] * len(goals), [(1 << 63) - 1] * len(goals)
    step = [_LOW + 1] * len(goals)  # borders lie between different texts as long as that is even enough
    found: dict[int, int] = {}
    while len(found) < len(goals):
        tried = {i: sorted({low[i] + (high[i] - low[i]) * k // PROBES // step[i] * step[i] for k in range(1, PROBES)} | {low[i], high[i]})
                 for i in range(len(goals)) if i not in found}
        probes = sorted(set().union(*tried.values()))
        below = dict(zip(probes, _bytes_below(rows, np.array(probes, dtype=np.int64)).tolist(), strict=True))
        for i, keys in tried.items():
            nearest = min(keys, key=lambda k: abs(below[k] - goals[i]))
            group = below[high[i]] - below[low[i]] if high[i] - low[i] <= step[i] else None
            if (abs(below[nearest] - goals[i]) <= tolerance * total / shards or high[i] - low[i] <= 1
                    or group is not None and group <= WHOLE_GROUP * total / shards):
                found[i] = nearest
            elif group is not None and step[i] > 1:
                step[i] = 1
            else:
                low[i] = max((k for k in keys if below[k] <= goals[i]), default=low[i])
                high[i] = min((k for k in keys if below[k] > goals[i]), default=high[i])
    return [found[i] for i in range(len(goals))]


def shard(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE, text: str = "text", key: str = "doc_id",
          keep: Sequence[str] = ("doc_id",), slot_rows: int = SLOT_ROWS) -> DataFrame:
    """The ``keep`` columns with each row's ``size``, ``text_crc32``, ``shard`` and ``slot`` (its place there).

    Rows move once, to parts of about ``slot_rows`` rows within their shard; the parts' row counts give
    each part its first slot.
    """
    found = borders(docs, shards, tolerance, text, key)
    parts = max(1, -(-docs.count() // (shards * slot_rows)))
    own = _order(text, key)
    where = sum(((own >= F.lit(b)).cast("int") for b in found), F.lit(0)) if found else F.lit(0)
    kept = [c for c in keep if c not in ("size", "text_crc32", "shard", "slot")]
    rows = docs.select(*kept, _size(text).alias("size"), F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
                       where.alias("shard"), own.alias("_key"), F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("_part"))
    counts = rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_key"))
    return (rows.withColumn("_place", place).join(F.broadcast(first), ["shard", "_part"])
            .select(*kept, "size", "text_crc32", "shard", (F.col("_first") + F.col("_place") - 1).alias("slot")))
