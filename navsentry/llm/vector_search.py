"""Exact top-k inner products of a set of query vectors against all vectors, with whole blocks pruned by bounds.

Vectors are dealt into blocks of similar ones.  A block's largest and smallest value in each dimension bound the
score that any of its vectors can reach for a query.  Each query is first scored on the block with the
highest bound; its k-th best score there rules out every block whose bound is lower, and only the others are scored.

Components become ``floor(256 * x)``.  Vectors that are null, or hold null or non-finite components, take no part.
Vectors of fewer dimensions than others count as zero in the missing ones.  A query's own id is no candidate for it.
Ties go to the smaller id.  Equal vectors are scored once: of each only the k + 1 smallest ids can be among a
query's best, so a vector that fills a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navsentry.llm.frames import settle

BLOCK_VECTORS = 1024
MAX_BLOCKS = 4096  # bounds the table of block bounds that every task gets
PIVOTS = 64
_EXACT = float(1 << 53)


def _quantised(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions of the valid vectors, and those vectors as whole numbers."""
    rows, found = [], []
    for i, value in enumerate(column):
        if value.is_valid and value.values.null_count == 0:
            x = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all():
                rows.append(i), found.append(np.floor(256 * x))
    return np.array(rows, dtype=np.int64), found


def _matrix(values: list[bytes], width: int) -> np.ndarray:
    found = np.zeros((len(values), width))
    for i, value in enumerate(values):
        x = np.frombuffer(value, dtype=np.float64)
        found[i, :len(x)] = x
    return found


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < _EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _distinct_vectors(vectors: DataFrame, vector: str, key: str, k: int) -> DataFrame:
    """Each distinct valid vector (``v``) with the k + 1 smallest ids that have it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = _quantised(batch.column(1))
            ids = batch.column(0).take(pa.array(rows)).to_numpy(zero_copy_only=False)
            by_vector: dict[bytes, set[int]] = {}
            for i, x in zip(ids.tolist(), found, strict=True):
                by_vector.setdefault(x.tobytes(), set()).add(i)
            pairs = [(v, i) for v, own in by_vector.items() for i in sorted(own)[:k + 1]]
            yield pa.RecordBatch.from_arrays([pa.array([v for v, _ in pairs], pa.binary()), pa.array([i for _, i in pairs], pa.int64())],
                                             names=["v", "id"])

    chosen = vectors.filter(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), vector)
    smallest = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    return (chosen.mapInArrow(read, "v binary, id bigint").distinct().withColumn("_n", smallest).filter(F.col("_n") <= k + 1)
            .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))


def _best(scores: np.ndarray, ids: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``scores`` the ``n`` best (score, id) over all ids; column ``owner[j]`` holds id ``ids[j]``."""
    rows, columns = [], []
    for r, line in enumerate(scores):
        spread = line[owner]
        if len(spread) > n:
            least = np.partition(spread, len(spread) - n)[len(spread) - n]
            at = np.flatnonzero(spread >= least)
        else:
            at = np.arange(len(spread))
        at = at[np.lexsort((ids[at], -spread[at]))][:n]
        rows.append(np.full(len(at), r)), columns.append(at)
    return np.concatenate(rows), np.concatenate(columns)


def _scoring(k: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores one block's vectors for the queries sent to it."""

    def score(queries: pa.Table, block: pa.Table) -> pa.Table:
        found: dict[str, list[np.ndarray]] = {"q": [], "id": [], "score": []}
        if len(queries) and len(block):
            vectors = _matrix(block["v"].to_pylist(), width)
            listed = block["ids"].to_pylist()
            ids, owner = np.array([i for own in listed for i in own]), np.repeat(np.arange(len(listed)), [len(own) for own in listed])
            for part in queries.to_batches(max_chunksize=512):
                scores = _products(_matrix(part.column("v").to_pylist(), width), vectors)
                rows, at = _best(scores, ids, owner, k + 1)
                found["q"].append(part.column("q").to_numpy()[rows])
                found["id"].append(ids[at]), found["score"].append(scores[rows, owner[at]])
        return pa.table({c: pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()) for c, x in found.items()})

    return score


def top_k(vectors: DataFrame, is_query, k: int = 5, vector: str = "embedding", key: str = "vec_id",
          block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``query_id, rank, <key>, score``: the ``k`` best other vectors of every row for which ``is_query`` holds."""
    distinct = settle(_distinct_vectors(vectors, vector, key, k).withColumn("q", F.monotonically_increasing_id()))
    n, width = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.length("v")), F.lit(8)) / 8).first()
    width = int(width)
    pivots = _matrix([r.v for r in distinct.orderBy(F.xxhash64("v"), "v").limit(PIVOTS).select("v").collect()] or [b""], width)
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-12)
    parts = max(1, -(-n // (PIVOTS * max(block_vectors, -(-4 * n // MAX_BLOCKS)))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.argmax(_matrix(batch.column("v").to_pylist(), width) @ pivots.T, axis=1) if len(batch) else np.zeros(0, np.int64)
            block = nearest * parts + batch.column("q").to_numpy() % parts
            yield batch.append_column("block", pa.array(block.astype(np.int32)))

    blocks = settle(distinct.mapInArrow(deal, "v binary, ids array<bigint>, q bigint, block int"))
    bounds = blocks.groupBy("block").applyInArrow(_bounding(width), "block int, high binary, low binary").collect()
    names = np.array([b.block for b in bounds], dtype=np.int32)
    high, low = (_matrix([b[c] for b in bounds], width) for c in ("high", "low"))

    asked = vectors.filter(F.col(key).isNotNull() & is_query).select(F.col(key).cast("bigint").alias("query_id"), vector)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = _quantised(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array([x.tobytes() for x in found], pa.binary())],
                                             names=["query_id", "v"])

    members = asked.mapInArrow(read, "query_id bigint, v binary").distinct()
    members = settle(members.join(distinct.select("v", "q"), "v"))
    queries = settle(members.select("q", "v").distinct())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Without ``least``: the block with the highest bound.  With it: every other block that can still matter."""
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                x = _matrix(part.column("v").to_pylist(), width)
                bound = np.maximum(x, 0) @ high.T + np.minimum(x, 0) @ low.T
                first = np.argmax(bound, axis=1)
                chosen = np.arange(len(names)) == first[:, None]
                if "least" in part.schema.names:
                    # Rounding cannot hide a block: bounds are compared with a margin.
                    least = part.column("least").to_numpy(zero_copy_only=False).astype(np.float64)
                    chosen = ~chosen & (bound * (1 + np.sign(bound) * 1e-9) >= least[:, None])
                row, at = np.nonzero(chosen)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays([part.column("q").take(row), part.column("v").take(row), pa.array(names[at])],
                                                 names=["q", "v", "block"])

    def scored(sent: DataFrame) -> DataFrame:
        return (sent.mapInArrow(send, "q bigint, v binary, block int").groupBy("block").cogroup(blocks.groupBy("block"))
                .applyInArrow(_scoring(k, width), "q bigint, id bigint, score bigint"))

    order = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    first = settle(scored(queries).withColumn("_n", F.row_number().over(order)))
    least = first.filter(F.col("_n") == k + 1).select("q", F.col("score").alias("least"))
    rest = scored(queries.join(least, "q", "left").select("q", "v", F.coalesce("least", F.lit(-(1 << 62))).alias("least")))
    best = (first.drop("_n").unionByName(rest).withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k + 1).drop("_n"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (members.select("query_id", "q").join(best, "q").filter("id != query_id")
            .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def _bounding(width: int) -> Callable[[pa.Table], pa.Table]:
    def bound(rows: pa.Table) -> pa.Table:
        x = _matrix(rows["v"].to_pylist(), width)
        return pa.table({"block": pa.array([rows["block"][0].as_py()], pa.int32()), "high": pa.array([x.max(axis=0).tobytes()], pa.binary()),
                         "low": pa.array([x.min(axis=0).tobytes()], pa.binary())})

    return bound
