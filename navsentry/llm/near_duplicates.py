"""Near-duplicate texts: a similarity join on word n-grams by MinHash banding.

A text's n-grams are its runs of five words (all its words, if it has fewer).  Two texts are linked if their sets of
n-grams have a Jaccard similarity of at least 0.8.  MinHash values in bands bring similar texts into a shared bucket;
the number of bands follows from the recall wanted at the threshold.  Every pair found is verified on the full sets.

Texts with equal sets are one node of the graph, however many there are.  Buckets of a few nodes give pairs.  Larger
buckets, which hold large groups of near copies, are joined into clusters; all pairs of a cluster are compared in blocks,
which return each node's number of links and not the pairs.  No link is left out.

Null counts as an empty text.  Texts without words are equal to each other and similar to no other.  Every row,
repeated or not, gets one result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.llm.components import components
from navsentry.llm.frames import settle
from navsentry.llm.text import Texts, mix, slices, windows

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 160
PAIR_BUCKET = 32  # nodes of a bucket up to which it gives pairs
BLOCK_NODES = 1000


def band_plan(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows, thus the fewest chance meetings, that reach ``recall`` at ``similarity``."""
    plans = [(ceil(log(1 - recall) / log(1 - similarity ** rows)), rows) for rows in range(1, max_hashes + 1)]
    return max((p for p in plans if p[0] * p[1] <= max_hashes), key=lambda p: p[1], default=(max_hashes, 1))


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit n-gram hashes, text by text in ascending order, and the first of each text."""
    starts, ends = texts.words()
    hashes, first = texts.hashes(starts, ends), texts.per_text(starts)
    grams, at = windows(hashes, first, WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    few = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < WORDS))
    short = np.zeros(len(few), dtype=np.uint64)
    for k in range(WORDS - 1):  # texts of fewer words have one n-gram: all of them
        more = first[few] + k < first[few + 1]
        short[more] = mix(short[more] + hashes[first[few[more]] + k])
    owned = np.concatenate([owner[at], few]).astype(np.uint64) << np.uint64(32) | np.concatenate([grams, short]) >> np.uint64(32)
    owned = np.unique(owned)
    return (owned & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(owned, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))


def _nodes(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each text's set of n-grams."""
    sums = np.zeros(len(grams) + 1, dtype=np.uint64)
    np.cumsum(mix(grams.astype(np.uint64) + np.uint64(1 << 40)), out=sums[1:])
    return mix(np.diff(sums[first]) + np.diff(first).astype(np.uint64)).view(np.int64)


def _buckets(grams: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash of each band of MinHash values: one row for each text that has n-grams."""
    held = np.flatnonzero(np.diff(first) > 0)
    rng = np.random.default_rng(3)
    found = np.zeros((len(held), bands), dtype=np.uint64)
    for band in range(bands):
        for _ in range(rows):
            factor, shift = rng.integers(1, 1 << 31, 2, dtype=np.uint32)
            least = np.minimum.reduceat(grams * (factor * np.uint32(2) + np.uint32(1)) ^ shift, first[held])
            found[:, band] = mix(found[:, band] + least + np.uint64(band << 33))
    return found.view(np.int64)


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.uint32) for x in column.to_pylist()]


def similar_in_block(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are similar, as a matrix."""
    sizes = np.array([len(x) for x in left + right])
    found, column, times = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    shared = times[column] > 1
    number = np.cumsum(times > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 2048):
        part = slice(*np.searchsorted(column, [low, low + 2048]))
        has = np.zeros((len(sizes), 2048), dtype=np.float32)
        has[row[part], column[part] - low] = 1
        common += has[:len(left)] @ has[len(left):].T
    union = sizes[:len(left), None] + sizes[None, len(left):] - common
    return common >= similarity * union - 1e-3


def _comparing(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Links within a pair of blocks of one cluster: for each node their number, and a linked node that stands for its group."""

    def compare(rows: pa.Table) -> pa.Table:
        i, j = rows["_i"][0].as_py(), rows["_j"][0].as_py()
        own, nodes, sets = rows["_own"].to_numpy(), rows["node"].to_numpy(), _sets(rows["grams"])
        left = np.flatnonzero(own == i)
        right = left if i == j else np.flatnonzero(own == j)
        if not len(left) or not len(right):
            return pa.table({"node": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        linked = similar_in_block([sets[k] for k in left], [sets[k] for k in right], similarity)
        if i == j:
            np.fill_diagonal(linked, False)
        used = np.concatenate([left, right]) if i != j else left
        counts = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)]) if i != j else linked.sum(axis=1)
        root = np.arange(len(rows))
        while True:  # the smallest position that a node is connected to within these blocks
            new = root.copy()
            far = np.where(linked, root[right][None, :], len(rows)).min(axis=1)
            new[left] = np.minimum(new[left], far)
            new[right] = np.minimum(new[right], np.where(linked, new[left][:, None], len(rows)).min(axis=0))
            if (new == root).all():
                break
            root = new
        some = counts > 0
        return pa.table({"node": pa.array(nodes[used][some]), "near": pa.array(nodes[root[used]][some]), "links": pa.array(counts[some].astype(np.int64))})

    return compare


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_sets(batch.column(2)), _sets(batch.column(3)), strict=True):
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(common >= similarity * (len(x) + len(y) - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Sets of sizes this different cannot be similar.
    likely = F.least(F.length("x"), F.length("y")) >= similarity * F.greatest(F.length("x"), F.length("y"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b").filter(likely)
            .select("a", "b", "x", "y").mapInArrow(verify, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row: key, ``class_id``, ``copies``, ``links``.

    A class is a group of texts connected by links; its id is its smallest key.  ``copies`` counts the rows with the same
    n-grams, the row itself included; ``links`` the different sets of n-grams that the text is similar to.
    """
    bands, rows = band_plan(similarity, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in slices(batch.column(1)):
                grams, first = _ngrams(texts)
                found = _buckets(grams, first, bands, rows)
                ends = np.zeros(len(texts) + 1, dtype=np.int32)
                np.cumsum((np.diff(first) > 0) * bands, out=ends[1:])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(_nodes(grams, first)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(-1)))], names=["key", "node", "buckets"])

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in slices(batch.column(1)):
                grams, first = _ngrams(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(_nodes(grams, first)),
                     pa.array([grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())], names=["key", "node", "grams"])

    chosen = docs.select(F.col(key).alias("key"), text)
    kind = chosen.schema["key"].dataType.simpleString()
    signed = settle(chosen.mapInArrow(sign, f"key {kind}, node bigint, buckets array<bigint>"))
    nodes = settle(signed.groupBy("node").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("copies")))

    # One row of each node goes into the buckets.
    single = signed.join(nodes.select("node", F.col("least").alias("key")), ["node", "key"]).dropDuplicates(["node"])
    placed = settle(single.select("node", F.explode("buckets").alias("bucket")))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("lead")).filter("n > 1")
    members = settle(placed.join(sizes, "bucket"))
    large = members.filter(F.col("n") > PAIR_BUCKET)
    clusters = components(large.select(F.col("node").alias("a"), F.col("lead").alias("b")))

    small = members.filter(F.col("n") <= PAIR_BUCKET).select("bucket", "node")
    pairs = (small.withColumnRenamed("node", "a").join(small.withColumnRenamed("node", "b"), "bucket").filter("a < b")
             .select("a", "b").distinct())
    of_a, of_b = (clusters.select(F.col("node").alias(c), F.col("root").alias(f"_{c}")) for c in "ab")
    pairs = settle(pairs.join(of_a, "a", "left").join(of_b, "b", "left").filter("_a is null or _b is null or _a != _b").select("a", "b"))

    needed = members.select("node").distinct().join(nodes.select("node", F.col("least").alias("key")), "node")
    sets = settle(chosen.mapInArrow(read_sets, f"key {kind}, node bigint, grams binary")
                  .join(needed, ["node", "key"]).select("node", "grams").dropDuplicates(["node"]))
    links = settle(_verified(pairs, sets, similarity))

    blocks = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_NODES).cast("int").alias("_blocks"))
    own = clusters.join(blocks, "root").withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    met = (own.withColumn("_other", other).withColumns({"_i": F.least("_own", "_other"), "_j": F.greatest("_own", "_other")})
           .select("root", "node", "_own", "_i", "_j"))
    inside = settle(met.join(sets, "node").groupBy("root", "_i", "_j").applyInArrow(_comparing(similarity), "node bigint, near bigint, links bigint"))

    counted = (links.select(F.col("a").alias("node"), F.lit(1).cast("bigint").alias("links"))
               .unionByName(links.select(F.col("b").alias("node"), F.lit(1).cast("bigint").alias("links")))
               .unionByName(inside.select("node", "links")).groupBy("node").agg(F.sum("links").alias("links")))
    roots = components(links.unionByName(inside.select(F.col("node").alias("a"), F.col("near").alias("b"))))
    grouped = nodes.join(roots, "node", "left").join(counted, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = grouped.groupBy("root").agg(F.min("least").alias("class_id"))
    found = grouped.join(classes, "root").select("node", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"))
    return signed.select("key", "node").join(found, "node").select(F.col("key").alias(key), "class_id", "copies", "links")


def one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document left of each class of near duplicates: the one with the smallest key."""
    stay = near_duplicates(docs, text=text, key=key, **options).select(F.col("class_id").alias("_stays")).distinct()
    return (docs.join(stay, F.col(key).eqNullSafe(F.col("_stays")), "left_semi").withColumn("_text", F.xxhash64(text))
            .dropDuplicates([key, "_text"]).drop("_text"))
