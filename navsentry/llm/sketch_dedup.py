"""Near-duplicate texts by fast similarity sketches: which documents are linked, directly or over others, and which one stays.

A text is the set of its runs of four words, A to Z in lower case.  Two texts are linked if their sets have a Jaccard
similarity of at least 0.8.  A sketch has one coordinate for each of its bins.  In every round each run of words falls into one
bin with a value; the first round to reach a bin fixes its smallest value.  Late rounds fill one bin each, so that none stays empty.  Two texts
agree in a coordinate about as often as their similarity says, and long texts need one or two rounds instead of one hash a coordinate.

Coordinates in bands bring similar texts into shared buckets.  First each text is compared with the first of its bucket, on the full
sets.  Texts that this links need no further comparison with each other; all others of a bucket are compared as pairs or, in
large buckets, in blocks.  So no link between two groups is missed, however large a bucket is.

A text of fewer than four words has one run: all of them.  Null counts as an empty text; texts without words are linked with nothing.
Texts with equal sets are compared once.  Every row, repeated or not, gets one result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.llm.components import components
from navsentry.llm.frames import settle
from navsentry.llm.near_duplicates import similar_in_block
from navsentry.llm.text import Texts, mix, slices, windows

WORDS = 4
SIMILARITY = 0.8
RECALL = 0.9999
ROWS = 6  # coordinates of a band; the number of bands follows from the recall
PAIR_BUCKET = 32  # texts of a bucket up to which it gives pairs
BLOCK = 1000
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(texts: Texts, width: int = WORDS) -> list[np.ndarray]:
    """The distinct 64-bit hashes of each text's runs of ``width`` words, ascending."""
    lower = texts.data + np.uint8(32) * ((texts.data >= 65) & (texts.data <= 90))
    texts = Texts(lower, texts.bounds)
    starts, ends = texts.words()
    hashes, first = texts.hashes(starts, ends), texts.per_text(starts)
    runs, at = windows(hashes, first, width)
    of_text = np.searchsorted(at, first)
    found = [np.unique(runs[a:b]) for a, b in zip(of_text[:-1], of_text[1:], strict=True)]
    for i in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width)):
        whole = np.zeros(1, dtype=np.uint64)
        for word in hashes[first[i]:first[i + 1]]:
            whole = mix(whole + word)
        found[i] = whole
    return found


def sketch(sets: list[np.ndarray], size: int, seed: int = 11) -> np.ndarray:
    """One row of ``size`` values for each set, none of which may be empty."""
    found = np.full((len(sets), size), _EMPTY)
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    seeds = np.random.default_rng(seed).integers(0, 1 << 63, 2 * size, dtype=np.uint64)
    for step in range(2 * size):
        drawn = mix(items ^ seeds[step])
        # The upper half of the bits chooses the bin, the lower half is the value; later rounds have higher values.
        place = (drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if step < size else np.uint64(step - size)
        value = np.uint64(step << 32) | drawn & np.uint64(0xFFFFFFFF)
        np.minimum.at(found.reshape(-1), owner * size + np.asarray(place, dtype=np.int64), value)
        unfilled = (found == _EMPTY).any(axis=1)
        if not unfilled.any():
            break
        still = unfilled[owner]
        items, owner = items[still], owner[still]
    return found


def _bands(coordinates: np.ndarray, bands: int, rows: int) -> np.ndarray:
    found = np.zeros((len(coordinates), bands), dtype=np.uint64)
    for band in range(bands):
        for row in range(rows):
            found[:, band] = mix(found[:, band] + coordinates[:, band * rows + row] + np.uint64(band << 48))
    return found.view(np.int64)


def _node(runs: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(np.array([mix(runs).sum() + np.uint64(len(runs))], dtype=np.uint64)).view(np.int64)[0])


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.uint64) for x in column.to_pylist()]


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_sets(batch.column(2)), _sets(batch.column(3)), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common >= similarity * (len(x) + len(y) - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sizes = F.least(F.length("x"), F.length("y")) >= similarity * F.greatest(F.length("x"), F.length("y"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("runs").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("runs").alias("y")), "b").filter(sizes)
            .select("a", "b", "x", "y").mapInArrow(verify, "a bigint, b bigint"))


def _block_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join all similar texts of each large bucket, without comparing texts of one group again.

    ``members`` has ``cluster``, ``node`` and ``root``, the group that a text is known to be in.  Groups of some size get blocks
    of their own, all others share blocks.  Every two blocks of a cluster meet, unless both are of one group.
    """
    sizes = members.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("n"))
    own = F.when(F.col("n") >= BLOCK // 2, F.col("root"))
    shared = sizes.filter(own.isNull()).groupBy("cluster").agg(F.sum("n").alias("rest"))
    parts = F.ceil(F.coalesce(F.when(own.isNotNull(), F.col("n")), F.col("rest")) / BLOCK)
    placed = settle(members.join(sizes, ["cluster", "root"]).join(shared, "cluster", "left")
                    .select("cluster", "node", own.alias("group"), F.pmod(F.xxhash64("node"), parts).alias("part"))
                    .withColumn("block", F.xxhash64("cluster", F.coalesce("group", F.lit(0)), F.col("group").isNull(), "part")))
    blocks = placed.select("cluster", "group", "block").distinct()
    other = blocks.select("cluster", F.col("group").alias("_group"), F.col("block").alias("_block"))
    met = (blocks.join(other, "cluster").filter("block <= _block and not (group <=> _group and group is not null)")
           .select("block", "_block"))
    sides = F.explode(F.array_distinct(F.array("block", "_block"))).alias("side")
    rows = (met.select(F.col("block").alias("i"), F.col("_block").alias("j"), sides)
            .join(placed.select(F.col("block").alias("side"), "node"), "side").join(sets, "node"))

    def compare(table: pa.Table) -> pa.Table:
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        side, nodes, runs = table["side"].to_numpy(), table["node"].to_numpy(), _sets(table["runs"])
        left, right = np.flatnonzero(side == i), np.flatnonzero(side == j)
        linked = similar_in_block([runs[k] for k in left], [runs[k] for k in right], similarity)
        # The smallest position on the left that each text is joined to, over any number of links.
        of_left = np.arange(len(left))
        while True:
            of_right = np.where(linked, of_left[:, None], len(left)).min(axis=0, initial=len(left))
            lower = np.minimum(of_left, np.where(linked, of_right[None, :], len(left)).min(axis=1, initial=len(left)))
            if (lower == of_left).all():
                break
            of_left = lower
        some = of_right < len(left)
        return pa.table({"a": np.concatenate([nodes[left], nodes[right][some]]),
                         "b": np.concatenate([nodes[left][of_left], nodes[left][of_right[some]]])})

    found = rows.select("i", "j", "side", "node", "runs").groupBy("i", "j").applyInArrow(compare, "a bigint, b bigint")
    return found.filter("a != b").distinct()


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row: key, ``n_shingles``, ``component_id`` (the smallest key that links lead to) and ``kept`` (whether that is its own)."""
    rows, bands = ROWS, ceil(log(1 - recall) / log(1 - similarity ** ROWS))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in slices(batch.column(1)):
                runs = shingles(texts)
                held = [x for x in runs if len(x)]
                buckets = iter(_bands(sketch(held, bands * rows), bands, rows) if held else ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array([len(x) for x in runs], pa.int64()),
                     pa.array([_node(x) if len(x) else None for x in runs], pa.int64()),
                     pa.array([next(buckets) if len(x) else None for x in runs], pa.list_(pa.int64()))],
                    names=["key", "n_shingles", "node", "buckets"])

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                runs = [x for x in shingles(texts) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(x) for x in runs], pa.int64()), pa.array([x.tobytes() for x in runs], pa.binary())], names=["node", "runs"])

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    signed = settle(chosen.mapInArrow(sign, f"key {kind}, n_shingles bigint, node bigint, buckets array<bigint>"))
    nodes = settle(signed.filter("node is not null").groupBy("node").agg(F.min("key").alias("least"), F.min("buckets").alias("buckets")))

    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("lead")).filter("n > 1")
    members = settle(placed.join(sizes, "bucket"))

    # Only texts that meet another are read again.
    needed = members.select("node").distinct().join(nodes, "node").select(F.col("least").alias("_key")).distinct()
    sets = settle(chosen.join(needed, F.col("key").eqNullSafe(F.col("_key")), "left_semi").select("text")
                  .mapInArrow(read_sets, "node bigint, runs binary").dropDuplicates(["node"]))

    stars = settle(members.filter("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct())
    links = settle(_linked(stars, sets, similarity))
    groups = components(links)
    grouped = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("bucket")
    left = settle(grouped.join(mixed, "bucket", "left_semi"))

    small = left.filter(F.col("n") <= PAIR_BUCKET).select("bucket", F.col("node").alias("a"), F.col("root").alias("_a"))
    pairs = (small.join(small.select("bucket", F.col("a").alias("b"), F.col("_a").alias("_b")), "bucket")
             .filter("a < b and _a != _b").select("a", "b").distinct().join(stars, ["a", "b"], "left_anti"))
    large = left.filter(F.col("n") > PAIR_BUCKET)
    clusters = components(large.select(F.col("node").alias("a"), F.col("lead").alias("b"))).withColumnRenamed("root", "cluster")
    blocks = _block_links(clusters.join(large.select("node", "root").distinct(), "node"), sets, similarity)
    joined = components(links.unionByName(_linked(pairs, sets, similarity)).unionByName(blocks))

    found = nodes.select("node", "least").join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    component = found.groupBy("root").agg(F.min("least").alias("component_id"))
    component = found.join(component, "root").select("node", "component_id")
    return (signed.select("key", "n_shingles", "node").join(component, "node", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
