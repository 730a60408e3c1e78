"""A prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

A node stands for the first turns of one or more conversations, a turn being a role and a text.  The trie is cut at half
its depth, again and again: the first turns up to a cut are named by a hash, under which the rest goes on as a lower trie, until
every piece is one turn, thus an edge between two named nodes.  Names come from the turns alone, so all pieces are cut side by
side and only the finished edges are brought together.  Totals of subtrees then go up the same way: pieces of one turn are
joined to pieces of two, of four and so on, and each time the totals of the lower ones are added to all nodes above their cut.
The number of rounds grows with the logarithm of the longest conversation.

Turns are ordered by their number, null first, equal numbers by content.  A null role or text counts as empty.  Rows without
a conversation take no part; repeated rows are repeated turns.  An empty table has no trie.  Turns and names are compared by
128-bit hashes.  One row holds all of a conversation's turns, at 20 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navsentry.llm.frames import settle

TURN_BYTES = 20  # hash of role and text, then the number of characters of the text
ID_BLOCK = 4096


def _turn(role: str, text: str) -> Column:
    """A turn as hexadecimal text of fixed length."""
    said, by = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text, role))
    return F.concat(F.md5(F.concat(F.length(by), F.lit(":"), by, said)), F.lpad(F.hex(F.length(said)), 8, "0"))


def _sequences(turns: DataFrame, conversations: DataFrame | None, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """``who, turns``: each conversation's turns in order, as one binary value."""
    rows = turns.select(F.col(conv).alias("who"), F.struct(F.col(turn).alias("at"), _turn(role, text).alias("turn")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv).alias("who")), allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list("said")), lambda x: x["turn"])
    return rows.filter("who is not null").groupBy("who").agg(F.unhex(F.array_join(in_order, "")).alias("turns"))


def _name(above: Column, turns: Column) -> Column:
    return F.unhex(F.md5(F.concat(above, turns)))


def _halved(pieces: DataFrame, half: int) -> DataFrame:
    """Every piece of more than ``half`` turns as two; a piece of exactly ``half`` gets its end named."""
    cut = half * TURN_BYTES
    size, head = F.length("turns"), F.substring("turns", 1, cut)
    middle = _name(F.col("top"), head)

    def piece(depth, top, turns, end, last):
        return F.struct(depth.alias("depth"), top.alias("top"), turns.alias("turns"), end.alias("end"), last.alias("last"))

    depth, top, turns, end, last = (F.col(c) for c in ("depth", "top", "turns", "end", "last"))
    parts = (F.when(size < cut, F.array(piece(depth, top, turns, end, last)))
             .when(size == cut, F.array(piece(depth, top, turns, middle, last)))
             .otherwise(F.array(piece(depth, top, head, middle, F.lit(None).cast("bigint")),
                                piece(depth + half, middle, F.expr(f"substring(turns, {cut + 1})"), end, last))))
    return pieces.select("who", "n", F.explode(parts).alias("part")).select("who", "n", "part.*")


def _nodes(sequences: DataFrame, height: int) -> DataFrame:
    """Every node below the root: depth, name, name above, characters, members, smallest member, and who ends there."""
    pieces = sequences.groupBy("turns").agg(F.min("who").alias("who"), F.count(F.lit(1)).alias("n")).filter(F.length("turns") > 0)
    pieces = pieces.select("who", "n", F.lit(0).alias("depth"), F.unhex(F.lit("")).alias("top"), "turns",
                           F.lit(None).cast("binary").alias("end"), F.col("who").alias("last"))
    half = height // 2
    while half:
        pieces = _halved(pieces, half)
        half //= 2
    chars = F.conv(F.hex(F.substring("turns", TURN_BYTES - 3, 4)), 16, 10).cast("bigint")
    return (pieces.groupBy((F.col("depth") + 1).alias("depth"), F.col("top").alias("above"), F.col("end").alias("name"), chars.alias("chars"))
            .agg(F.sum("n").alias("n_convs"), F.min("who").alias("conv_id"), F.max("last").alias("last")))


def _grafted(nodes: DataFrame, height: int) -> DataFrame:
    """``name, n_leaves, saved_tokens``: what all nodes below each node add to its own."""
    tops = nodes.select("depth", "name", "above", "n_leaves", "saved_tokens")
    # From every node at the bottom of a piece: the nodes of that piece, and the one above it.
    paths = nodes.select("depth", "name", "above", F.array("name").alias("path"))
    added, half = [], 1
    while half < height:
        low = (F.col("depth") - 1) % (2 * half) == half
        carried = tops.filter(low).groupBy(F.col("above").alias("name")).agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        more = settle(paths.join(carried, "name").select(F.explode("path").alias("name"), "n_leaves", "saved_tokens")
                      .groupBy("name").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
        added.append(more)
        half *= 2
        if half < height:
            gained = more.select("name", F.col("n_leaves").alias("_leaves"), F.col("saved_tokens").alias("_saved"))
            tops = settle(tops.filter(~low).join(gained, "name", "left").select(
                "depth", "name", "above", (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens")))
            upper = paths.select(F.col("name").alias("above"), F.col("above").alias("_above"), F.col("path").alias("_path"))
            paths = settle(paths.filter(F.col("depth") % half == 0).join(upper, "above").select(
                "depth", "name", F.col("_above").alias("above"), F.concat("_path", "path").alias("path")))
    if not added:
        return nodes.select("name", "n_leaves", "saved_tokens").limit(0)
    return reduce(DataFrame.unionByName, added).groupBy("name").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _end_digests(sequences: DataFrame) -> DataFrame:
    """``last, ends_sha256``: for each different conversation its smallest id and a hash of the ids of all equal ones, in order.

    Ids are joined in blocks first; a task then reads the blocks of its conversations one after the other.
    """
    blocks = (sequences.groupBy(F.md5("turns").alias("equal"), F.floor(F.col("who") / ID_BLOCK).alias("block"))
              .agg(F.min("who").alias("least"), F.array_join(F.sort_array(F.collect_list("who")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal, least, running = None, None, None
        for batch in batches:
            done = []
            for own, first, ids in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if own != equal:
                    if running is not None:
                        done.append((least, running.hexdigest()))
                    equal, least, running = own, first, sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.int64()), pa.array([x for _, x in done], pa.string())], names=["last", "ends_sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([least], pa.int64()), pa.array([running.hexdigest()])], names=["last", "ends_sha256"])

    return (blocks.repartition("equal").sortWithinPartitions("equal", "block").select("equal", "least", "ids")
            .mapInArrow(digest, "last bigint, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie, the root included.

    ``conv_id`` is the smallest conversation that starts with the node's turns, which with ``depth`` names the node;
    ``parent_conv_id`` is that of the node above.  ``n_convs`` counts the conversations, ``n_children`` the nodes right below and
    ``n_leaves`` those in the subtree without any below them.  ``saved_tokens`` is what the subtree saves if every node's last text is kept
    once: its characters for each conversation but one.  ``ends_sha256`` hashes the ids of the conversations that end at the node.

    ``conversations`` may name ones without turns, which end at the root.
    """
    sequences = settle(_sequences(turns, conversations, conv, turn, role, text))
    longest, everyone, first, silent = sequences.agg(
        F.max(F.length("turns")), F.count(F.lit(1)), F.min("who"), F.min(F.when(F.length("turns") == 0, F.col("who")))).first()
    height = 2
    while height <= (longest or 0) // TURN_BYTES:
        height *= 2

    nodes = _nodes(sequences, height)
    nodes = settle(nodes)
    children = nodes.groupBy(F.col("above").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    own = settle(nodes.join(children, "name", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}))
    below = _grafted(own, height).select("name", F.col("n_leaves").alias("_leaves"), F.col("saved_tokens").alias("_saved"))
    parents = own.filter("n_children > 0").select(F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    found = settle(own.join(below, "name", "left").join(parents, "above", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", F.lit(first)).alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens"), "last"))

    root = (found.filter("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                          F.sum("saved_tokens").alias("saved_tokens"))
            .filter(F.lit(everyone > 0))
            .select(F.lit(first).cast("bigint").alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
                    F.lit(everyone).cast("bigint").alias("n_convs"), "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.lit(silent).cast("bigint").alias("last")))
    nobody = F.lit(sha256(b"").hexdigest())
    return found.unionByName(root).join(_end_digests(sequences), "last", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
