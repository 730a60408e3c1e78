"""Best-fit packing of documents into sequences of a fixed number of tokens, by merging residuals up a tree.

Pieces are dealt into groups of bounded size.  Each group places its pieces best-fit, largest first, and
hands out the sequences that are nearly full.  Underfull sequences move up the tree as single items: the
leftovers of several groups meet in one, and are placed best-fit again, until one group is left.

Only documents longer than a sequence are cut: their first piece takes what does not fill a sequence,
all others are full.  Null counts as an empty text, which still has its end token.  Repeated rows are
packed as often as they occur.  An empty table gives no pieces.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navsentry.llm.frames import settle

CAPACITY = 1024
END_ID = 2
NEARLY_FULL = 4  # free tokens up to which a sequence is handed out at once
GROUP_PIECES = 20_000
FAN_IN = 8

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def id_bytes(tokenizer: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 32-bit integers.

    The ids are those of the tokenizers library for the file ``tokenizer``, which also names the special
    tokens that a text may spell out.
    """
    with open(tokenizer, encoding="utf-8") as file:
        found = json.load(file)
    special = [t["content"] for t in found.get("added_tokens", ())]
    loaded: list = []

    def whole(text: str) -> list[int]:
        if not loaded:
            from tokenizers import Tokenizer

            loaded.append(Tokenizer.from_file(tokenizer))
        return loaded[0].encode(text, add_special_tokens=False).ids

    encode = _merge_encoder(found) or whole

    def ids(text: str) -> bytes:
        return array("I", (whole if any(t in text for t in special) else encode)(text)).tobytes()

    return ids


def _merge_encoder(found: dict) -> Callable[[str], list[int]] | None:
    """A faster encoder for plain byte-level BPE whose ids follow the order of its merges, else None."""
    import tiktoken

    model, before = found["model"], found.get("pre_tokenizer") or {}
    plain = (model.get("type", "BPE") == "BPE" and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
             and before.get("use_regex", True) and not found.get("normalizer") and not model.get("ignore_merges"))
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", ())]
    if not plain or any(model["vocab"].get(m) != 256 + i for i, m in enumerate(merged)):
        return None
    # Printable Latin-1 characters stand for their own byte, the characters from 256 on for the other bytes.
    shown = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    others = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
    own = {t["content"] for t in found.get("added_tokens", ())}
    ranks = {bytes(value[c] for c in token): i for token, i in model["vocab"].items() if token not in own}
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """The pieces of every document: key, number, ids before it, length, and CRC-32 of its ids."""
    chosen = docs.select(key, F.col(text).alias("_text"))
    schema = T.StructType([chosen.schema[key], *T.StructType.fromDDL(PIECES).fields])
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_bytes(tokenizer)
        for batch in batches:
            row, piece, start, length, check = [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                ids = encode(value.as_py() or "") + end
                total = len(ids) // 4
                at, stop, k = 0, total % capacity or capacity, 0
                while at < total:
                    row.append(i), piece.append(k), start.append(at), length.append(stop - at)
                    check.append(crc32(ids[4 * at:4 * stop]))
                    at, stop, k = stop, stop + capacity, k + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(check, pa.int64())], names=schema.fieldNames())

    return chosen.mapInArrow(run, schema)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Place items in the given order, each in the fullest bin that has room.

    Returns each item's bin and offset, and the free space of each bin.
    """
    bins, offsets, free = [], [], []
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes = 0  # bit f is set while some bin has f free
    for size in sizes:
        fitting = open_sizes >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_free[space].pop()
            if not by_free[space]:
                open_sizes ^= 1 << space
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        bins.append(chosen)
        offsets.append(capacity - space)
        left = free[chosen] = space - size
        if left:
            by_free[left].append(chosen)
            open_sizes |= 1 << left
    return bins, offsets, free


def _placing(level: int, capacity: int, up: int, columns: list[str]) -> Callable[[pa.Table], pa.Table]:
    """Packs one group's pieces; of the underfull sequences, the ``up`` emptiest stay open for the next level."""

    def place(rows: pa.Table) -> pa.Table:
        # Pieces come with a hash of their own, which settles ties; underfull sequences with their number.
        number, length = rows["sequence_id"].to_numpy(), rows["length"].to_numpy()
        item = np.argsort(np.argsort(number, kind="stable")) if level == 0 else np.unique(number, return_inverse=True)[1]
        sizes = np.bincount(item, length).astype(np.int64)
        largest_first = np.argsort(-sizes, kind="stable")
        chosen, offsets, free = best_fit(sizes[largest_first].tolist(), capacity)
        bins, at = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        bins[largest_first], at[largest_first] = chosen, offsets
        space = np.array(free)
        still_open = np.zeros(len(space), dtype=bool)
        still_open[np.argsort(-space, kind="stable")[:up]] = True
        still_open &= space > NEARLY_FULL
        found = {"sequence_id": (level << 56) + (rows["_group"][0].as_py() << 32) + bins[item],
                 "offset": rows["offset"].to_numpy() + at[item], "_open": still_open[bins[item]]}
        return pa.table([pa.array(found[c]) if c in found else rows[c] for c in columns], columns)

    return place


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as best fit finds.

    A group passes at most an eighth of ``group_pieces`` sequences up the tree, the emptiest ones, so
    that no group outgrows its bound even where nothing fits together.
    """
    pieces = settle(pieces)
    groups = max(1, -(-pieces.count() // group_pieces))
    waiting = (pieces.withColumns({"sequence_id": F.xxhash64(*pieces.columns), "offset": F.lit(0).cast("bigint")})
               .withColumn("_group", F.pmod("sequence_id", F.lit(groups)).cast("int")))
    schema = T.StructType([*waiting.schema.fields, T.StructField("_open", T.BooleanType())])
    done, level = [], 0
    while True:
        last = groups == 1
        placed = waiting.groupBy("_group").applyInArrow(
            _placing(level, capacity, 0 if last else max(1, group_pieces // FAN_IN), schema.fieldNames()), schema)
        if last:
            done.append(placed)
            break
        placed = settle(placed)
        done.append(placed.filter(~F.col("_open")))
        groups, level = -(-groups // FAN_IN), level + 1
        waiting = (placed.filter("_open").drop("_open")
                   .withColumn("_group", F.floor(F.col("_group") / FAN_IN).cast("int")))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("_group", "_open")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack whole documents; ``tokenizer`` defaults to a file in the folder ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, path, capacity), capacity)
