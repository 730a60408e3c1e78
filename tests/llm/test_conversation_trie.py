"""The conversation trie against one built node by node."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from navsentry.llm.conversation_trie import conversation_trie


def plain_trie(sequences: dict[int, list[tuple[str, str]]]) -> Counter:
    """The expected rows, from a dictionary of all prefixes."""
    members = defaultdict(list)
    for who in sorted(sequences):
        for depth in range(len(sequences[who]) + 1):
            members[tuple(sequences[who][:depth])].append(who)
    found = Counter()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(sequences[c]) == len(node))
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        found[convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
              sum(len(n) == len(node) + 1 for n in below), leaves, saved, sha256(ends.encode()).hexdigest()] += 1
    return found


def test_trie_equals_plain_one(spark):
    # Made-up chat turns: shared openings of many lengths, equal conversations, nulls and one long conversation.
    sequences = {}
    for c in range(60):
        sequences[c] = [("user" if i % 2 == 0 else "assistant", f"é{(c // 3 ** (3 - min(i, 3))) % 4} turn") for i in range(c % 9)]
    sequences[70] = sequences[8] + [("user", f"more {i}") for i in range(37)]
    sequences[5000] = sequences[71] = sequences[70][:30]
    sequences[72] = [("", ""), ("user", "")]
    rows = [(c, None if i == 0 else i, role or None, text or None, "own") for c, said in sequences.items() for i, (role, text) in enumerate(said)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    assert Counter(map(tuple, conversation_trie(turns, ids).collect())) == plain_trie(sequences)
    told = {c: said for c, said in sequences.items() if said}
    without_id = turns.limit(1).withColumn("conv_id", F.lit(None).cast("long"))
    assert Counter(map(tuple, conversation_trie(turns.unionByName(without_id)).collect())) == plain_trie(told)


def test_small_tries(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(empty).count() == 0
    assert Counter(map(tuple, conversation_trie(empty, spark.range(3).select(F.col("id").alias("conv_id"))).collect())) == plain_trie({0: [], 1: [], 2: []})
    one = spark.createDataFrame([(4, 1, "user", "hi"), (4, 1, "user", "hi")], empty.schema)
    assert Counter(map(tuple, conversation_trie(one).collect())) == plain_trie({4: [("user", "hi")] * 2})
