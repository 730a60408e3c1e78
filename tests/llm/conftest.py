"""Small made-up tables with the odd rows that every corpus operator must take."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

WORDS = "the of and river stone light under house seven green paper window morning silver garden".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words, different for each seed."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i // 3) % len(WORDS)] + str((seed * i) % 9) for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, one-word and very long texts, copies, a repeated row, and clashing names."""
    rows = [(i, prose(i, 20 + 9 * i), f"s{i % 3}") for i in range(30)]
    rows += [(100, None, "s1"), (101, "", None), (102, " \n\t ", "s1"), (103, "one", None), (104, prose(1, 30_000), "s2"),
             (105, rows[5][1], "s0"), (106, rows[5][1], "s1"), (107, "é漢😀 <|endoftext|> x", "s9"), (3, rows[3][1], rows[3][2])]
    return (spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
            .withColumns({c: F.lit("own") for c in ("size", "score", "node", "key", "line", "shard", "hash", "copies")}))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
