"""Fill-in-the-middle examples against plain string slicing, and the way back."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from navsentry.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sliced(key, text: str | None) -> tuple:
    """The expected row, written with slices of the text."""
    text, digest = text or "", sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return key, n, "plain", None, None, text, text
    low, high = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return key, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return key, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_examples_equal_sliced_texts(spark, odd_docs, no_docs):
    more = [(1000 + i, t, None) for i, t in enumerate(
        ["<P", "P><", "a <S> b", "<<<", "<\n<M", " a", "a ", "\n\n", "é 漢😀  x y", "a\0b c", "<P <S <M >>"] * 40)]
    docs = odd_docs.select("doc_id", "text", "source").unionByName(
        spark.createDataFrame(more, "doc_id long, text string, source string")).withColumns({"n": F.lit(1), "form": F.lit("own")})
    found = infilling.restored(infilling.fill_in_middle(docs)).collect()
    assert Counter(map(tuple, found)) == Counter(sliced(r.doc_id, r.text) for r in docs.collect())
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.restored(infilling.fill_in_middle(no_docs)).count() == 0


def test_rotation_swaps_blocks_longer_than_a_swap():
    buffer = bytearray(bytes(range(256)) * 1000)
    wanted = buffer[:5] + buffer[150_001:-3] + buffer[5:150_001] + buffer[-3:]
    infilling.rotate(buffer, 5, 150_001, len(buffer) - 3)
    assert buffer == wanted
