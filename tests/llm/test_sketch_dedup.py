"""Near copies by sketches against a comparison of all pairs, and the sketches' promises."""

from __future__ import annotations

import re

import numpy as np
import pytest

from navsentry.llm import sketch_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_pairs(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and component of each document, from every pair of sets."""
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    root = {key: key for key in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {key: (len(sets[key]), root[key]) for key in texts}


@pytest.mark.parametrize("limits", [{}, {"PAIR_BUCKET": 2, "BLOCK": 4}])
def test_components_match_all_pairs(spark, odd_docs, no_docs, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(sketch_dedup, name, value)
    base = [f"w{i * i % 211}x{i}" for i in range(120)]
    rows = [(200 + k, " ".join([*base[:k * 4], f"new{k}", *base[k * 4 + 1:]])) for k in range(1, 28)]
    rows += [(300 + k, " ".join([*base[:60], *(f"other{k}-{i}" for i in range(60))])) for k in range(12)]
    chain = [" ".join([*(f"c{i}" for i in range(k, 40)), *(f"d{i}" for i in range(k))]) for k in range(0, 30, 3)]
    rows += [(400 + k, text) for k, text in enumerate(chain)] + [(500, "A b"), (501, "a B"), (502, "b a"), (503, " ".join(base).upper())]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sketch_dedup.near_copies(docs).collect()
    assert len(found) == docs.count() and all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs({r.doc_id: r.text for r in docs.collect()})
    if not limits:
        assert sketch_dedup.near_copies(no_docs).count() == 0


def test_sketches_are_full_and_agree_as_often_as_sets():
    rng = np.random.default_rng(1)
    for size in (1, 3, 40, 2000):
        items = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        shared = size + size // 2
        both = sketch_dedup.sketch([items[:shared], np.concatenate([items[:size], items[shared:]])], 4000)
        assert (both != sketch_dedup._EMPTY).all()
        similarity = size / (2 * size) if size > 1 else len(set(items[:1]) & set(items)) / 2
        assert abs((both[0] == both[1]).mean() - similarity) < 0.05
