"""Template removal on pages that give no hint by tags or names, and on very deep ones."""

from __future__ import annotations

import tracemalloc

import pytest

from navsentry.llm import templates


@pytest.mark.parametrize("few", [True, False])
def test_recurring_parts_go_and_articles_stay_whole(spark, few, monkeypatch):
    if not few:
        monkeypatch.setattr(templates, "MAX_BROADCAST_PARTS", 0)
    pages, wanted = [], {}
    for i in range(900):  # the second part recurs on ten pages only, however many the host has
        wanted[i] = f"Story {i} begins Then it goes on for {i} days"
        side = "<div>Read also <i>our</i> best stories</div>" if i % 90 == 0 else ""
        pages.append((i, "https://a.example/" + str(i), f"<div><div>Home News Shop</div><div><div>Story {i} begins</div><div>Then it goes on for {i} days</div></div>{side}</div>"))
    pages += [(1000 + i, f"https://b.example/{i}", f"<div><div>Home News Shop</div><div>Other {i}</div></div>") for i in range(3)]
    wanted |= {1000 + i: f"Home News Shop Other {i}" for i in range(3)}
    found = templates.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4))
    assert {r.page_id: r.text for r in found.collect()} == wanted


def test_memory_grows_with_the_page_not_with_its_depth():
    code = "<div>x" * 100_000 + "</span></p>" * 100_000
    tracemalloc.start()
    elements, texts = templates.read_page(code)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(elements) == 100_001 and peak < 200 * len(code)
    assert templates.main_text(elements, texts, templates._hashes("", elements), set()).count("x") == 100_000
