"""Main text of web pages, by removing what a site repeats on its pages.

Each page is read as a tree of elements.  Every block element outside the page's article gets a hash of its
tags and text; Spark counts on how many different pages of its host each hash occurs, and subtrees that recur
on many are template parts: they are deleted wherever they occur on that host.  Inside an article only
elements that are not prose (boxes, lists, tables) can be template parts, and pages with the same article count once,
so that passages and whole articles published twice stay.  Elements that HTML or their class names
declare to be menus, headers, footers, sidebars, notices, adverts, forms or comments go even on a host with few pages.

Null, empty and broken pages give the text that can be read, down to an empty string.  A null or odd URL counts as a host
of its own.  Equal rows get equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.llm.frames import settle

MIN_PAGES = 8  # a template part occurs on at least this many pages of its host
MAX_BROADCAST_PARTS = 500_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|math|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements that run on within a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
# Elements that are never main text, and those that are not when they stand outside the article.
NEVER = frozenset("head nav footer aside form button menu dialog".split())
OUTSIDE = frozenset(["header"])
ARTICLE = frozenset(["article", "main"])
# Names in class, id or role attributes of parts that are not main text.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies consent disqus footer header menu modal nav navbar navigation newsletter notice popup promo promotion related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
COMMENTS = frozenset(["comment", "comments"])  # the only names that make an article one of these
# An element that a start tag closes when it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}


@dataclass
class Element:
    tag: str
    parent: int
    drop: bool
    inside: bool  # within an article
    parts: list[str] = field(default_factory=list)  # own text and the hashes of the elements within, for its hash


def _declared(tag: str, attributes: str, inside: bool) -> bool:
    if tag in NEVER or tag in OUTSIDE and not inside:
        return True
    if tag in ("html", "body") or tag in PROSE or "=" not in attributes:
        return False
    names = " ".join(x for found in _NAMES.findall(attributes) for x in found).lower().replace("_", "-").split()
    return not COMMENTS.isdisjoint(names) if tag in ARTICLE else any(name.split("-")[0] in BOILERPLATE for name in names)


def read_page(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The page's block elements, and its text in order with the element that each stretch belongs to."""
    elements = [Element("", -1, False, False)]
    texts: list[tuple[int, str]] = []
    current, at = 0, 0
    open_tags: Counter[str] = Counter()

    def say(text: str) -> None:
        if text:
            texts.append((current, text))
            elements[current].parts.append(text)

    def close(to: int) -> None:
        nonlocal current
        while current != to:
            done = elements[current]
            current = done.parent
            open_tags[done.tag] -= 1
            elements[current].parts.append(f"<{done.tag} {xxhash.xxh64_hexdigest(''.join(done.parts))}>")
        texts.append((current, " "))

    for match in _TOKEN.finditer(html):
        say(html[at:match.start()])
        at = match.end()
        tag = (match[3] or match[6] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            continue
        if match[2] or match[5]:
            if open_tags[tag]:
                found = current
                while elements[found].tag != tag:
                    found = elements[found].parent
                close(elements[found].parent)
            continue
        texts.append((current, " "))
        if tag in VOID:
            continue
        if elements[current].tag in PROSE and elements[current].tag != "blockquote" or elements[current].tag in CLOSES.get(tag, ()):
            close(elements[current].parent)
        above = elements[current]
        drop = _declared(tag, match[4] or match[7] or "", above.inside)
        elements.append(Element(tag, current, drop, above.inside or tag in ARTICLE))
        current = len(elements) - 1
        open_tags[tag] += 1
    say(html[at:])
    close(0)
    return elements, texts


def _above_articles(elements: list[Element]) -> set[int]:
    """Elements that hold an article; they are never boilerplate as a whole."""
    above: set[int] = set()
    for i, e in enumerate(elements):
        while e.tag in ARTICLE and not e.drop and i and i not in above:
            i = elements[i].parent
            above.add(i)
    return above


def _hashes(host: str, elements: list[Element]) -> list[int]:
    """A hash of host, tags and text for each subtree that may be a template part, else 0."""
    above = _above_articles(elements)
    found = []
    for i, e in enumerate(elements):
        content = "" if i in above or e.tag in ("", "html", "body", *ARTICLE) or e.inside and e.tag in PROSE else "".join(e.parts)
        found.append(xxhash.xxh64_intdigest(f"{host}\0{e.tag}\0{content}") - (1 << 63) if content.strip() else 0)
    return found


def main_text(elements: list[Element], texts: list[tuple[int, str]], hashes: list[int], template: set[int]) -> str:
    gone, above = [False] * len(elements), _above_articles(elements)
    for i, e in enumerate(elements):
        gone[i] = e.drop and i not in above or hashes[i] in template or i > 0 and gone[e.parent]
    # Where a page marks its article, the rest of the page is not main text.
    marked = any(e.inside and not gone[i] for i, e in enumerate(elements))
    return " ".join(unescape("".join(t for i, t in texts if not gone[i] and (elements[i].inside or not marked))).split())


def _host(url: str | None) -> str:
    return re.sub(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?", "", (url or "").strip().lower()).split("/")[0].split("?")[0].split("#")[0]


def page_parts(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``source, part, page``: each page (a hash of its address and code), its subtrees, and its article."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, parts, articles = [], [], []
            for address, code, source in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                elements, _ = read_page(code or "")
                article = "".join("".join(e.parts) for e in elements if e.tag in ARTICLE and not elements[e.parent].inside)
                same = xxhash.xxh64_intdigest(article or code or "") - (1 << 63)
                found = {h for h in _hashes(_host(address), elements) if h}
                sources += [source] * len(found)
                parts += found
                articles += [same] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (sources, parts, articles)], names=["source", "part", "page"])

    return pages.select(url, html, F.xxhash64(url, html)).mapInArrow(read, "source bigint, part bigint, page bigint")


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns with the page's main ``text`` and ``n_chars``, its length in code points.

    White space within the text is one space.  Template parts are counted by their hashes, which include the host, so a host with very
    many pages is spread over all tasks.  The hashes of all template parts go to every task if they are few; else each page
    gets those that occur on it by a join.
    """
    seen = page_parts(pages, html, url)
    template = settle(seen.select("part", "page").distinct().groupBy("part").agg(F.count(F.lit(1)).alias("n"))
                      .filter(F.col("n") >= MIN_PAGES).select("part"))
    kept = [c for c in keep if c not in ("text", "n_chars")]
    rows = pages.select(*kept, F.col(html).alias("_html"), F.col(url).alias("_url"), F.xxhash64(url, html).alias("_source"))
    if template.count() <= MAX_BROADCAST_PARTS:
        known = {r["part"] for r in template.collect()}
        rows = rows.withColumn("_parts", F.lit(None).cast("array<bigint>"))
    else:
        known = frozenset()
        own = seen.join(template, "part").groupBy(F.col("source").alias("_source")).agg(F.collect_set("part").alias("_parts"))
        rows = rows.join(own, "_source", "left")
    rows = rows.select(*kept, "_html", "_url", "_parts")
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept), "text string, n_chars bigint"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for code, address, listed in zip(*(batch.column(len(kept) + i).to_pylist() for i in range(3)), strict=True):
                elements, stretches = read_page(code or "")
                texts.append(main_text(elements, stretches, _hashes(_host(address), elements), set(listed) if listed else known))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(kept))), pa.array(texts, pa.string()),
                 pa.array(np.array([len(t) for t in texts], dtype=np.int64))], names=[*kept, "text", "n_chars"])

    return rows.mapInArrow(extract, schema)
