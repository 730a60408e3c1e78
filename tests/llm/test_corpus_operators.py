"""Corpus operators against brute force, exact round trips and held-out labels, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from navsentry.llm import (line_dedup, lm_scoring, mixing, near_duplicates, packing, quality_net, quality_rules, sharding, templates,
                           vector_search)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_packing_places_every_token_once(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(odd_docs, path), group_pieces=16).collect()
    wanted = Counter()
    for r in odd_docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        wanted.update((r.doc_id, k, a, b - a, crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == wanted
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= sum(r.length for r in rows) / 1024 + 2
    assert packing.pack(packing.token_pieces(no_docs, path)).count() == 0


def test_mix_meets_its_targets_and_repeats_itself(odd_docs, no_docs):
    found = mixing.mix_sources(odd_docs, group_docs=4).collect()
    again = mixing.mix_sources(odd_docs.repartition(7), group_docs=4).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in odd_docs.collect())
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.copies <= 3
        taken[r.source_size, r.target] += r.copies * r["size"]
    assert sum(t for _, t in taken) == pytest.approx(sum(s for s, _ in taken))
    assert all(t <= 3 * s + 1e-6 for s, t in taken)
    mixed = mixing.mixed_documents(odd_docs, group_docs=4)
    assert mixed.columns == odd_docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mixing.mix_sources(no_docs).count() == 0


def test_mix_comes_near_the_target(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
                                   F.repeat(F.lit("w "), (F.col("id") % 50 + 5).cast("int")).alias("text"))
    rows = mixing.mix_sources(docs, group_docs=50).withColumn("taken", F.col("copies") * F.col("size"))
    for r in rows.groupBy("target").agg(F.sum("taken").alias("taken")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.01)


def test_targets_are_reshared_until_none_is_above_its_limit(spark):
    # Made-up sizes: b reaches its limit at once, and f only by what is shared again.
    words = {"a": 400, "b": 3, "c": 90, "d": 150, "e": 200, "f": 78, None: 41}
    rows = [(i, "w " * n, source) for i, (source, n) in enumerate(words.items())]
    found = {r.doc_id: r.target for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    weights = {source: (1, 2, 3)[i % 3] for i, source in enumerate(words)}
    targets, steps, left = {}, 0, sum(words.values())
    while True:
        free = [x for x in words if x not in targets]
        shares = {x: left * weights[x] / sum(weights[y] for y in free) for x in free}
        above = {x: 3 * words[x] for x in free if shares[x] > 3 * words[x]}
        if not above:
            break
        targets |= above
        left, steps = left - sum(above.values()), steps + 1
    targets |= shares
    assert steps > 1
    assert [found[i] for i in range(len(rows))] == pytest.approx(list(targets[source] for source in words))


def test_shards_are_even_and_gapless(odd_docs, no_docs):
    small = odd_docs.filter("doc_id != 104")
    rows = sharding.shard(small, shards=4, slot_rows=3).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in small.collect()}
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, crc32(texts[r.doc_id])) for r in rows)
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    sizes = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert len(rows) == small.count() and max(sizes) - min(sizes) <= 2 * max(map(len, texts.values())) + 2
    assert sharding.shard(no_docs).count() == 0


def test_equal_texts_share_a_shard(spark):
    # 200 texts, each in four copies that take 8% of a shard together.
    small = [(i, f"some text {i % 200:03}") for i in range(800)]
    rows = sharding.shard(spark.createDataFrame(small, "doc_id long, text string")).collect()
    own = defaultdict(set)
    for r in rows:
        own[r.text_crc32].add(r.shard)
    assert len(own) == 200 and all(len(shards) == 1 for shards in own.values()) and len({r.shard for r in rows}) == 16

    # Copies of one text that fill several shards are still divided evenly.
    large = small + [(1000 + i, "the same words again") for i in range(3000)]
    sizes = Counter()
    for r in sharding.shard(spark.createDataFrame(large, "doc_id long, text string")).collect():
        sizes[r.shard] += r["size"]
    assert len(sizes) == 16 and max(sizes.values()) < 1.15 * min(sizes.values())


def test_quality_counts_match_brute_force(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    found = {r.doc_id: r for r in quality_rules.quality_rules(odd_docs, labels).collect()}
    for row in odd_docs.collect():
        text, r = row.text or "", found[row.doc_id]
        words = WORD.findall(text)
        times = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if times[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines.total() - len(lines), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.quality_rules(no_docs, labels.limit(0)).count() == 0


@pytest.mark.parametrize("model", [quality_net, quality_rules])
def test_held_out_texts_are_told_apart(spark, sf001, model):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = quality_net.held_out()
    if model is quality_net:
        scored = model.quality_classifier(docs, labels).select("doc_id", (F.col("predicted") == 1).alias("good"))
    else:
        scored = model.quality_rules(docs, labels.filter(~held)).filter("n_words >= 20").select("doc_id", F.col("kept").alias("good"))
    rows = scored.join(labels, "doc_id").filter(held).collect()
    assert np.mean([r.good == (r.quality == 1) for r in rows]) > 0.93
    assert np.mean([r.good for r in rows if r.quality == 1]) > 0.95


def test_classifier_takes_odd_rows(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality"))
    rows = quality_net.quality_classifier(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_net.quality_classifier(no_docs, labels).count() == 0


def _classes(docs: dict) -> dict:
    """Brute force: class, copies and links of each text."""
    sets = {}
    for i, text in docs.items():
        w = WORD.findall(text or "")
        sets[i] = frozenset([tuple(w)] if 0 < len(w) < 5 else [tuple(w[k:k + 5]) for k in range(len(w) - 4)])
    distinct = list(set(sets.values()))
    near = {a: [b for b in distinct if a != b and len(a & b) >= 0.8 * len(a | b)] for a in distinct}
    root = {s: min(i for i in sets if sets[i] == s) for s in distinct}
    while (lower := {s: min([root[s], *(root[o] for o in near[s])]) for s in distinct}) != root:
        root = lower
    return {i: (root[s], len(near[s])) for i, s in sets.items()}


@pytest.mark.parametrize("small_buckets", [True, False])
def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs, small_buckets, monkeypatch):
    if not small_buckets:
        monkeypatch.setattr(near_duplicates, "PAIR_BUCKET", 2)
        monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 3)
    base = " ".join(f"w{i * i % 101}" for i in range(90)).split()
    edited = [(200 + k, " ".join([*base[:k * 9], f"new{k}", *base[k * 9 + 1:]]), "s") for k in range(9)]
    docs = odd_docs.select("doc_id", "text", "source").unionByName(spark.createDataFrame(edited, "doc_id long, text string, source string"))
    found = {r.doc_id: (r.class_id, r.links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == _classes({r.doc_id: r.text for r in docs.collect()})
    if small_buckets:
        left = near_duplicates.one_of_each(docs)
        assert Counter(r.doc_id for r in left.collect()) == Counter({c for c, _ in found.values()})
        assert near_duplicates.near_duplicates(no_docs).count() == 0


def _within(a: str, b: str, edits: int) -> bool:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1] <= edits


@pytest.mark.parametrize(("edits", "bucket"), [(1, 50), (1, 2), (2, 50)])
def test_line_dedup_matches_brute_force(spark, edits, bucket):
    rng = np.random.default_rng(5)
    lines = ["".join(rng.choice(list("abc "), rng.integers(3, 14))) for _ in range(20)]
    docs = []
    for i in range(80):
        own = [list(lines[k]) for k in rng.integers(0, len(lines), rng.integers(0, 6))]
        for line in own:
            for _ in range(rng.integers(0, 3)):
                line.insert(rng.integers(0, len(line) + 1), "abcd"[rng.integers(0, 4)])
        docs.append((i, "\n".join(map("".join, own))))
    docs += [(200, None), (201, "")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), edits, 4, bucket_lines=bucket)
    seen, wanted = [], {}
    for i, text in docs:
        stay = []
        for line in (text or "").split("\n"):
            if not line.strip() or not any(line == s or min(len(line), len(s)) >= 4 and _within(line, s, edits) for s in seen):
                stay.append(line)
            seen.append(line)
        wanted[i] = None if text is None else "\n".join(stay)
    assert {r.doc_id: r.text for r in found.collect()} == wanted


@pytest.mark.parametrize("bucket", [50, 2])
def test_line_dedup_finds_reworded_lines(spark, bucket):
    # Made-up lines of 12 to 300 words, some with a common passage, and one of characters without spaces.
    rng = np.random.default_rng(3)
    passage = [f"common{i}" for i in range(9)]
    lines = [[f"w{x}" for x in rng.integers(0, 400, n)] + passage * (n % 2) for n in (12, 25, 40, 61, 75, 120, 300)]
    docs = [(i, " ".join(line)) for i, line in enumerate(lines)]
    for line in lines:
        for changes in (1, 2, len(line) // 10, len(line) // 10 + 1):
            new = list(line)
            for k, at in enumerate(rng.choice(len(line), changes, replace=False)):
                new[at] = f"different{len(docs)}x{k}"
            docs.append((len(docs), " ".join(new)))
    signs = "".join(chr(0x4E00 + x) for x in rng.integers(0, 3000, 60))
    docs += [(10**6, signs), (10**6 + 1, signs[:20] + "\u4dff\u4dfe" + signs[22:])]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), bucket_lines=bucket)

    def near(a: str, b: str) -> bool:
        a, b = (list(x) if " " not in x else x.split(" ") for x in (a, b))
        return _within(a, b, min(len(a), len(b)) // 10)

    wanted = {i for k, (i, text) in enumerate(docs) if any(near(text, earlier) for _, earlier in docs[:k])}
    assert len(wanted) > 20 and {r.doc_id for r in found.collect() if r.n_repeats} == wanted


def test_line_dedup_takes_odd_rows(odd_docs, no_docs):
    found = line_dedup.drop_repeated_lines(odd_docs)
    assert found.count() == odd_docs.count() and set(odd_docs.columns) < set(found.columns)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_scores_are_log_probabilities(odd_docs, no_docs):
    rows = lm_scoring.score_texts(odd_docs, F.col("doc_id") % 5 != 1, frequent_parts=20).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = [(r.doc_id, [*WORD.findall((r.text or "").translate(lower)), ""]) for r in odd_docs.collect()]
    counts = Counter(w for i, tokens in docs if i % 5 != 1 for w in tokens)
    total, room = counts.total(), counts.total() + 0.5 * (len(counts) + 1)
    wanted = Counter((i, len(t), sum(counts[w] > 0 for w in t), total, round(sum(math.log10((counts[w] + 0.5) / room) for w in t), 3)) for i, t in docs)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in rows) == wanted
    assert all(r.score < 0 for r in rows)
    assert lm_scoring.score_texts(no_docs, F.lit(True)).count() == 0


def _words_alone(spark, counted):
    """Words and joints of texts of one word each, from ``(word, learned, seen)``."""
    words = [(i, bytearray(w), n, m) for i, (w, n, m) in enumerate(counted)]
    joints = [(-1 - i, int.from_bytes(b"\0\0\0 " + (w + b" ")[:3].ljust(3, b"\0"), "big"), n, m) for i, (w, n, m) in enumerate(counted)]
    return (spark.createDataFrame(words, "hash long, word binary, learned long, seen long"),
            spark.createDataFrame(joints, "hash long, joint long, learned long, seen long"))


def test_next_bytes_share_one_probability(spark):
    short = lm_scoring.short_contexts(*_words_alone(spark, [(b"the", 5, 5), (b"then", 2, 2), (b"of", 7, 7), (b"a", 3, 3)]))
    for context in (b"\0\0\0 ", b"\0 th", b" the", b"zzzz"):
        keys = np.array([int.from_bytes(context, "big") << 8 | byte for byte in range(256)])
        assert (10 ** short.log10(keys, np.zeros(256), np.zeros(256))).sum() == pytest.approx(1)


def test_rare_contexts_count_however_many_there_are(spark):
    # Made-up words: one very frequent, the others seldom.
    seldom = [f"{a}{b}{c}ing{a}".encode() for a in "bdfg" for b in "aeio" for c in "klmn"]
    parts = _words_alone(spark, [(b"the", 10**9, 10**9)] + [(w, i % 3, 3) for i, w in enumerate(seldom, 1)])
    assert sum(lm_scoring.short_contexts(*parts).counts[4] < 1000) > 50
    few, many = ({r.hash: r.spelled for r in lm_scoring.spelled_parts(*parts, limit).collect()} for limit in (10**6, 10))
    assert len(few) == 2 * (len(seldom) + 1) and many == pytest.approx(few)


def _plain_scores(training: list[str], texts: list[str]) -> list[float]:
    """The scores of ``texts``, one byte after the other."""
    discount = 0.5
    follow = defaultdict(Counter)  # next bytes after up to four bytes, and after all that a word has so far
    lines = Counter()

    def steps(text):
        """For every byte, in words: what stands before it in the text and in its word."""
        before = b"\0\0\0 "
        for word in text.split():
            for at, byte in enumerate(word.encode() + b" "):
                yield before, (b"word", word.encode()[:at]) if at > 2 else None, byte
                before += bytes([byte])

    for text in training:
        lines.update(x for x in text.split("\n") if x.split())
        for before, own, byte in steps(text):
            for k in range(5):
                follow[before[len(before) - k:]][byte] += 1
            if own:
                follow[own][byte] += 1

    def log10(before, own, byte):
        result, ruled_out = 0.0, set()
        for context in [own] * bool(own) + [before[len(before) - k:] for k in range(4, -1, -1)]:
            left = {b: n for b, n in follow[context].items() if b not in ruled_out}
            if byte in left:
                return result + math.log10((left[byte] - discount) / sum(left.values()))
            if left:
                result += math.log10(discount * len(left) / sum(left.values()))
            ruled_out |= set(follow[context])
        return result - math.log10(256 - len(ruled_out))

    n_lines, n_words, n_texts = lines.total(), sum(len(t.split()) for t in training), len(training)
    line_ends, text_ends = (n_lines + 0.5) / (n_lines + n_words + 1), (n_texts + 0.5) / (n_texts + n_lines + 1)
    spell_line = (len(lines) + 0.5) / (n_lines + len(lines) + 1)
    scores = []
    for text in texts:
        spelled, score = iter(steps(text)), math.log10(text_ends)
        for line in (x for x in text.split("\n") if x.split()):
            bytes_of_line = sum(len(w.encode()) + 1 for w in line.split())
            by_words = sum(log10(*next(spelled)) for _ in range(bytes_of_line)) + len(line.split()) * math.log10(1 - line_ends)
            likely = 10 ** by_words * line_ends * spell_line + lines[line] / n_lines * (1 - spell_line)
            score += math.log10(likely) + math.log10(1 - text_ends)
        scores.append(score)
    return scores


@pytest.mark.parametrize("limit", [10**6, 10])
def test_scores_match_a_plain_loop(spark, limit, monkeypatch):
    monkeypatch.setattr(lm_scoring.spelled_parts, "__defaults__", (limit,))
    training = ["the river runs under the old stone bridge", "a stone under the bridge\nthe river", "old rivers run  a while\n\nthe river", "é漢 a"]
    others = ["the river runs under", "under runs river the", "the river", "stony bridges\nthe river", "é x 漢漢", "a\nb"]
    docs = spark.createDataFrame(list(enumerate(training + others)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") < len(training), frequent_parts=5).collect()}
    assert [found[i] for i in range(len(found))] == pytest.approx(_plain_scores(training, training + others))
    assert abs(found[4] - found[5]) > 0.1  # the same words in another order


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 360)]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (450, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = vector_search.top_k(table, F.col("vec_id") % 50 == 0, block_vectors=8)
    valid = {i: np.floor(256 * np.array(v)) for i, v in rows[:360]}
    wanted = set()
    for q in (i for i in valid if i % 50 == 0):
        best = sorted(((-int(valid[q] @ v), i) for i, v in valid.items() if i != q))[:5]
        wanted |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == wanted
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_page_text_without_what_the_site_repeats(spark):
    # Made-up pages: the box has no telling name and goes only because the site repeats it.
    body = "<html><head><title>t</title></head><body><div>Our site <p>says hello</div>{}<footer>f</footer><script>x('<p>')</script></body>"
    pages = [(i, "http://a.org/x", body.format(f"<p>Story  {i} &amp; more<p>The <b>en</b>d {i}")) for i in range(9)]
    pages += [(20, None, None), (21, "?", ""), (22, "b.org", body.format("<p>alone")), (23, "http://a.org", "<article class=c><p>a<br>b<div class='comments'>no</div>")]
    found = {r.page_id: r.text for r in templates.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(9)] == [f"Story {i} & more The end {i}" for i in range(9)]
    assert (found[20], found[21], found[22], found[23]) == ("", "", "Our site says hello alone", "a b")
