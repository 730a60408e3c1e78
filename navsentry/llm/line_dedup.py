"""Removal of repeated lines across documents, exact or nearly so, with built-in DataFrame functions only.

A line is a repeat if an earlier line is equal to it, within ``edits`` changed, missing or added characters, or a rewording:
of every ``WORDS_A_CHANGE`` words of the shorter line one may be changed, missing or added, however long the lines are.  In lines
with hardly a space, such as Chinese text or addresses, characters count in place of words.  Earlier means a smaller document key, then a smaller line number.  The first of all such lines stays.  Lines shorter than
``min_chars`` are repeats only of equal lines: they say too little to tell a near copy from chance.  Lines without a word stay.

Two lines within ``edits`` edits share at least one of ``edits + 1`` segments of the shorter one, nearly in place.
Each distinct line is filed under its own segments and looked up under the substrings that could be segments of a
line of its length or slightly less; lines that meet are compared by edit distance, computed in a narrow band.
A segment that very many lines share would give too many pairs: there, the rest of each line is cut into segments
again, so that only lines meet which agree in more than one place.  No pair within the limit is missed.

A change takes at most one different word from a line.  With all words in one order, the same for every line, two rewordings
therefore share one of the first limit + 1 different words of each, so a line is filed under few of its words.  Long words come
first, since they are rare as a rule.  A change also flips at most two bits of a line's parity, which has one
bit for each 64th of all words and tells most chance meetings without a look at the texts.  By the same count, rewordings share two of the
first limit + 2 words, and three of the first limit + 3: where too many lines meet under one word, they are filed again under it and each
later one, and so on.  Words are compared by 20 bits of their hashes.

Null texts stay null, and empty ones empty.  Rows with equal key and text count as one and get equal results.  A text all of
whose lines are repeats becomes empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navsentry.llm.frames import settle, stored

EDITS = 1
MIN_CHARS = 20
_MAP_BITS = 1 << 25  # 8 MB at most in every task
BUCKET_LINES = 50  # lines filed under one segment up to which all are compared
WORDS_A_CHANGE = 10
SHARED_WORDS = 3  # rare words that lines must share to meet where fewer would bring too many together
BROADCAST_KEYS = 1_000_000  # 8 bytes each
_FILL = [2**63 - SHARED_WORDS + i for i in range(1, SHARED_WORDS)]  # after all words in the common order
LONG_WORD = 20  # mean characters a word from which a line counts as written without spaces


@dataclass(frozen=True)
class _Key:
    """One way to meet: a segment under which a line is filed, or a substring under which it is looked up."""

    filed: bool
    shorter: int  # by how much the other line may be shorter
    segment: int
    shift: int


def _keys(edits: int) -> list[_Key]:
    """Every way in which a line must be filed and looked up to find all lines within ``edits``.

    With ``i`` segments before it and ``edits - i`` after it, a shared segment moves by no more than the edits
    that can fall on either side.  Lines of equal length with a segment in place meet where both are filed.
    """
    found = [_Key(True, 0, i, 0) for i in range(edits + 1)]
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            shifts = range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)
            found += [_Key(False, shorter, i, s) for s in shifts if shorter or s]
    return found


def _place(key: _Key, length: Column, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and length of the substring of a line of this length that belongs to ``key``."""
    whole = length - key.shorter
    each, longer = F.floor(whole / (edits + 1)), whole % (edits + 1)
    short_ones = edits + 1 - longer  # the last segments are one character longer
    start = each * key.segment + F.greatest(F.lit(key.segment) - short_ones, F.lit(0)) + key.shift + 1
    return start.cast("int"), (each + (F.lit(key.segment) >= short_ones).cast("int")).cast("int")


def _hash(line: Column, key: _Key, edits: int, *context: Column) -> Column:
    """Equal for a filed segment and a substring looked up that may be the same segment; null where it does not fit."""
    length = F.length(line)
    start, size = _place(key, length, edits)
    fits = (length - key.shorter >= 0) & (start >= 1) & (start + size - 1 <= length)
    return F.when(fits, F.xxhash64(*context, length - key.shorter, F.lit(key.segment), line.substr(start, size)))


def _cuts(rows: DataFrame, edits: int, *context: Column) -> DataFrame:
    """Every key of the column ``rest``, and what is ``left`` of it without that key's substring."""
    rest, found = F.col("rest"), []
    for way in _keys(edits):
        start, size = _place(way, F.length(rest), edits)
        left = F.concat(rest.substr(F.lit(1), start - 1), rest.substr(start + size, F.length(rest)))
        found.append(F.struct(_hash(rest, way, edits, *context).alias("key"), F.lit(way.filed).alias("filed"), left.alias("left")))
    return rows.withColumn("_cut", F.explode(F.array(*found))).select(*rows.columns, "_cut.*").drop("rest").filter("key is not null")


def _meetings(rows: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of lines that share a key (``key, line, filed``), at least one of them filed there."""
    filed = rows.filter("filed").select("key", F.col("line").alias("a"))
    others = rows.select("key", F.col("line").alias("b"), F.col("filed").alias("both"))
    return filed.join(others, "key").filter("a != b and (not both or a < b)").select("a", "b")


def _wanted_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``line, text`` of the ``wanted`` lines and few others, so that a join need not move every text.

    The wanted lines set bits in a map of ``_MAP_BITS`` bits, and lines without their bit are left out: its size never
    grows, and a fuller map only lets more lines through.
    """
    slot, bit = F.pmod(F.shiftright("line", 6), F.lit(_MAP_BITS // 64)), F.expr("shiftleft(1L, cast(line & 63 as int))")
    bits = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    return (texts.withColumn("_slot", slot).join(F.broadcast(bits), "_slot")
            .filter(F.col("_bits").bitwiseAND(bit) != 0).select("line", "text"))


def _similar_lines(lines: DataFrame, texts: DataFrame, edits: int, bucket_lines: int) -> DataFrame:
    """Pairs ``a, b`` of lines within ``edits``; ``lines`` has ``line, keys`` and ``texts`` finds ``line, text``."""
    ways = _keys(edits)
    rows = (lines.select("line", F.posexplode("keys").alias("way", "key")).filter("key is not null")
            .select("key", "line", (F.col("way") <= edits).alias("filed")))
    crowded = settle(rows.filter("filed").groupBy("key").count().filter(F.col("count") > bucket_lines).select("key"))
    pairs = [_meetings(rows.join(crowded, "key", "left_anti"))]
    if not crowded.isEmpty():
        within = rows.join(crowded, "key").select("line", F.col("key").alias("context")).distinct()
        whole = _wanted_texts(texts, within).join(within, "line").dropDuplicates(["line", "context"]).withColumnRenamed("text", "rest")
        # Under a crowded segment, each line goes on without it.
        work = settle(_cuts(whole, edits).filter("key = context").select("line", "context", F.col("left").alias("rest"), "filed"))
        while True:
            cuts = settle(_cuts(work.withColumnRenamed("filed", "was_filed"), edits, F.col("context")))
            sizes = cuts.filter("filed").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max(F.length("left")).alias("longest"))
            crowded = settle(sizes.filter((F.col("n") > bucket_lines) & (F.col("longest") > edits)).select("key"))
            calm = cuts.join(crowded, "key", "left_anti")
            one = calm.filter("filed").select("key", F.col("line").alias("a"), F.col("was_filed").alias("x"))
            two = calm.select("key", F.col("line").alias("b"), F.col("was_filed").alias("y"))
            pairs.append(settle(one.join(two, "key").filter("a != b and (x or y)").select("a", "b").distinct()))
            if crowded.isEmpty():
                break
            work = settle(cuts.join(crowded, "key").select("line", F.col("key").alias("context"), F.col("left").alias("rest"),
                                                           F.col("was_filed").alias("filed")).distinct())
    found = pairs[0]
    for more in pairs[1:]:
        found = found.unionByName(more)
    found = settle(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return _with_texts(found, texts, F.col("text")).filter(F.levenshtein("x", "y", edits) >= 0).select("a", "b")


def _with_texts(pairs: DataFrame, texts: DataFrame, form: Column) -> DataFrame:
    """The settled ``pairs`` with ``x`` and ``y``: the texts of ``a`` and ``b`` in the given form."""
    lines_met = settle(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct())
    met = stored(_wanted_texts(texts, lines_met).select("line", form.alias("text")).join(lines_met, "line").dropDuplicates(["line"]))
    return (pairs.join(met.select(F.col("line").alias("a"), F.col("text").alias("x")), "a")
            .join(met.select(F.col("line").alias("b"), F.col("text").alias("y")), "b"))


def _words(line: Column) -> Column:
    words = F.split(line, " ")
    return F.when(F.length(line) > LONG_WORD * F.size(words), F.split(line, "")).otherwise(words)


def _only_by_characters(length: Column, n: Column, edits: int) -> Column:
    """Whether lines within ``edits`` characters of one with ``n`` words may be no rewordings: an edit can change two words."""
    return (n <= 2 * edits * WORDS_A_CHANGE) | (length > LONG_WORD * (n - 2 * edits))


def _ranked(word: Column) -> Column:
    """A hash of a word that orders long words, which are rare as a rule, before short ones."""
    rank = F.lit(127) - F.least(F.octet_length(word), F.lit(127))
    return F.shiftleft(rank.cast("bigint"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 8))


def _described(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """``line, place, keys, n_words, rare, parity`` of each of the ``lines`` (``line, place, text``).

    ``keys`` has the hashes for ``edits``, and ``rare`` those of as many of a line's rarest words as it takes to share
    ``SHARED_WORDS`` with each rewording.  Lines with fewer different words all share the words in ``_FILL`` besides.
    Null for lines too short, and ``rare`` for lines in which no word may change.
    """
    text, one = F.col("text"), F.lit(1).cast("bigint")
    wanted = F.floor(F.col("n_words") / WORDS_A_CHANGE).cast("int") + SHARED_WORDS
    parity = F.aggregate("codes", F.lit(0).cast("bigint"), lambda bits, code: bits.bitwiseXOR(
        F.call_function("shiftleft", one, code.bitwiseAND(F.lit(63)).cast("int"))))
    # Each step uses the columns of the one before more than once, so that none is computed twice.
    return (lines.select("line", "place", "text", F.length(text).alias("length"), F.split(text, " ").alias("spaced"))
            .select("line", "place", "text", "length", F.size("spaced").alias("n_spaced"),
                    F.when(F.col("length") > LONG_WORD * F.size("spaced"), F.split(text, "")).otherwise(F.col("spaced")).alias("words"))
            .select("line", "place", F.size("words").alias("n_words"),
                    F.when((F.col("length") >= min_chars) & _only_by_characters(F.col("length"), F.col("n_spaced"), edits),
                           F.array(*(_hash(text, way, edits) for way in _keys(edits)))).alias("keys"),
                    F.when((F.col("length") >= min_chars) & (F.size("words") >= WORDS_A_CHANGE), F.transform("words", _ranked)).alias("codes"))
            .select("line", "place", "n_words", "keys", parity.alias("parity"),
                    F.slice(F.sort_array(F.array_distinct("codes")), F.lit(1), wanted).alias("rare"))
            .withColumn("rare", F.when(F.size("rare") < wanted, F.concat("rare", F.array(*(F.lit(x) for x in _FILL)))).otherwise(F.col("rare"))))


def _word_codes(words: Column) -> Column:
    """A text with one character for each word."""
    code = F.transform(words, lambda w: F.lpad(F.hex(F.xxhash64(w).bitwiseAND(F.lit(0xFFFFF)) + 0x10000), 8, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-32")


def _reworded(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the ``pairs`` that are rewordings of each other."""
    limit = f"cast(least(length(x), length(y)) / {WORDS_A_CHANGE} as int)"
    return _with_texts(settle(pairs.distinct()), texts, _word_codes(_words(F.col("text")))).filter(F.expr(f"levenshtein(x, y, {limit}) >= 0")).select("a", "b")


def _meet(ones: DataFrame, others: DataFrame, order: str, parity: str | None = None) -> DataFrame:
    """Pairs ``a, b`` with a common ``key``, ``a`` first by the column ``order``, whose numbers of words and parities allow a rewording."""
    bits = F.lit(0) if parity is None else F.col(parity)
    one = ones.select("key", F.col("line").alias("a"), F.col("n_words").alias("n"), F.col(order).alias("p"), bits.alias("x"))
    two = others.select("key", F.col("line").alias("b"), F.col("n_words").alias("m"), F.col(order).alias("q"), bits.alias("y"))
    limit = f"floor(least(n, m) / {WORDS_A_CHANGE})"
    return one.join(two, "key").filter(f"p < q and abs(n - m) <= {limit} and bit_count(x ^ y) <= 2 * {limit}").select("a", "b")


def _small(keys: DataFrame) -> DataFrame:
    """The settled ``keys``, sent to every executor if they are few."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _rewordings(lines: DataFrame, texts: DataFrame, bucket_lines: int) -> DataFrame:
    """Pairs ``a, b`` of rewordings, at least one with an earlier line for each line that has any.

    ``lines`` has ``line, first, n_words, rare, parity``, and ``texts`` finds ``line, text``.
    """
    about = ["line", "first", "n_words", "parity", "rare"]
    rows = (lines.select(*about, F.posexplode("rare").alias("at", "key"))
            .filter(f"at <= floor(n_words / {WORDS_A_CHANGE})"))
    met = None
    for shared in range(1, SHARED_WORDS + 1):
        crowded = _small(settle(rows.groupBy("key").count().filter(F.col("count") > bucket_lines).select("key")))
        calm = rows.join(crowded, "key", "left_anti")
        pairs = _meet(calm, calm, "line", "parity")
        met = pairs if met is None else met.unionByName(pairs)
        if crowded.isEmpty():
            return settle(_reworded(met, texts))
        busy = rows.join(crowded, "key")
        if shared < SHARED_WORDS:
            # The next word that two lines share comes later in the common order.
            rows = (busy.withColumnsRenamed({"at": "before", "key": "with"}).select(*about, "before", "with", F.posexplode("rare").alias("at", "word"))
                    .filter("at > before").select(*about, "at", F.xxhash64("with", "word").alias("key")))
    found = settle(_reworded(met, texts))
    rows = settle(busy.select("line", "first", "n_words", "parity", "key"))
    # Most of a large group of rewordings are close to its first line, and need no look at the others.
    heads = rows.groupBy("key").agg(F.min(F.struct("first", "line", "n_words", "parity")).alias("head")).select("key", "head.*")
    near_head = settle(_reworded(_meet(heads, rows, "first", "parity"), texts))
    open_ = rows.join(near_head.select(F.col("b").alias("line")).distinct(), "line", "left_anti")
    return found.unionByName(near_head).unionByName(_reworded(_meet(rows, open_, "first", "parity"), texts))


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS, text: str = "text", key: str = "doc_id",
                        bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """``docs`` with repeated lines gone from the text, and ``n_lines`` and ``n_repeats``: the lines before, and those gone."""
    own = F.xxhash64(F.col(text))
    lines = (docs.select(F.col(key).alias("key"), own.alias("row"), F.posexplode(F.split(text, "\n")).alias("at", "text"))
             .filter(F.col("text").rlike(r"[^\t-\r ]"))
             .select("key", "row", "at", "text", F.xxhash64("text").alias("line")))
    places = F.struct("key", "row", "at")
    distinct = stored(_described(lines.select("line", places.alias("place"), "text"), edits, min_chars)
                      .groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                           *(F.first(c).alias(c) for c in ("keys", "n_words", "rare", "parity"))))
    texts = lines.select("line", "text")
    similar = settle(_similar_lines(distinct.select("line", "keys"), texts, edits, bucket_lines)
                     .unionByName(_rewordings(distinct, texts, bucket_lines)))
    firsts = distinct.select("line", "first")
    late = (similar.join(firsts.withColumnsRenamed({"line": "a", "first": "of_a"}), "a").join(firsts.withColumnsRenamed({"line": "b", "first": "of_b"}), "b")
            .select(F.when(F.col("of_a") < F.col("of_b"), F.col("b")).otherwise(F.col("a")).alias("line")).distinct().withColumn("late", F.lit(True)))

    # Lines that occur once and are like no earlier one need no further look.
    repeated = (distinct.select("line", "first", "last").join(late, "line", "left").filter("late or first != last")
                .select("line", F.when(F.col("late"), F.lit(None)).otherwise(F.col("first")).alias("stays")))
    gone = (lines.select("key", "row", "at", "line").distinct().join(repeated, "line").filter(~F.col("stays").eqNullSafe(places))
            .groupBy("key", "row").agg(F.collect_set("at").alias("_gone")).withColumnsRenamed({"key": "_key", "row": "_row"}))
    marked = docs.withColumn("_own", own).join(gone, (F.col("_own") == F.col("_row")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    every = F.split(text, "\n")
    left = F.array_join(F.filter(every, lambda _, i: ~F.array_contains("_gone", i)), "\n")
    changed = {text: F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left), "n_lines": F.coalesce(F.size(every), F.lit(0)),
               "n_repeats": F.coalesce(F.size("_gone"), F.lit(0))}
    return marked.select(*(c for c in docs.columns if c not in changed), *(v.alias(c) for c, v in changed.items()))
