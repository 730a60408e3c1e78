"""Language-model scores of whole texts by prediction by partial matching over byte contexts.

The model is a trie of contexts, counted over all training texts.  A line that training has seen is predicted whole.
Otherwise the model escapes to the line's words, and spells them byte by byte, with one space between two words.  The
context is everything the word has so far, once that is three bytes, and where that has not seen the next byte, the last
four bytes of the text, then three, and so on to none, leaving out the bytes that the longer context has ruled out
(escape estimate D, symbol exclusion).  Contexts run on from word to word and from line to line, so the order of words counts.
Copied passages thus cost little, words seen in training about their own frequency, and new words their spelling.

Lines and word-long contexts grow with the corpus.  They stay in Spark.  Only a word's first three bytes depend on what stands
before it, and on no more than three bytes of that: these seven bytes are a joint.  Each distinct joint is scored once, and so is the rest of
each distinct word, in groups of words with the same first three bytes; texts meet the scores in joins.  Only two tables with a fixed largest
size go to every task: the contexts of up to four bytes, if they are few enough, and the most frequent words and joints.  With more
contexts, joints and groups of words meet those they need in a join; none is left out.

The base score of a text is its unigram log probability with 0.5 added to every count.  A to Z count as lower case.  Null
counts as an empty text, whose only token is the end.  With nothing to learn from, words are spelled from equally likely
bytes.  Every row, repeated or not, gets one result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navsentry.llm.frames import settle
from navsentry.llm.text import Texts, mix, slices

FREQUENT_PARTS = 1_000_000  # words and joints, 24 bytes each in every task
SHORT_CONTEXTS = 1_000_000  # of each length up to which they go to every task, 16 bytes each
ORDER = 4
DISCOUNT = 0.5  # what each byte seen after a context gives up to bytes not seen there
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = 0x20  # stands before and after every word
_KEY = (1 << 8 * (ORDER + 1)) - 1  # the bits of a context and its next byte


def _lowered(texts: Texts) -> Texts:
    return Texts(_LOWER[texts.data], texts.bounds)


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``data`` as binary values."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def _lines(texts: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines that hold a word, and the first word of each (and the end)."""
    starts, ends = texts.spans(texts.data == 10)
    first = np.searchsorted(words, np.append(starts, len(texts.data)))
    held = first[1:] > first[:-1]
    return starts[held], ends[held], np.append(first[:-1][held], first[-1])


def _joints(texts: Texts, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """What stands around the start of each word, as one number: three bytes, the space and the word's first three bytes.

    Zeros stand for what lies before the text and after the word's own closing space.
    """
    data, starts = _letters(texts.data, begin, stop)
    first = texts.per_text(begin)
    text_start = np.repeat(starts[first[:-1]], np.diff(first))
    joint = np.zeros(len(begin), dtype=np.int64)
    for k in range(1 - ORDER, ORDER):
        at = starts[:-1] + k
        inside = (at >= text_start) & (k <= stop - begin + 1)
        joint = joint << 8 | np.where(inside, data[np.clip(at, 0, len(data) - 1)], 0)
    return joint


def _joint_bytes(joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to predict, with its last ``ORDER`` bytes as one number, and its joint."""
    keys, which, left = [], [], np.arange(len(joint))
    for k in range(ORDER - 2, -1, -1):
        keys.append(joint[left] >> 8 * k & _KEY)
        which.append(left)
        left = left[keys[-1] & 0xFF != _SPACE]
    return np.concatenate(keys), np.concatenate(which)


def _joint_hashes(joint: np.ndarray) -> np.ndarray:
    return mix(joint.astype(np.uint64) | np.uint64(1 << 63))


def counted_parts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """``hash, word, joint, learned, seen`` of each distinct word, joint and line; what a row is not is null.

    ``learned`` counts the training texts, ``seen`` all texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learns = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for start, end, texts in slices(batch.column(0)):
                texts = _lowered(texts)
                words = texts.words()
                lines = _lines(texts, words[0])[:2]
                joints = _joints(texts, *words)
                for kind, begin, hashes in (("word", words[0], texts.hashes(*words)), ("joint", words[0], _joint_hashes(joints)),
                                            ("line", lines[0], texts.hashes(*lines))):
                    owner = np.repeat(learns[start:end], np.diff(texts.per_text(begin)))
                    found, first, which, seen = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                    word, joint = pa.nulls(len(found), pa.binary()), pa.nulls(len(found), pa.int64())
                    if kind == "word":
                        word = _gather(texts.data, begin[first], words[1][first])
                    elif kind == "joint":
                        joint = pa.array(joints[first])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), word, joint, pa.array(np.bincount(which, owner, len(found)).astype(np.int64)), pa.array(seen)],
                        names=["hash", "word", "joint", "learned", "seen"])

    rows = docs.select(text, F.coalesce(learn, F.lit(False)).alias("learn"))
    return (rows.mapInArrow(count, "hash bigint, word binary, joint bigint, learned bigint, seen bigint")
            .withColumn("line", F.col("word").isNull() & F.col("joint").isNull())
            .groupBy("line", "joint", "hash").agg(F.first("word").alias("word"), F.sum("learned").alias("learned"), F.sum("seen").alias("seen")))


def _find(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """What each of ``values`` has for the ``wanted`` among the sorted ``keys``, 0 where missing."""
    if not len(keys):
        return [np.zeros(len(wanted)) for _ in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    here = keys[at] == wanted
    return [np.where(here, v[at], 0) for v in values]


def _step(count: np.ndarray, total: np.ndarray, kinds: np.ndarray, out: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """log10 probability of a byte in its context, or of the escape from there; 0 in a context never seen."""
    new = np.maximum(kinds - gone, 0)
    room = np.maximum(total - out, 1)
    step = np.where(count > 0, np.maximum(count, 1) - DISCOUNT, np.where(new > 0, DISCOUNT * new, room)) / room
    return np.where(total > 0, np.log10(step), 0)


@dataclass
class ShortContexts:
    """Counts of the bytes that follow contexts of up to ``ORDER`` bytes.

    ``keys[k]`` are ``k`` context bytes and the next byte as one number, sorted.  For each context, ``total`` has its
    occurrences and ``kinds`` its distinct next bytes; ``out`` and ``gone`` are what those bytes count, and how many of
    them there are, in the context one byte shorter.
    """

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    def __post_init__(self) -> None:
        self.contexts, self.values = [], []
        for k, (keys, counts) in enumerate(zip(self.keys, self.counts, strict=True)):
            shorter = _find(self.keys[k - 1], keys & ((1 << 8 * k) - 1), self.counts[k - 1])[0] if k else np.zeros(len(keys))
            contexts, which = np.unique(keys >> 8, return_inverse=True)
            self.contexts.append(contexts)
            self.values.append([np.bincount(which, x, len(contexts)) for x in (counts, np.ones(len(keys)), shorter, shorter > 0)])

    def count(self, key: np.ndarray) -> np.ndarray:
        return _find(self.keys[ORDER], key, self.counts[ORDER])[0]

    def log10(self, key: np.ndarray, out: np.ndarray, gone: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each key; a longer context has ruled out ``gone`` bytes counting ``out``."""
        result, left = np.zeros(len(key)), np.arange(len(key))
        for k in range(len(self.keys) - 1, -1, -1):
            short = key[left] & ((1 << 8 * (k + 1)) - 1)
            count, = _find(self.keys[k], short, self.counts[k])
            total, kinds, next_out, next_gone = _find(self.contexts[k], short >> 8, *self.values[k])
            met, hit = total > 0, count > 0
            result[left] += _step(count, total, kinds, out, gone)
            left, out, gone = left[~hit], np.where(met, next_out, out)[~hit], np.where(met, next_gone, gone)[~hit]
        result[left] -= np.log10(max(256 - len(self.keys[0]), 1))
        return result


def _letters(source: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words one after the other with a space before each and after the last, and where each begins (with its space); then the end."""
    lengths = stop - begin
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))
    data = np.full(starts[-1] + 1, _SPACE, dtype=np.uint8)
    within = np.arange(lengths.sum()) - np.repeat(starts[:-1] - np.arange(len(lengths)), lengths)
    data[within + np.repeat(starts[:-1] + 1, lengths)] = source[within + np.repeat(begin, lengths)]
    return data, starts


def _later_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Texts]:
    """Every byte after a word's first three: itself with its last ``ORDER`` bytes as one number, its word, where that begins and where it is.

    The last value has the words that these places are in.
    """
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data, starts = _letters(np.frombuffer(words.buffers()[2], dtype=np.uint8), offsets[:-1], offsets[1:])
    n = np.maximum(np.diff(offsets) + 2 - ORDER, 0)
    word = np.repeat(np.arange(len(words)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + starts[word] + ORDER
    key = np.zeros(len(at), dtype=np.int64)
    for k in range(ORDER, -1, -1):
        key = key << 8 | data[at - k]
    return key, word, starts[word], at, Texts(data, starts)


@dataclass
class NeededContexts:
    """What ``ShortContexts`` says of some keys: sorted ``keys`` and for each its ``count, total, kinds`` and ``rest``.

    ``rest`` is the log10 probability that the shorter contexts add.
    """

    keys: np.ndarray
    values: list[np.ndarray]

    def count(self, key: np.ndarray) -> np.ndarray:
        return _find(self.keys, key, self.values[0])[0]

    def log10(self, key: np.ndarray, out: np.ndarray, gone: np.ndarray) -> np.ndarray:
        count, total, kinds, rest = _find(self.keys, key, *self.values)
        return _step(count, total, kinds, out, gone) + rest


def _longest_contexts(words: DataFrame, joints: DataFrame) -> DataFrame:
    """``key, n``: how often training texts have each byte after each ``ORDER`` bytes."""

    def counting(find: Callable[[pa.Array], tuple[np.ndarray, ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    key, owner = find(batch.column(0))[:2]
                    found, which = np.unique(key, return_inverse=True)
                    n = np.bincount(which, batch.column(1).to_numpy()[owner], len(found)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["key", "n"])
        return count

    learned = [rows.filter("learned > 0").select(part, "learned").mapInArrow(counting(find), "key bigint, n bigint")
               for rows, part, find in ((words, "word", _later_bytes), (joints, "joint", lambda x: _joint_bytes(x.to_numpy())))]
    return settle(learned[0].unionByName(learned[1]).groupBy("key").agg(F.sum("n").alias("n")))


def _of_order(longest: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    found = (longest.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n"))
             .toArrow().sort_by("key"))
    return found["key"].to_numpy().astype(np.int64), found["n"].to_numpy().astype(np.float64)


def short_contexts(words: DataFrame, joints: DataFrame) -> ShortContexts:
    """All contexts of up to ``ORDER`` bytes, counted over all training texts."""
    return _all_contexts(_longest_contexts(words, joints))


def _all_contexts(longest: DataFrame) -> ShortContexts:
    return ShortContexts(*map(list, zip(*(_of_order(longest, k) for k in range(ORDER + 1)), strict=True)))


def _needed_contexts(wanted: DataFrame, longest: DataFrame) -> DataFrame:
    """The ``wanted`` rows with ``count, total, kinds, rest`` of their ``key``, a byte to predict with its context.

    Contexts with the same last two bytes meet in one task, which thus has all that the longer ones escape to; those of one byte
    and none are at most 65,792 and go to every task.
    """

    shortest = [_of_order(longest, k) for k in (0, 1)]

    def look_up(wanted: pa.Table, known: pa.Table) -> pa.Table:
        keys, counts = map(list, zip(*shortest, strict=True))
        key, n = known["key"].to_numpy(), known["n"].to_numpy()
        for k in range(2, ORDER + 1):
            found, which = np.unique(key & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
            keys.append(found), counts.append(np.bincount(which, n, len(found)))
        contexts = ShortContexts(keys, counts)
        key = wanted["key"].to_numpy()
        none = np.zeros(len(key))
        count = contexts.count(key)
        total, kinds = _find(contexts.contexts[ORDER], key >> 8, *contexts.values[ORDER][:2])
        rest = contexts.log10(key, none, none) - _step(count, total, kinds, none, none)
        return pa.table({"key": key, "count": count, "total": total, "kinds": kinds, "rest": rest})

    wanted = settle(wanted)
    last_two = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF)).alias("_last")
    values = (wanted.select("key").distinct().groupBy(last_two).cogroup(longest.groupBy(last_two))
              .applyInArrow(look_up, "key bigint, count double, total double, kinds double, rest double"))
    return wanted.join(values, "key")


def _spelling(short: ShortContexts | NeededContexts) -> Callable[[pa.Table], pa.Table]:
    """log10 probability of what follows the first three bytes of each word, in a group that holds all words with the same three."""

    def score(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        key, word, begin, end, texts = _later_bytes(rows["word"].chunk(0))

        # All that the word has so far is a context.
        learned = rows["learned"].to_numpy().astype(np.float64)[word]
        _, context = np.unique(texts.hashes(begin, end), return_inverse=True)
        _, first, event = np.unique(texts.hashes(begin, end + 1), return_index=True, return_inverse=True)
        count = np.bincount(event, learned, len(first))
        context_of = context[first]
        size = int(context.max(initial=-1)) + 1
        shorter = np.where(count > 0, short.count(key[first]), 0)
        total, kinds, out, gone = (np.bincount(context_of, x, size)[context] for x in (count, count > 0, shorter, shorter > 0))
        count = count[event]

        result = np.where(total > 0, np.log10(np.where(count > 0, np.maximum(count, 1) - DISCOUNT, DISCOUNT * np.maximum(kinds, 1)) / np.maximum(total, 1)), 0)
        left = count == 0
        result[left] += short.log10(key[left], out[left], gone[left])
        return pa.table({"hash": rows["hash"], "learned": rows["learned"], "seen": rows["seen"],
                         "spelled": pa.array(np.bincount(word, result, len(rows)), pa.float64())})

    return score


def spelled_parts(words: DataFrame, joints: DataFrame, limit: int = SHORT_CONTEXTS) -> DataFrame:
    """``hash, learned, seen, spelled``: log10 probabilities under the trie of the first bytes of words, and of the rest of words.

    The first belong to the ``joints``, whose ``learned`` is null here.  Up to ``limit`` contexts of a length go to every task.
    """
    longest = _longest_contexts(words, joints)
    schema = "hash bigint, learned bigint, seen bigint, spelled double"
    words = words.select("hash", "word", "learned", "seen").withColumn("_letters", F.substring("word", 1, 3))
    joints = joints.select("hash", "joint", "seen")
    if longest.count() <= limit:
        short = _all_contexts(longest)

        def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                key, which = _joint_bytes(batch.column(1).to_numpy())
                none = np.zeros(len(key))
                spelled = np.bincount(which, short.log10(key, none, none), len(batch))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.nulls(len(batch), pa.int64()), batch.column(2), pa.array(spelled, pa.float64())],
                                                 names=["hash", "learned", "seen", "spelled"])

        return words.groupBy("_letters").applyInArrow(_spelling(short), schema).unionByName(joints.mapInArrow(begin, schema))

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                key, word = _later_bytes(batch.column(0))[:2]
                yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(word)), pa.array(key)], names=["_letters", "key"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, which = _joint_bytes(batch.column(1).to_numpy())
            which = pa.array(which)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(which), batch.column(2).take(which), pa.array(key)], names=["hash", "seen", "key"])

    def score(rows: pa.Table, needed: pa.Table) -> pa.Table:
        needed = needed.sort_by("key")
        return _spelling(NeededContexts(needed["key"].to_numpy(), [needed[c].to_numpy() for c in ("count", "total", "kinds", "rest")]))(rows)

    needed = _needed_contexts(words.select("word", "_letters").mapInArrow(later, "_letters binary, key bigint").distinct(), longest)
    share = F.when(F.col("count") > 0, F.col("count") - DISCOUNT).otherwise(DISCOUNT * F.col("kinds")) / F.col("total")
    begun = (_needed_contexts(joints.mapInArrow(first, "hash bigint, seen bigint, key bigint"), longest)
             .groupBy("hash", "seen").agg(F.sum(F.when(F.col("total") > 0, F.log10(share)).otherwise(0.0) + F.col("rest")).alias("spelled")))
    return (words.groupBy("_letters").cogroup(needed.groupBy("_letters")).applyInArrow(score, schema)
            .unionByName(begun.withColumn("learned", F.lit(None).cast("bigint"))))


def _frequent(words: DataFrame, limit: int) -> pa.Table:
    """The words and joints seen most often: all above the lowest count that leaves no more than ``limit``."""
    level = F.floor(F.log2("seen") * 16).cast("int")
    total, least = 0, None
    for found, n in sorted(words.groupBy(level).count().collect(), reverse=True):
        total += n
        if total > limit:
            break
        least = found
    return (words.filter(level >= least) if least is not None else words.limit(0)).select("hash", "learned", "spelled").toArrow()


def score_texts(docs: DataFrame, learn: Column, text: str = "text", keep: Sequence[str] = ("doc_id",),
                frequent_parts: int = FREQUENT_PARTS) -> DataFrame:
    """The ``keep`` columns with ``n_tokens, n_known, train_tokens, base_score, score`` (log10) of each whole text.

    Texts for which ``learn`` holds are the training texts; all texts are scored.
    """
    parts = settle(counted_parts(docs, learn, text))
    words = settle(spelled_parts(parts.filter("word is not null"), parts.filter("joint is not null")))
    known_lines = parts.filter("line and learned > 0").select(F.col("hash").alias("_line"), F.col("learned").alias("_times"))
    n_texts = docs.filter(learn).count()
    n_words, distinct = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count(F.when(F.col("learned") > 0, 1))).first()
    n_lines, distinct_lines = known_lines.agg(F.coalesce(F.sum("_times"), F.lit(0)), F.count(F.lit(1))).first()
    total = n_words + n_texts
    room = total + 0.5 * (distinct + (n_texts > 0) + 1)
    # Each place in a line may end it, and each line may be a text's last.
    line_ends, text_ends = (n_lines + 0.5) / (n_lines + n_words + 1), (n_texts + 0.5) / (n_texts + n_lines + 1)
    spell_line = (distinct_lines + 0.5) / (n_lines + distinct_lines + 1)

    frequent = _frequent(words, frequent_parts).sort_by("hash")
    hashes, spelled, learned = frequent["hash"].to_numpy(), frequent["spelled"].to_numpy(), frequent["learned"].fill_null(0).to_numpy()
    base = np.where(frequent["learned"].is_valid().to_numpy(), np.log10((learned + 0.5) / room), 0)
    own = [docs.schema[c] for c in keep]
    # A row for each text (no line), one for each of its lines, and one for each word or joint outside the frequent ones.
    fields = "_row bigint, _place int, _line bigint, _word bigint, n bigint, n_known bigint, base double, spelled double"
    schema = T.StructType([*own, *T.StructType.fromDDL(fields).fields])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, end, texts in slices(batch.column(len(own))):
                texts = _lowered(texts)
                begin, stop = texts.words()
                line_start, line_end, first = _lines(texts, begin)
                n_in_line = np.diff(first)
                line = np.tile(np.repeat(np.arange(len(line_start)), n_in_line), 2)  # of each word, then of each joint
                text_of = np.repeat(np.arange(len(texts)), np.diff(texts.per_text(line_start)))
                hashed = np.concatenate([texts.hashes(begin, stop), _joint_hashes(_joints(texts, begin, stop))])
                found, which = np.unique(hashed.view(np.int64), return_inverse=True)
                here, *values = _find(hashes, found, np.ones(len(hashes)), learned > 0, base, spelled)
                known, base_sum, spelled_sum = (np.bincount(line, v[which], len(line_start)) for v in values)
                rare = np.flatnonzero(here[which] == 0)

                of = np.concatenate([np.arange(len(texts)), text_of, text_of[line[rare]]])
                at = np.concatenate([np.full(len(texts), -1), np.arange(len(line_start)), line[rare]])
                kind = np.repeat([0, 1, 2], [len(texts), len(line_start), len(rare)])

                def column(texts_, lines_, words_, only=None):
                    x = np.concatenate([np.broadcast_to(texts_, len(texts)), lines_, np.broadcast_to(words_, len(rare))])
                    return pa.array(x, mask=None if only is None else kind != only)

                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i).take(pa.array(of)) for i in range(len(own))), pa.array(row + of), pa.array(at.astype(np.int32)),
                     column(0, texts.hashes(line_start, line_end).view(np.int64), 0, only=1),
                     column(0, np.zeros(len(line_start), np.int64), found[which[rare]], only=2),
                     column(1, n_in_line, 0), column(int(n_texts > 0), known.astype(np.int64), 0),
                     column(0.0, base_sum, 0.0), column(0.0, spelled_sum, 0.0)], names=schema.fieldNames())
                row += len(texts)

    rows = settle(docs.select(*keep, F.col(text).alias("_text")).mapInArrow(look_up, schema))
    rare = (rows.filter("_word is not null").groupBy("_row", "_place", "_word").agg(F.count(F.lit(1)).alias("n"))
            .join(words.select(F.col("hash").alias("_word"), "learned", F.col("spelled").alias("_each")), "_word")
            .select("_row", "_place", F.lit(None).cast("bigint").alias("_line"), F.lit(0).cast("bigint").alias("n"),
                    F.when(F.col("learned") > 0, F.col("n")).otherwise(0).alias("n_known"),
                    F.coalesce(F.col("n") * F.log10((F.col("learned") + 0.5) / room), F.lit(0.0)).alias("base"), (F.col("n") * F.col("_each")).alias("spelled")))
    lines = (rows.filter("_line is not null").select(*rare.columns).unionByName(rare)
             .groupBy("_row", "_place").agg(F.max("_line").alias("_line"), *(F.sum(c).alias(c) for c in ("n", "n_known", "base", "spelled"))))
    by_words = (F.col("spelled") + F.col("n") * float(np.log10(1 - line_ends)) + float(np.log10(line_ends)) + float(np.log10(spell_line)))
    whole = F.log10(F.col("_times") / max(n_lines, 1) * (1 - spell_line))
    high, low = F.greatest(by_words, whole), F.least(by_words, whole)
    line_score = F.when(F.col("_times").isNull(), by_words).otherwise(high + F.log10(1 + F.pow(F.lit(10.0), low - high)))
    summed = (lines.join(known_lines, "_line", "left").withColumn("score", line_score + float(np.log10(1 - text_ends)))
              .groupBy("_row").agg(*(F.sum(c).alias(f"_{c}") for c in ("n", "n_known", "base", "score"))))
    return (rows.filter("_place = -1").select(*keep, "_row", "n", "n_known").join(summed, "_row", "left")
            .select(*keep, (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n_tokens"),
                    (F.col("n_known") + F.coalesce("_n_known", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
                    (F.coalesce("_base", F.lit(0.0)) + float(np.log10((n_texts + 0.5) / room))).alias("base_score"),
                    (F.coalesce("_score", F.lit(0.0)) + float(np.log10(text_ends))).alias("score")))
