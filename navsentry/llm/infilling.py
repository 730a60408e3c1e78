"""Fill-in-the-middle examples: texts whose middle is moved to the end, for a model to learn to fill gaps.

A text is cut at two places between words into prefix, middle and suffix.  ``psm`` writes prefix, suffix, middle and
``spm`` suffix, prefix, middle, each part behind its sentinel; all other texts stay ``plain``.  Cuts and forms come from
a hash of the document's key, so they are the same on every run.  The sentinels are put into a byte buffer that holds the
text, and its parts change places there by rotations of three reversals each; ``restored`` rotates them back.

A unit is a word with the white space before it; white space at the end of a text is a unit of its own.  Null counts as an
empty text, and empty texts stay plain, as do texts that contain a sentinel.  A null key counts as empty.  Every row,
repeated or not, gets one result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navsentry.llm.text import Texts, slices

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
MOVED_PERCENT = 50
SPM_PERCENT = 80
SWAP_BYTES = 1 << 16


def _reverse(view: np.ndarray, start: int, end: int) -> None:
    """Reverse ``view[start:end]`` where it is, swapping its ends block by block."""
    while end - start > 1:
        n = min((end - start) // 2, SWAP_BYTES)
        held = view[start:start + n].copy()
        view[start:start + n] = view[end - n:end][::-1]
        view[end - n:end] = held[::-1]
        start, end = start + n, end - n


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Let ``buffer[start:middle]`` and ``buffer[middle:end]`` change places."""
    view = np.frombuffer(buffer, dtype=np.uint8)
    _reverse(view, start, middle)
    _reverse(view, middle, end)
    _reverse(view, start, end)


def move_middle(text: bytes, first: int, second: int, form: str) -> bytearray:
    """``text``, cut at two bytes, in the given form."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    if form == "psm":
        rotate(buffer, middle, suffix, len(buffer))
    else:
        rotate(buffer, 0, suffix, len(buffer))
    return buffer


def put_back(output: bytes, form: str) -> bytearray:
    """The text that ``move_middle`` has turned into ``output``."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    if form == "psm":
        suffix, middle = buffer.index(SUFFIX), buffer.index(MIDDLE)
        rotate(buffer, suffix, middle, len(buffer))
        middle, suffix = suffix, len(buffer) - (middle - suffix)
    else:
        suffix = len(buffer) - buffer.index(PREFIX)
        rotate(buffer, 0, len(buffer) - suffix, len(buffer))
        middle = buffer.index(MIDDLE)
    for at, sentinel in ((suffix, SUFFIX), (middle, MIDDLE), (0, PREFIX)):
        del buffer[at:at + len(sentinel)]
    return buffer


def _unit_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit ends, text by text, and the first unit of each text."""
    ends = texts.words()[1]
    filled = np.flatnonzero(texts.lengths)
    ends = np.union1d(ends, texts.bounds[filled + 1])
    return ends, np.searchsorted(ends, texts.bounds, side="right")


def _moved(texts: Texts, draws: np.ndarray, moved_percent: int, spm_percent: int) -> list[pa.Array]:
    """Units, form, characters of prefix and middle, and output of each text."""
    ends, first = _unit_ends(texts)
    units = np.diff(first)
    cuts = np.sort(draws[:2] % (units + 1), axis=0)
    places = np.where(cuts > 0, ends[np.maximum(first[:-1] + cuts - 1, 0)] if len(ends) else 0, texts.bounds[:-1])
    letters = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=letters[1:])
    chars = np.diff(letters[np.vstack([texts.bounds[:-1], places])], axis=0)
    forms, outputs = [], []
    for i, (start, end) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:], strict=True)):
        text = texts.data[start:end].tobytes()
        form = "plain"
        if text and draws[2, i] % 100 < moved_percent and not any(s in text for s in SENTINELS):
            form = "spm" if draws[3, i] % 100 < spm_percent else "psm"
            text = bytes(move_middle(text, *(int(p - start) for p in places[:, i]), form))
        forms.append(form)
        outputs.append(text)
    plain = np.array([form == "plain" for form in forms])
    return [pa.array(units), pa.array(forms), *(pa.array(c, mask=plain) for c in chars), pa.array(outputs, pa.string())]


def fill_in_middle(docs: DataFrame, seed: int = 42, moved_percent: int = MOVED_PERCENT, spm_percent: int = SPM_PERCENT,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row: key, ``n`` units, ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain), and ``output``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"_draw{k}") for k in range(4)]
    chosen = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), *draws)
    kind = chosen.schema["_key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = np.stack([batch.column(k).to_numpy() for k in range(2, 6)])
            for start, end, texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), *_moved(texts, drawn[:, start:end], moved_percent, spm_percent)],
                    names=["_key", "n", "form", "prefix_chars", "middle_chars", "output"])

    found = chosen.mapInArrow(run, f"_key {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    return found.withColumnRenamed("_key", key)


def restored(examples: DataFrame, name: str = "restored") -> DataFrame:
    """``examples`` of ``fill_in_middle`` with the texts they came from, rebuilt from ``output`` and ``form`` alone."""
    schema = T.StructType([*examples.schema.fields, T.StructField(name, T.StringType())])
    form, output = examples.columns.index("form"), examples.columns.index("output")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column(form).to_pylist()
            for start, end, texts in slices(batch.column(output)):
                rebuilt = [bytes(put_back(texts.data[a:b].tobytes(), forms[start + i]))
                           for i, (a, b) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:], strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, end - start).columns, pa.array(rebuilt, pa.string())], names=schema.fieldNames())

    return examples.mapInArrow(run, schema)
