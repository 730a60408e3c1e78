"""Whole texts as byte arrays: words, lines and their hashes, found for many texts at once.

The operators that read every character run in Arrow batches.  A batch of
strings is one UTF-8 buffer plus offsets, so words, lines and n-grams of all
its texts can be found with a few array operations and no loop over texts.

A word is a run of characters other than space and the controls 9 to 13.
Hashes have 64 bits and are the same in every process and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in slices of about this many bytes, which bounds a task's
# memory whatever the batch size; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 21

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers(dict):
    """Kept between slices; a copy sent to another process starts empty."""

    def __reduce__(self):
        return _Powers, ()


_powers = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one), so that any bits of the result serve as a hash."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power(name: str, base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2**64."""
    if name not in _powers or len(_powers[name]) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name]


@dataclass
class Texts:
    """Some texts as one byte array; ``bounds[i]:bounds[i + 1]`` is text ``i``."""

    data: np.ndarray
    bounds: np.ndarray
    _sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """First index into ``starts`` (ascending byte positions) of each text, and the end: len + 1 values."""
        return np.searchsorted(starts, self.bounds)

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.zeros(len(marks) + 1, dtype=np.int64)
        np.cumsum(marks, out=total[1:])
        return np.diff(total[self.bounds])

    def spans(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that are not breaks; no run crosses two texts."""
        inside = ~breaks
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(_WHITE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _power("up", _BASE, len(self.data))[:len(self.data)], out=self._sums[1:])
        found = (self._sums[ends] - self._sums[starts]) * _power("down", _INVERSE, len(self.data))[starts]
        return mix(found + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` consecutive items within a text, and where each window starts.

    ``first`` has the index of each text's first item and the end (len + 1 values).
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    found = hashes[:n].copy()
    for k in range(1, width):
        found *= np.uint64(_BASE)
        found += hashes[k:n + k]
    whole = np.ones(len(hashes) + 1, dtype=bool)
    for k in range(1, width):
        whole[np.maximum(first[1:] - k, 0)] = False
    at = np.flatnonzero(whole[:n])
    return mix(found[at]), at


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, Texts]]:
    """``(start, end, texts)`` for consecutive rows of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end, Texts(data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
        start = end
