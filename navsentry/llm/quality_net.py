"""Quality classifier: a small convolutional network over the bytes of a whole text.

Learned filters run over overlapping chunks of ``WIDTH`` bytes, one every ``STEP`` bytes, from the
first byte to the last.  Each filter's largest response in the text is kept, and a logistic unit
combines these maxima into the probability that the text is good.  Training follows the gradient
back to the chunk that gave each maximum.

Only a text's bytes are an input.  Null counts as an empty text; texts shorter than a chunk are padded
with spaces, so an empty one is a chunk of spaces and gets a probability too.  Equal texts get
equal scores.  With no labelled rows of both classes every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.llm.frames import labelled_sample, map_texts, remainder
from navsentry.llm.text import Texts, slices

WIDTH = 8
STEP = 2
FILTERS = 16
FOLDS = 3
HELD_OUT = 1
_PIECE = 1 << 18  # chunks scored at a time, which bounds the memory of their responses


@dataclass
class ByteNet:
    """``filters[k, byte]`` is what a byte at place ``k`` of a chunk adds to each filter's response."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    shift: float


def _chunks(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with room for padding, the start of every chunk, and the first chunk of each text."""
    lengths = texts.lengths
    padded = np.maximum(lengths, WIDTH) + STEP
    offsets = np.concatenate(([0], np.cumsum(padded)))
    data = np.full(offsets[-1] + WIDTH, 0x20, dtype=np.uint8)
    shift = np.repeat(offsets[:-1] - texts.bounds[:-1], lengths)
    data[np.arange(len(texts.data)) + shift] = texts.data
    n = (np.maximum(lengths, WIDTH) - WIDTH + STEP - 1) // STEP + 1
    first = np.concatenate(([0], np.cumsum(n)))
    starts = np.repeat(offsets[:-1] - first[:-1] * STEP, n) + np.arange(first[-1]) * STEP
    return data, starts, first


def _responses(net: ByteNet, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    found = net.filters[0][data[starts]]
    for k in range(1, WIDTH):
        found += net.filters[k][data[starts + k]]
    return found


def _maxima(net: ByteNet, texts: Texts) -> np.ndarray:
    data, starts, first = _chunks(texts)
    best = np.full((len(texts), FILTERS), -np.inf, dtype=np.float32)
    for at in range(0, len(starts), _PIECE):
        stop = min(at + _PIECE, len(starts))
        low = int(np.searchsorted(first, at, side="right")) - 1
        high = int(np.searchsorted(first, stop, side="left"))
        cuts = np.maximum(first[low:high], at) - at
        found = np.maximum.reduceat(_responses(net, data, starts[at:stop]), cuts, axis=0)
        best[low:high] = np.maximum(best[low:high], found)
    return best


def probability(net: ByteNet, texts: Texts) -> np.ndarray:
    raised = np.maximum(_maxima(net, texts) + net.bias, 0)
    return 1 / (1 + np.exp(-np.clip(raised @ net.weights + net.shift, -30, 30).astype(np.float64)))


def fit(sample: pd.DataFrame, epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 5) -> ByteNet:
    """Adam over mini-batches of ``sample`` (columns text and label), classes weighted equally."""
    rng = np.random.default_rng(seed)
    net = ByteNet(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    labels = sample["label"].to_numpy(dtype=np.float64)
    if not 0 < labels.sum() < len(labels):
        net.weights[:] = 0
        return net
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (net.filters, net.bias, net.weights, np.zeros(1, np.float32))]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            text = sample["text"].to_numpy()[rows]
            slopes = [np.zeros_like(p) for p, _, _ in state]
            for start, end, texts in slices(pa.array(text, pa.string())):
                _add_slopes(net, texts, labels[rows[start:end]], balance[rows[start:end]] / len(rows), slopes)
            step += 1
            for (value, mean, square), slope in zip(state, slopes, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
            net.shift = float(state[3][0][0])
    return net


def _add_slopes(net: ByteNet, texts: Texts, labels: np.ndarray, balance: np.ndarray, slopes: list[np.ndarray]) -> None:
    data, starts, first = _chunks(texts)
    found = _responses(net, data, starts)
    best = np.maximum.reduceat(found, first[:-1], axis=0)
    raised = np.maximum(best + net.bias, 0)
    error = (1 / (1 + np.exp(-np.clip(raised @ net.weights + net.shift, -30, 30))) - labels) * balance
    slopes[2] += raised.T @ error.astype(np.float32)
    slopes[3] += np.float32(error.sum())
    back = (error[:, None] * net.weights * (raised > 0)).astype(np.float32)
    slopes[1] += back.sum(axis=0)
    for i in range(len(texts)):
        at = starts[first[i] + found[first[i]:first[i + 1]].argmax(axis=0)]
        for k in range(WIDTH):
            np.add.at(slopes[0], (k, data[at + k], np.arange(FILTERS)), back[i])


def score(docs: DataFrame, net: ByteNet, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``score``, the probability that the text is good, and ``predicted`` (0 or 1)."""

    def compute(texts: Texts) -> list[np.ndarray]:
        found = probability(net, texts)
        return [found, (found >= 0.5).astype(np.int32)]

    return map_texts(docs, text, keep, "score double, predicted int", compute)


def quality_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1000,
                       max_chars: int = 20_000, keep: Sequence[str] = ("doc_id",), key: str = "doc_id") -> DataFrame:
    """Score every text with a network fitted to at most ``per_class`` labelled texts of each class.

    A third of the keys is held out: their labels are never learned from.
    """
    learned = labels.filter(remainder(key, FOLDS) != HELD_OUT)
    return score(docs, fit(labelled_sample(docs, learned, label, per_class, max_chars, key=key)), keep=keep)


def held_out(key: str = "doc_id"):
    """Whether a row's label was kept out of the fit."""
    return F.coalesce(remainder(key, FOLDS) == HELD_OUT, F.lit(False))
