"""Quality rules: length and repetition limits, then a hashed n-gram classifier against a fixed threshold.

The base rules reject texts of fewer than 20 words and texts in which more than 30% of the words lie in
an 8-word window that occurs twice.  The rest is judged by a logistic regression on hashed word and byte
n-grams, fitted to labelled texts and calibrated on a part of them that the fit has not seen.

Null counts as an empty text; texts without words have zero counts, fail the base rules and get the
probability of a text without n-grams.  Equal texts get equal results.  With no labelled rows of both
classes the probability is 1 for every text, so that the base rules alone decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from navsentry.llm.frames import labelled_sample, map_texts
from navsentry.llm.text import Texts, mix, slices, windows

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
KEEP_FROM = 0.5
SYMBOLS = b"#*$%&|<>"

_SLOTS = 1 << 17  # weights for each kind of n-gram
_KINDS = 3  # words, pairs of words, runs of four bytes
_is_symbol = np.zeros(256, dtype=bool)
_is_symbol[list(SYMBOLS)] = True

COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _owner(texts: Texts, first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_counts(texts: Texts, starts: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """The columns of ``COUNTS``, given the starts and hashes of the texts' words."""
    first = texts.per_text(starts)
    n_words = np.diff(first)
    white = np.isin(texts.data, np.array([0x20, *range(0x09, 0x0E)], dtype=np.uint8))
    word_chars = texts.count(~white & ((texts.data & 0xC0) != 0x80))

    line_starts, line_ends = texts.spans(texts.data == 10)
    solid = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum(~white, out=solid[1:])
    with_word = solid[line_ends] > solid[line_starts]
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_first = texts.per_text(line_starts)
    line_keys = mix(texts.hashes(line_starts, line_ends) + _owner(texts, line_first))
    _, earliest = np.unique(line_keys, return_index=True)
    distinct = np.zeros(len(line_keys) + 1, dtype=np.int64)
    distinct[earliest + 1] = 1
    n_dup_lines = np.diff(line_first) - np.diff(np.cumsum(distinct)[line_first])

    found, at = windows(hashes, first, REPEAT_WINDOW)
    again = at[_repeated(mix(found + _owner(texts, first)[at]))]
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    edges[:-1] += np.bincount(again, minlength=len(starts))[:len(starts)]
    edges -= np.bincount(again + REPEAT_WINDOW, minlength=len(starts) + 1)
    covered = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(np.cumsum(edges)[:-1] > 0, out=covered[1:])
    return [n_words, word_chars, texts.count(_is_symbol[texts.data]), n_dup_lines, np.diff(covered[first])]


def _features(texts: Texts, starts: np.ndarray, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram the weight slots of all n-grams, and the first of each text."""
    first = texts.per_text(starts)
    pairs, at = windows(hashes, first, 2)
    data = texts.data.astype(np.uint32)
    grams = np.zeros(0, dtype=np.uint32)
    if len(data) > 3:
        grams = (data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24) * np.uint32(0x9E3779B1) >> np.uint32(15)
    # A run of bytes may reach into the next text; those few are left out.
    ends = np.maximum(np.minimum(texts.bounds[1:] - 3, len(grams)), texts.bounds[:-1])
    bounds = np.stack([np.minimum(texts.bounds[:-1], len(grams)), np.minimum(ends, len(grams))])
    return [((hashes % np.uint64(_SLOTS)).astype(np.int32), np.stack([first[:-1], first[1:]])),
            ((pairs % np.uint64(_SLOTS)).astype(np.int32), np.stack([(f := np.searchsorted(at, first))[:-1], f[1:]])),
            ((grams % np.uint32(_SLOTS)).astype(np.int32), bounds)]


@dataclass(frozen=True)
class NgramModel:
    """Weights of hashed n-grams; a text's score is the mean weight of its n-grams of each kind, summed."""

    weights: np.ndarray
    scale: float
    shift: float

    def probability(self, texts: Texts, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(texts))
        for kind, (slots, (begin, end)) in enumerate(_features(texts, starts, hashes)):
            sums = np.zeros(len(slots) + 1)
            np.cumsum(self.weights[kind][slots], dtype=np.float64, out=sums[1:])
            total += (sums[end] - sums[begin]) / np.maximum(end - begin, 1)
        return 1 / (1 + np.exp(-np.clip(self.scale * total + self.shift, -30, 30)))


def fit(sample: pd.DataFrame, rounds: int = 60, rate: float = 3.0) -> NgramModel:
    """Logistic regression by full-batch steps on four fifths of ``sample`` (columns text and label).

    The last fifth calibrates: a two-parameter logistic fit maps scores to probabilities.
    """
    labels = sample["label"].to_numpy(dtype=np.float64)
    weights = np.zeros((_KINDS, _SLOTS), dtype=np.float32)
    if not 0 < labels.sum() < len(labels):
        return NgramModel(weights, 0.0, 30.0)
    rows, columns, shares, done = [], [], [], 0
    for start, _, texts in slices(pa.array(sample["text"], pa.string())):
        begin, end = texts.words()
        for kind, (slots, (a, b)) in enumerate(_features(texts, begin, texts.hashes(begin, end))):
            for i in range(len(texts)):
                found, n = np.unique(slots[a[i]:b[i]], return_counts=True)
                rows.append(np.full(len(found), start + i))
                columns.append(found + kind * _SLOTS)
                shares.append(n / max(n.sum(), 1))
    row, column, share = (np.concatenate(x) for x in (rows, columns, shares))
    held = np.arange(len(labels)) % 5 == 4
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) * ~held
    flat = weights.reshape(-1).astype(np.float64)
    seen = np.full(flat.shape, 1e-8)
    bias = 0.0
    for _ in range(rounds):
        score = np.bincount(row, share * flat[column], len(labels)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) * balance / (~held).sum()
        slope = np.bincount(column, share * error[row], len(flat))
        seen += slope ** 2
        flat -= rate * slope / np.sqrt(seen)
        bias -= error.sum()
    score = np.bincount(row, share * flat[column], len(labels)) + bias
    scale, shift = _calibrate(score[held], labels[held]) if len(set(labels[held])) == 2 else (1.0, 0.0)
    return NgramModel(flat.reshape(_KINDS, _SLOTS).astype(np.float32), scale, scale * bias + shift)


def _calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic fit of ``label`` to ``score``, with smoothed targets."""
    ones, zeros = label.sum(), (1 - label).sum()
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    spread = max(float(np.std(score)), 1e-6)
    x = np.stack([score / spread, np.ones_like(score)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * w)
    return max(float(w[0]), 1e-3) / spread, float(w[1])


def judge(docs: DataFrame, model: NgramModel, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with each text's counts, ``base_failed``, ``probability`` and ``kept``."""

    def compute(texts: Texts) -> list[np.ndarray]:
        starts, ends = texts.words()
        hashes = texts.hashes(starts, ends)
        counts = text_counts(texts, starts, hashes)
        failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])
        probability = model.probability(texts, starts, hashes)
        return [*counts, failed, probability, ~failed & (probability >= KEEP_FROM)]

    return map_texts(docs, text, keep, COUNTS + ", base_failed boolean, probability double, kept boolean", compute)


def quality_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500,
                  max_chars: int = 20_000, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Fit the classifier to at most ``per_class`` labelled texts of each class, then judge every text."""
    return judge(docs, fit(labelled_sample(docs, labels, label, per_class, max_chars)), keep=keep)
