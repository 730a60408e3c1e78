"""Per-fund isolation forest and local outlier factor.

Spark has no per-group outlier models, so each fund's standardised feature
rows go to one ``applyInArrow`` call (no per-row Python).  A
fund's scored rows number at most its business days, so a group always fits
in memory; funds are spread over tasks by hash partitioning on ``fund_id``,
the same partitioning the surrounding window functions need.

Both models are NumPy kernels written for this library:

* the forest grows all trees of a fund together, one depth level at a time,
  so the Python loop runs ``ceil(log2 psi) + 1`` times instead of once per node;
* the neighbour search for LOF works on blocks of rows, which bounds memory
  at ``block * n`` distances.

Randomness comes from a generator seeded by ``(seed, fund_id)`` and rows are
sorted by date first, so scores repeat exactly and never depend on row order,
partitioning or other funds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649

N_TREES = 100
MAX_SAMPLES = 256
SEED = 42
N_NEIGHBORS = 20
LOF_EPS = 1e-10
MINMAX_EPS = 1e-9
CONTAMINATION = 0.03

STANDARDIZED = ["s_return", "s_volatility", "s_tracking_error", "s_drawdown"]


def average_path_length(m) -> np.ndarray:
    """``c(m)``: expected path length of an unsuccessful search in a binary tree of m items."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


@dataclass
class Forest:
    """All trees of a fund as flat arrays of nodes; the first ``n_trees`` nodes are the roots.

    A node with ``feature`` -1 is a leaf and its ``value`` the path length of a row that ends there.  Any other node
    sends rows whose feature exceeds ``value`` to node ``child + 1`` and all others to ``child``.
    """

    n_trees: int
    sample: int
    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray


def _numbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Non-negative ``values`` as whole numbers in the same order, whose lowest bits hold the position in the row; and those bits.

    Sorting these is faster than sorting positions by value.  Values that differ only in their last digits count as equal.
    """
    low = (1 << int(values.shape[1] - 1).bit_length()) - 1
    numbers = values.view(np.int64) & (np.iinfo(np.int64).max - low)
    numbers |= np.arange(values.shape[1])
    return numbers, low


def grow_forest(x: np.ndarray, n_trees: int = N_TREES, seed: int = SEED, key: int = 0, max_samples: int = MAX_SAMPLES) -> Forest:
    """Isolation trees of the rows of ``x``, of which there must be two at least.

    Each tree samples ``psi = min(max_samples, n)`` rows without replacement,
    splits a node on a random feature that is not constant in it, at a uniform
    point between the node's minimum and maximum, and stops at depth
    ``ceil(log2 psi)``, at one row or when all rows are equal.
    """
    n = len(x)
    psi = min(max_samples, n)
    max_depth = int(np.ceil(np.log2(psi)))
    rng = np.random.default_rng([seed, key])
    draw = rng.random((n_trees, n))
    if psi < n:
        # Only which rows a tree samples matters, not their order.
        numbers, low = _numbered(draw)
        numbers.partition(psi - 1, axis=1)
        members = numbers[:, :psi] & low
    else:
        members = np.tile(np.arange(n), (n_trees, 1))
    picks = [rng.random((2, n_trees << depth)) for depth in range(max_depth)]
    feature, value = (np.concatenate(part) for part in zip(*_tree_levels(x, members, picks), strict=True))
    # Both children of a split exist, and nodes are numbered level by level in the order of their trees and places.
    split = feature >= 0
    child = np.where(split, n_trees + 2 * (np.cumsum(split) - 1), 0)
    return Forest(n_trees, psi, feature.astype(np.int8), value, child.astype(np.int32))


def _tree_levels(x: np.ndarray, members: np.ndarray, picks: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and values of the nodes of each level of the trees over ``members``; ``picks`` has two random numbers for each place.

    The rows still on their way down lie node by node.  Sorting each node's rows by its feature brings the least and the
    greatest value to its ends, and leaves the rows of either child side by side.
    """
    (n, d), (n_trees, psi) = x.shape, members.shape
    columns = np.ascontiguousarray(x.T)
    order = np.argsort(columns, axis=1)
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(n)[None, :], axis=1)
    ranked = np.take_along_axis(columns, order, axis=1).ravel()
    bits = int(n).bit_length()
    small = np.int32 if n_trees * psi << bits < 2 ** 31 else np.int64  # the smaller type sorts faster
    order, ranks = order.ravel(), ranks.ravel().astype(small)
    path_length = average_path_length(np.arange(psi + 1))

    # Positions are always within bounds; with a mode that need not raise, ``take`` is much faster.
    rows, places, counts = members.ravel(), np.arange(n_trees), np.full(n_trees, psi)
    levels = []
    for depth, (pick, cut) in enumerate(picks):
        if not len(places):
            levels.append((places, np.empty(0)))
            continue
        ends = np.cumsum(counts)
        starts = ends - counts
        # Two rows that differ show that a feature can be split; only where the ends of a node are equal does it take all rows.
        one, two = (columns.take(rows.take(at), axis=1, mode="wrap") for at in (starts, ends - 1))
        splittable = (one < two) | (one > two)
        for f in np.flatnonzero((~splittable & (counts > 1)).any(axis=1)):
            values = columns[f].take(rows, mode="wrap")
            changes = np.zeros(len(rows), dtype=np.int32)
            np.cumsum((values[1:] < values[:-1]) | (values[1:] > values[:-1]), out=changes[1:])
            splittable[f] = changes[ends - 1] > changes[starts]
        n_split = splittable.sum(axis=0)
        split = n_split > 0
        nth = np.minimum((pick[places] * n_split).astype(np.int64), n_split - 1)
        # The nth feature that can be split comes after all those up to which no more than nth can.
        feature, so_far = np.zeros(len(places), dtype=np.int64), np.zeros(len(places), dtype=np.int64)
        for can in splittable:
            so_far += can
            feature += so_far <= nth

        if not split.all():
            rows = rows[np.repeat(split, counts)]
        found = np.where(split, feature, -1), depth + path_length[counts]
        levels.append(found)
        places, counts, feature = places[split], counts[split], feature[split]
        ends = np.cumsum(counts)
        column = np.repeat(feature * n, counts)
        keys = np.repeat(np.arange(len(counts), dtype=small) << bits, counts)
        keys += ranks.take(column + rows, mode="wrap")
        keys.sort()
        column += keys & ((1 << bits) - 1)
        rows, values = order.take(column, mode="wrap"), ranked.take(column, mode="wrap")
        lo, hi = values[ends - counts], values[ends - 1]
        threshold = lo + cut[places] * (hi - lo)
        threshold = np.where(threshold < hi, threshold, lo)
        found[1][split] = threshold

        # Each node has rows on both sides, first those up to its threshold.
        above = values > np.repeat(threshold, counts)
        middle = np.flatnonzero(above[1:] > above[:-1]) + 1
        counts = np.diff(np.stack([middle, ends], axis=1).ravel(), prepend=0)
        places = np.stack([2 * places, 2 * places + 1], axis=1).ravel()
    # Every node at the depth limit is a leaf: only the counts matter.
    levels.append((np.full(len(places), -1), len(picks) + path_length[counts]))
    return levels


def forest_scores(forest: Forest, x: np.ndarray) -> np.ndarray:
    """``raw_if = -2 ** (-mean path / c(psi))`` of each row of ``x``; lower is more anomalous."""
    # A leaf leads to itself, so that rows may go on for as many steps as the deepest tree has.
    leaf = forest.feature < 0
    feature = np.where(leaf, 0, forest.feature).astype(np.intp)
    cut = np.where(leaf, np.inf, forest.value)
    child = np.where(leaf, np.arange(len(leaf)), forest.child)
    values, first = x.ravel(), np.tile(np.arange(len(x)) * x.shape[1], forest.n_trees)
    node = np.repeat(np.arange(forest.n_trees), len(x))
    for _ in range(int(np.ceil(np.log2(forest.sample)))):
        at = feature.take(node, mode="wrap")
        at += first
        above = values.take(at, mode="wrap") > cut.take(node, mode="wrap")
        node = child.take(node, mode="wrap")
        node += above
    lengths = forest.value.take(node).reshape(forest.n_trees, len(x))
    return -np.power(2.0, -lengths.mean(axis=0) / average_path_length(forest.sample))


def isolation_forest_scores(x: np.ndarray, n_trees: int = N_TREES, seed: int = SEED,
                            key: int = 0, max_samples: int = MAX_SAMPLES) -> np.ndarray:
    """The forest scores of the rows of ``x`` in a forest grown from them; NaN below two rows."""
    if len(x) < 2:
        return np.full(len(x), np.nan)
    return forest_scores(grow_forest(x, n_trees, seed, key, max_samples), x)


def _smallest(dist: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest values of each row in rising order, ties by position."""
    numbers, low = _numbered(dist)
    last = min(k, dist.shape[1] - 1)
    numbers.partition(last, axis=1)
    numbers = np.sort(numbers[:, :last + 1], axis=1)
    found = numbers & low
    values = np.take_along_axis(dist, found, axis=1)
    # Rows that this leaves in doubt are sorted whole: the next value may tie with the last, or some differ by too little.
    clear = (values[:, 1:] >= values[:, :-1]).all(axis=1)
    if last == k:
        clear &= numbers[:, k] - numbers[:, k - 1] > low
    found, unclear = found[:, :k], np.flatnonzero(~clear)
    found[unclear] = np.argsort(dist[unclear], axis=1, kind="stable")[:, :k]
    return found


def _nearest(x: np.ndarray, points: np.ndarray, k: int, itself: bool, block: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the ``k`` nearest ``points`` of each row of ``x``, ties by position.

    ``itself`` says that ``x`` are the points, of which none is its own neighbour.
    """
    neighbours = np.empty((len(x), k), dtype=np.int64)
    distances = np.empty((len(x), k))
    columns = np.ascontiguousarray(points.T)
    room = np.empty((2, min(block, len(x)), len(points)))
    for start in range(0, len(x), block):
        stop = min(len(x), start + block)
        dist, diff = room[:, :stop - start]
        for f, column in enumerate(columns):
            out = diff if f else dist
            np.subtract(x[start:stop, f, None], column, out=out)
            np.multiply(out, out, out=out)
            if f:
                dist += diff
        np.sqrt(dist, out=dist)
        if itself:
            dist[np.arange(stop - start), np.arange(start, stop)] = np.inf
        found = _smallest(dist, k)
        neighbours[start:stop] = found
        distances[start:stop] = np.take_along_axis(dist, found, axis=1)
    return neighbours, distances


@dataclass
class Density:
    """Points with the distance to their last neighbour and their local density."""

    points: np.ndarray
    k_distance: np.ndarray
    lrd: np.ndarray


def _local_density(neighbours: np.ndarray, distances: np.ndarray, k_distance: np.ndarray) -> np.ndarray:
    return 1.0 / (np.maximum(k_distance[neighbours], distances).mean(axis=1) + LOF_EPS)


def fit_density(x: np.ndarray, n_neighbors: int = N_NEIGHBORS) -> tuple[Density, np.ndarray]:
    """The local densities of the rows of ``x`` (two at least), and their outlier factors.

    Exactly ``k = min(n_neighbors, n - 1)`` neighbours per row, self excluded,
    ties broken by row position (rows come sorted by date).
    """
    neighbours, distances = _nearest(x, x, min(n_neighbors, len(x) - 1), itself=True)
    k_distance = distances[:, -1]
    lrd = _local_density(neighbours, distances, k_distance)
    return Density(x, k_distance, lrd), lrd[neighbours].mean(axis=1) / lrd


def density_scores(density: Density, x: np.ndarray, n_neighbors: int = N_NEIGHBORS) -> np.ndarray:
    """The outlier factor of new rows among the points of ``density``."""
    neighbours, distances = _nearest(x, density.points, min(n_neighbors, len(density.points) - 1), itself=False)
    return density.lrd[neighbours].mean(axis=1) / _local_density(neighbours, distances, density.k_distance)


def local_outlier_factor_scores(x: np.ndarray, n_neighbors: int = N_NEIGHBORS) -> np.ndarray:
    """LOF of each row of ``x`` among the others; higher is more anomalous, NaN below two rows."""
    return fit_density(x, n_neighbors)[1] if len(x) > 1 else np.full(len(x), np.nan)


def minmax(values: np.ndarray, eps: float = MINMAX_EPS) -> np.ndarray:
    """``(x - min) / (max - min + eps)`` over the non-NaN values."""
    if np.all(np.isnan(values)):
        return values.copy()
    lo, hi = np.nanmin(values), np.nanmax(values)
    return (values - lo) / (hi - lo + eps)


def worst_share(values: np.ndarray, share: float) -> np.ndarray:
    """True where a value lies strictly below the ``share`` percentile.

    The percentile interpolates linearly between order statistics at position
    ``share * (n - 1)``; NaN values are left out and never flagged.
    """
    known = ~np.isnan(values)
    flags = np.zeros(len(values), dtype=bool)
    if known.any():
        cut = np.percentile(values[known], 100.0 * share)
        flags[known] = values[known] < cut
    return flags


def _scorer(forest: bool, density: bool, n_trees: int, seed: int, n_neighbors: int,
            contamination: float):
    def score(rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(rows["price_date"]).to_numpy()
        x = np.stack([rows[c].to_numpy() for c in STANDARDIZED], axis=1)[order]
        fund_id = rows["fund_id"][0].as_py()
        nan = np.full(len(x), np.nan)
        raw_if = (isolation_forest_scores(x, n_trees=n_trees, seed=seed, key=fund_id)
                  if forest else nan)
        raw_lof = local_outlier_factor_scores(x, n_neighbors=n_neighbors) if density else nan
        found = [raw_if, raw_lof, 1.0 - minmax(raw_if), minmax(raw_lof),
                 worst_share(raw_if, contamination), worst_share(-raw_lof, contamination)]
        # NaN stands for a missing number, in the columns that pass through as well.
        columns = [pa.array(c.to_numpy(), from_pandas=True) if pa.types.is_float64(c.type) else c for c in rows.columns]
        back = np.argsort(order)
        return pa.table(columns + [pa.array(c[back], from_pandas=True) for c in found],
                        names=rows.column_names + [name for name, _ in MODEL_COLUMNS])
    return score


MODEL_COLUMNS = [("raw_if", T.DoubleType()), ("raw_lof", T.DoubleType()),
                 ("isolation_score", T.DoubleType()), ("lof_score", T.DoubleType()),
                 ("iso_flag", T.BooleanType()), ("lof_flag", T.BooleanType())]


def outlier_scores(standardized: DataFrame, forest: bool = True, density: bool = True,
                   n_trees: int = N_TREES, seed: int = SEED, n_neighbors: int = N_NEIGHBORS,
                   contamination: float = CONTAMINATION) -> DataFrame:
    """The input rows with the per-fund model columns added.

    Adds ``raw_if`` and ``raw_lof``; their per-fund rescaling to 0..1
    (``isolation_score = 1 - m(raw_if)``, ``lof_score = m(raw_lof)`` with
    ``m(x) = (x - min) / (max - min + 1e-9)``); and the flags for each fund's
    worst ``contamination`` share (``raw_if`` and ``-raw_lof`` strictly below
    their percentile).  These per-fund statistics of the scores are computed
    where the scores are, because Spark cannot tell that the grouped call's
    output is still partitioned by fund and would shuffle again for windows.

    The input needs ``fund_id``, ``price_date`` and the four standardised
    features; its other columns pass through unchanged, so no join back on the
    key is needed.
    """
    schema = T.StructType(standardized.schema.fields
                          + [T.StructField(n, t) for n, t in MODEL_COLUMNS])
    scorer = _scorer(forest, density, n_trees, seed, n_neighbors, contamination)
    return standardized.groupBy("fund_id").applyInArrow(scorer, schema)
