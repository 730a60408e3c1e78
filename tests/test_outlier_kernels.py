"""The detectors' array code against plain loops, and the grouped call's columns."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa

from navsentry.operators import outliers


def test_nearest_places_with_ties_and_unknown_distances():
    rng = np.random.default_rng(3)
    dist = np.vstack([rng.random((20, 30)), rng.integers(0, 4, (20, 30)), np.full((1, 30), np.nan)])
    dist[5, 2:] = np.nan
    expected = [sorted(range(30), key=lambda i: (np.isnan(row[i]), 0 if np.isnan(row[i]) else row[i], i))[:7] for row in dist]
    assert outliers._smallest(dist, 7).tolist() == expected


def test_rows_end_in_a_leaf_that_holds_as_many_as_its_path_says():
    x = np.round(np.random.default_rng(8).normal(size=(60, 3)), 1)
    x[:, 1] = 4.0
    forest = outliers.grow_forest(x, n_trees=5)
    for tree in range(5):
        ends = {}
        for row in x:
            node, depth = tree, 0
            while forest.feature[node] >= 0:
                node, depth = forest.child[node] + (row[forest.feature[node]] > forest.value[node]), depth + 1
            ends.setdefault((node, depth), []).append(row)
        assert sum(map(len, ends.values())) == 60
        for (node, depth), rows in ends.items():
            assert np.isclose(forest.value[node], depth + outliers.average_path_length([len(rows)])[0])
            assert depth == 6 or np.ptp(rows, axis=0).max() == 0
    assert 1 not in forest.feature


def test_grouped_call_keeps_order_and_other_columns():
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(40)]
    x = np.random.default_rng(2).normal(size=(40, 4))
    rows = pa.table({"fund_id": [7] * 40, "price_date": days, "note": ["a", None] * 20, "part": [1.5, None] * 20,
                     **dict(zip(outliers.STANDARDIZED, x.T))})
    score = outliers._scorer(True, True, 10, 1, 5, 0.1)
    mixed = np.random.default_rng(1).permutation(40)
    straight, turned = score(rows), score(rows.take(mixed))
    assert turned.equals(straight.take(mixed)) and straight.select(rows.column_names).equals(rows)
    assert np.array_equal(straight["raw_lof"].to_numpy(), outliers.local_outlier_factor_scores(x, 5))


def test_nearest_places_of_distances_that_differ_in_the_last_digit():
    dist = np.nextafter(np.full((3, 40), 0.7), np.random.default_rng(5).integers(0, 2, (3, 40)))
    dist[2, :20] = np.inf
    assert np.array_equal(outliers._smallest(dist, 6), np.argsort(dist, axis=1, kind="stable")[:, :6])


def test_both_children_of_a_split_have_rows_beside_an_infinite_value():
    x = np.random.default_rng(4).normal(size=(50, 2))
    x[7, 0] = -np.inf
    forest = outliers.grow_forest(x, n_trees=20)
    split = np.flatnonzero(forest.feature >= 0)
    reached = np.bincount(np.concatenate([np.arange(20), forest.child[split], forest.child[split] + 1]))
    assert np.array_equal(reached, np.ones(len(forest.feature)))
