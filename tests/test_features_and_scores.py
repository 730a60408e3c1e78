"""Hand-computed cases for the calendar, features, detectors and risk score."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest


from navsentry.operators import calendar, features, outliers, scoring, valuation


def _panel(spark, returns, navs=None, bench=None, fund_id=1):
    start = dt.date(2024, 1, 1)
    rows = []
    for i, r in enumerate(returns):
        nav = navs[i] if navs is not None else 100.0
        b = bench[i] if bench is not None else 0.0
        rows.append((fund_id, start + dt.timedelta(days=i), nav, r, b))
    return spark.createDataFrame(
        rows, "fund_id long, price_date date, nav_value double, daily_return double, "
              "benchmark_return double")


def _col(df, name):
    return [r[name] for r in df.orderBy("price_date").collect()]


def test_calendar_counts_weekdays(spark):
    cal = calendar.business_calendar(spark, "2023-01-02", "2025-12-31")
    rows = cal.orderBy("price_date").collect()
    assert len(rows) == 783
    assert rows[0]["day_idx"] == 0 and rows[-1]["day_idx"] == 782
    assert all(r["price_date"].weekday() < 5 for r in rows)
    assert calendar.business_calendar(spark, "2024-01-05", "2024-01-01").count() == 0


def test_compounding_includes_first_return(spark):
    p = _panel(spark, [0.10, -0.10])
    funds = spark.createDataFrame([(1, 100.0)], "fund_id long, initial_nav double")
    got = _col(valuation.nav_compounding(p, funds), "nav_rebuilt")
    assert got == pytest.approx([110.0, 99.0])


def test_volatility_needs_a_full_window(spark):
    returns = [0.01 if i % 2 == 0 else -0.01 for i in range(20)]
    vol = _col(features.rolling_volatility(_panel(spark, returns)), "rolling_volatility")
    assert vol[:19] == [None] * 19
    assert vol[19] == pytest.approx(0.0102597835, abs=1e-10)


def test_a_null_return_blanks_twenty_rows(spark):
    returns = [0.001 * (i % 5) for i in range(60)]
    returns[30] = None
    vol = _col(features.rolling_volatility(_panel(spark, returns)), "rolling_volatility")
    assert all(v is None for v in vol[30:50])
    assert vol[29] is not None and vol[50] is not None


def test_tracking_error_zero_when_fund_follows_benchmark(spark):
    returns = [0.002 * ((i * 7) % 5 - 2) for i in range(25)]
    te = _col(features.tracking_error(_panel(spark, returns, bench=returns)), "tracking_error")
    assert te[:19] == [None] * 19
    assert te[19:] == pytest.approx([0.0] * 6)


def test_drawdown_against_trailing_peak(spark):
    dd = _col(features.drawdown(_panel(spark, [0.0] * 4, navs=[100.0, 110.0, 99.0, 121.0])), "drawdown")
    assert dd == pytest.approx([0.0, 0.0, -0.1, 0.0])


@pytest.mark.parametrize("window", [1, 7, 25, 60])
def test_drawdown_over_long_windows_matches_a_plain_loop(spark, window):
    navs = [None if i % 17 == 3 else 100.0 + (i * 37) % 41 - 0.3 * i for i in range(130)]
    known = [[v for v in navs[max(0, i - window + 1):i + 1] if v is not None] for i in range(130)]
    expected = [(v - max(seen)) / max(seen) if v is not None else None for v, seen in zip(navs, known, strict=True)]
    assert _col(features.drawdown(_panel(spark, [0.0] * 130, navs=navs), window), "drawdown") == expected


def test_warm_up_hides_all_four_features(spark):
    returns = [0.001 * ((i * 3) % 7 - 3) for i in range(30)]
    featured = features.with_features(_panel(spark, returns)).orderBy("price_date").collect()
    assert all(r["drawdown"] is None and r["return_7d_avg"] is None for r in featured[:19])
    assert featured[19]["drawdown"] is not None


def test_z_score_and_constant_fund(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, d), float(d)) for d in (1, 2, 3)]
                               + [(2, dt.date(2024, 1, d), 5.0) for d in (1, 2, 3)],
                               "fund_id long, price_date date, daily_return double")
    z = {(r["fund_id"], r["price_date"].day): r["z_score"] for r in scoring.with_z_score(df).collect()}
    assert [z[(1, d)] for d in (1, 2, 3)] == pytest.approx([-1.0, 0.0, 1.0])
    assert [z[(2, d)] for d in (1, 2, 3)] == [0.0, 0.0, 0.0]


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, d), float(d), None, 0.5, 0.0) for d in (1, 2, 3)],
                               "fund_id long, price_date date, daily_return double, "
                               "rolling_volatility double, tracking_error double, drawdown double")
    rows = scoring.with_standardized(df).orderBy("price_date").collect()
    assert [r["s_return"] for r in rows] == pytest.approx([-1.22474487, 0.0, 1.22474487])
    assert all(r["s_volatility"] == 0.0 and r["s_tracking_error"] == 0.0 for r in rows)


def test_materiality_breach_is_strict(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), 0.005, 0.005),
                                (1, dt.date(2024, 1, 2), -0.0075, 0.005),
                                (1, dt.date(2024, 1, 3), None, 0.005)],
                               "fund_id long, price_date date, daily_return double, cssf_threshold double")
    rows = scoring.with_materiality(df).orderBy("price_date").collect()
    assert (rows[0]["is_cssf_breach"], rows[0]["breach_magnitude"]) == (False, 0.0)
    assert rows[1]["is_cssf_breach"] and rows[1]["breach_magnitude"] == pytest.approx(0.0025)
    assert (rows[2]["is_cssf_breach"], rows[2]["breach_magnitude"]) == (False, None)


def test_risk_score_example_and_null_inputs(spark):
    df = spark.createDataFrame([(0.5, 0.25, 1.5, 0.01, 0.005), (0.5, 0.25, None, 0.01, 0.005)],
                               "isolation_score double, lof_score double, z_score double, "
                               "daily_return double, cssf_threshold double")
    rows = scoring.with_risk_points(df).collect()
    assert rows[0]["risk_score"] == pytest.approx(42.5)
    assert rows[1]["z_points"] is None and rows[1]["risk_score"] is None


def test_path_length_normaliser():
    assert outliers.average_path_length(256) == pytest.approx(10.24477092, abs=1e-8)
    assert outliers.average_path_length([1, 2]).tolist() == [0.0, 1.0]


def test_lof_on_a_line():
    x = np.array([[0.0], [1.0], [3.0], [10.0]])
    got = outliers.local_outlier_factor_scores(x, n_neighbors=2)
    assert got == pytest.approx([0.916667, 1.2, 0.916667, 2.933333], abs=1e-6)


def test_lof_ties_go_to_earlier_rows():
    x = np.array([[0.0], [1.0], [1.0], [2.0]])
    a = outliers.local_outlier_factor_scores(x, n_neighbors=1)
    assert np.all(np.isfinite(a))


def test_worst_share_flags_23_of_764():
    values = np.arange(764, dtype=float)
    assert outliers.worst_share(values, 0.03).sum() == 23


def test_forest_is_repeatable_bounded_and_finds_outliers():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4))
    x[10] = [9.0, 9.0, 9.0, 9.0]
    x[20] = x[21]
    a = outliers.isolation_forest_scores(x, key=5)
    b = outliers.isolation_forest_scores(x, key=5)
    assert np.array_equal(a, b)
    assert np.all((a >= -1.0) & (a < 0.0))
    assert a[20] == a[21]
    assert a[10] == a.min()
    assert np.all(np.isnan(outliers.isolation_forest_scores(x[:1])))


def test_forest_ranks_far_rows_below_median():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 4))
    far = rng.choice(400, 12, replace=False)
    x[far] *= 4.0
    scores = outliers.isolation_forest_scores(x, key=3)
    long_rows = np.linalg.norm(x, axis=1) > 6
    assert long_rows.sum() > 0
    assert np.mean(scores[long_rows] < np.median(scores)) >= 0.9


def test_models_do_not_depend_on_other_funds_or_row_order(spark):
    rng = np.random.default_rng(3)
    rows = []
    for fund in (1, 2):
        for i in range(40):
            rows.append((fund, dt.date(2024, 1, 1) + dt.timedelta(days=i), *map(float, rng.normal(size=4))))
    schema = "fund_id long, price_date date, s_return double, s_volatility double, " \
             "s_tracking_error double, s_drawdown double"
    both = spark.createDataFrame(rows, schema)
    alone = spark.createDataFrame([r for r in rows if r[0] == 1][::-1], schema)
    key = ["fund_id", "price_date"]
    got_both = {tuple(r[k] for k in key): (r["raw_if"], r["raw_lof"])
                for r in outliers.outlier_scores(both).filter("fund_id = 1").collect()}
    got_alone = {tuple(r[k] for k in key): (r["raw_if"], r["raw_lof"])
                 for r in outliers.outlier_scores(alone.repartition(3)).collect()}
    assert got_both == got_alone


def test_weekday_arithmetic_matches_counting_days(spark):
    from pyspark.sql import functions as F

    from navsentry.functions.columns import weekday_date, weekdays_before

    rng = np.random.default_rng(5)
    base = dt.date(1990, 1, 1)
    pairs = [(base + dt.timedelta(days=int(a)), base + dt.timedelta(days=int(a + b)))
             for a, b in zip(rng.integers(0, 15000, 200), rng.integers(0, 400, 200))]
    df = spark.createDataFrame(pairs, "s date, e date").select(
        "s", "e", (weekdays_before(F.date_add("e", 1)) - weekdays_before("s")).alias("n"),
        weekday_date(weekdays_before("s")).alias("first_weekday"))
    for row in df.collect():
        days = [row["s"] + dt.timedelta(days=k) for k in range((row["e"] - row["s"]).days + 1)]
        weekdays = [d for d in days if d.weekday() < 5]
        assert row["n"] == len(weekdays)
        first = row["s"]
        while first.weekday() >= 5:
            first += dt.timedelta(days=1)
        assert row["first_weekday"] == first
