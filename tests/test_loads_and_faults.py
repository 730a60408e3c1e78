"""Fund and panel loads, fault injection and the feed reports on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from navsentry.operators import faults, funds, panel, quality
from navsentry.schemas import FAULT_PLAN, FUND_RECORDS, NAV_PRICES

TS = dt.datetime(2024, 1, 1, 18, 0)


def test_fund_master_load_cleans_and_rejects(spark):
    # Made-up fund records, including malformed ones.
    rows = [
        (1, "  Alpha Fund ", "equity ", "Equity", None, "Idx", None, 100.0, TS),
        (2, "Beta", "BOND", "Bond", "usd", None, 0.007, 50.0, TS),
        (3, None, "Alternative", "", "EUR", None, -0.1, float("nan"), TS),
        (4, "x" * 101, "MMF", "MMF", None, None, None, 1.0, TS),
        (5, "Gamma", None, "Mixed", None, None, 0.0, 1.0, TS),
    ]
    records = spark.createDataFrame(rows, FUND_RECORDS)
    dim = {r["fund_id"]: r for r in funds.fund_master_load(records).collect()}
    assert set(dim) == {1, 2}
    assert (dim[1]["fund_name"], dim[1]["fund_type"], dim[1]["base_currency"], dim[1]["cssf_threshold"]) \
        == ("Alpha Fund", "Equity", "EUR", 0.01)
    assert (dim[2]["fund_type"], dim[2]["base_currency"], dim[2]["cssf_threshold"]) == ("Bond", "usd", 0.007)
    reasons = {(r["fund_id"], r["reason"]) for r in funds.fund_rejections(records).collect()}
    assert reasons == {(3, "null_name"), (3, "unknown_type"), (3, "null_asset_class"),
                       (3, "bad_threshold"), (3, "null_initial_nav"), (4, "name_too_long"),
                       (5, "unknown_type"), (5, "bad_threshold")}


def _feed(spark, rows):
    return spark.createDataFrame(rows, NAV_PRICES)


def _dim(spark, ids=(1,)):
    return spark.createDataFrame([(i, 0.01, "Equity") for i in ids],
                                 "fund_id long, cssf_threshold double, fund_type string")


def test_panel_takes_latest_valid_record(spark):
    d = dt.date(2024, 1, 2)
    rows = [
        (10, 1, d, 1.0, 1.0, 100.0, 0.0, 0.01, " Bull", TS),
        (10, 1, d, 1.0, 1.0, 100.0, 0.0, 0.01, " Bull", TS),            # identical re-delivery
        (11, 1, d, 1.0, 1.0, 101.0, 0.0, float("nan"), "bull", TS + dt.timedelta(days=1)),
        (12, 1, d, 1.0, 1.0, float("nan"), 0.0, 0.02, "bull", TS + dt.timedelta(days=2)),
        (13, 2, d, 1.0, 1.0, 99.0, 0.0, 0.0, "bear", TS),               # unknown fund
        (14, None, d, 1.0, 1.0, 99.0, 0.0, 0.0, "bear", TS),
    ]
    feed = _feed(spark, rows)
    out = panel.nav_panel_load(feed, _dim(spark)).collect()
    assert len(out) == 1
    row = out[0]
    assert (row["nav_value"], row["daily_return"], row["market_regime"]) == (101.0, None, "bull")
    assert row["is_injected_anomaly"] is False and row["anomaly_type"] is None
    reasons = {(r["record_id"], r["reason"]) for r in panel.feed_rejections(feed, _dim(spark)).collect()}
    assert reasons == {(12, "null_nav"), (13, "unknown_fund"), (14, "null_fund_id")}


def test_ties_on_arrival_go_to_the_highest_record(spark):
    d = dt.date(2024, 1, 2)
    feed = _feed(spark, [(20, 1, d, None, None, 100.0, None, 0.0, "bull", TS),
                         (21, 1, d, None, None, 102.0, None, 0.0, "bull", TS)])
    assert panel.nav_panel(feed, _dim(spark)).first()["record_id"] == 21


def test_merge_classifies_actions(spark):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    old_feed = _feed(spark, [(1, 1, d1, None, None, 100.0, None, 0.0, "bull", TS)])
    old = panel.nav_panel(old_feed, _dim(spark))
    batch = _feed(spark, [(2, 1, d1, None, None, 101.0, None, 0.0, "bull", TS + dt.timedelta(days=5)),
                          (3, 1, d2, None, None, 100.5, None, 0.0, "bull", TS + dt.timedelta(days=5)),
                          (1, 1, d1, None, None, 100.0, None, 0.0, "bull", TS)])
    got = {r["price_date"]: (r["record_id"], r["action"])
           for r in panel.merge_into_panel(old, batch, _dim(spark)).collect()}
    assert got == {d1: (2, "updated"), d2: (3, "inserted")}
    again = panel.merge_into_panel(old, old_feed, _dim(spark)).collect()
    assert [r["action"] for r in again] == ["unchanged"]


def _simple_panel(spark, n_dates=10, funds_=(1,)):
    start = dt.date(2024, 1, 1)
    rows = [(f, start + dt.timedelta(days=i), 100.0 + i, 0.01) for f in funds_ for i in range(n_dates)]
    return spark.createDataFrame(rows, "fund_id long, price_date date, nav_value double, daily_return double")


def _dated(spark, rows):
    return spark.createDataFrame(rows, "plan_idx long, fund_id long, anomaly_type string, "
                                       "magnitude double, fault_date date")


def test_shock_scales_one_row(spark):
    p = _simple_panel(spark)
    d = dt.date(2024, 1, 4)
    got = faults.inject_shock(p, _dated(spark, [(0, 1, "fat_finger", -0.9, d),
                                                (1, 1, "fx_shock", None, d)])).collect()
    assert len(got) == 1
    assert (got[0]["nav_value"], got[0]["daily_return"]) == (pytest.approx(10.3), -0.9)


def test_stale_runs_hold_the_start_nav(spark):
    p = _simple_panel(spark, n_dates=20)
    even = faults.inject_stale(p, _dated(spark, [(2, 1, "stale_price", None, dt.date(2024, 1, 3))])).collect()
    odd = faults.inject_stale(p, _dated(spark, [(3, 1, "stale_price", 0.0, dt.date(2024, 1, 3))])).collect()
    assert len(even) == 5 and len(odd) == 7
    assert {r["nav_value"] for r in even} == {102.0}
    assert {r["daily_return"] for r in odd} == {0.0}
    cut = faults.inject_stale(p, _dated(spark, [(5, 1, "stale_price", 0.0, dt.date(2024, 1, 18))])).collect()
    assert len(cut) == 3


def test_overlapping_entries_highest_plan_wins(spark):
    p = _simple_panel(spark, n_dates=20)
    dated = _dated(spark, [(4, 1, "stale_price", None, dt.date(2024, 1, 3)),
                           (9, 1, "corporate_action", 0.5, dt.date(2024, 1, 5))])
    labelled = {r["price_date"].day: r for r in faults.inject_dated(
        p.withColumns({"is_injected_anomaly": p.nav_value < 0}).withColumn(
            "anomaly_type", p.nav_value.cast("string")), dated).collect()}
    assert labelled[5]["anomaly_type"] == "corporate_action"
    assert labelled[5]["nav_value"] == pytest.approx(104.0 * 1.5)
    assert labelled[4]["anomaly_type"] == "stale_price" and labelled[4]["nav_value"] == 102.0
    assert labelled[10]["is_injected_anomaly"] is False


def test_plan_dates_draw_without_replacement(spark):
    p = _simple_panel(spark, n_dates=80)
    plan = spark.createDataFrame([(i, 1, "FX_SHOCK " if i % 3 else "Unknown", 0.1, None) for i in range(30)],
                                 FAULT_PLAN)
    eligible = faults.eligible_dates(p)
    assert eligible.count() == 20
    dated = faults.plan_dates(plan, eligible, seed=99).collect()
    assert len(dated) == 20 and {r["anomaly_type"] for r in dated} == {"fx_shock"}
    assert len({r["fault_date"] for r in dated}) == 20
    again = faults.plan_dates(plan, eligible, seed=99).collect()
    assert {(r["plan_idx"], r["fault_date"]) for r in dated} == {(r["plan_idx"], r["fault_date"]) for r in again}


def test_stale_price_runs(spark):
    navs = [1.0, 2.0, 2.0, 2.0, 2.0, 2.0, 3.0, 3.0]
    p = spark.createDataFrame([(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(navs)],
                              "fund_id long, price_date date, nav_value double")
    runs = faults.stale_price_runs(p).collect()
    assert [(r["run_len"], r["nav_value"], r["run_start"].day) for r in runs] == [(5, 2.0, 2)]


def test_feed_duplicate_report_counts_restatements(spark):
    d = dt.date(2024, 1, 2)
    feed = _feed(spark, [(1, 1, d, None, None, 1.0, None, 0.0, "bull", TS),
                         (1, 1, d, None, None, 1.0, None, 0.0, "bull", TS),
                         (2, 1, d, None, None, 1.1, None, 0.0, "bull", TS),
                         (3, None, d, None, None, 1.1, None, 0.0, "bull", TS)])
    got = {r["fund_id"]: r.asDict() for r in quality.feed_duplicate_report(feed).collect()}
    assert got[1]["delivered_rows"] == 3 and got[1]["repeated_deliveries"] == 1
    assert got[1]["restated_days"] == 1 and got[None]["delivered_rows"] == 1


def test_panel_and_features_ignore_row_order_and_partitioning(spark):
    from pyspark.sql import functions as F

    from navsentry.operators import features
    from navsentry.sources.raw import RawTables
    from tests.conftest import data_root

    raw = RawTables(spark, str(data_root() / "odd"))
    dim = funds.fund_master_load(raw.fund_records)
    cols = ["fund_id", "price_date", "record_id", "nav_value", "daily_return", "market_regime"]
    base = features.with_features(panel.nav_panel(raw.nav_prices, dim)).select(*cols, *features.FEATURES)
    shuffled_feed = raw.nav_prices.orderBy(F.rand(7)).repartition(11)
    other = features.with_features(panel.nav_panel(shuffled_feed, dim.repartition(3))) \
        .select(*cols, *features.FEATURES)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_delays_do_not_depend_on_the_session_time_zone(spark):
    d = dt.date(2024, 3, 30)
    feed = _feed(spark, [(1, 1, d, None, None, 1.0, None, 0.0, "bull", dt.datetime(2024, 4, 2, 12, 0))])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Luxembourg")
        local = quality.late_price_report(feed).first()["max_delay_days"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert local == pytest.approx(3.5)
