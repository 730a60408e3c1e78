"""Report jobs against counts taken from the scored rows that they report on, on the sf0.01 tables."""

from __future__ import annotations

import pandas as pd
import pytest

from navsentry import jobs
from navsentry.operators import reports


@pytest.fixture(scope="module")
def scored(spark, sf001):
    rows = jobs.Workload(spark, sf001).scored.toPandas()
    rows["flagged"] = rows["is_statistical_flag"] | rows["is_cssf_breach"]
    return rows


def test_breach_summary_counts_each_funds_breaches(spark, sf001, scored):
    got = jobs.v_cssf_breach_summary(spark, sf001).toPandas().set_index("fund_id")
    breaches = scored[scored["is_cssf_breach"]]
    excess = breaches["daily_return"].abs() - breaches["cssf_threshold"]
    assert got["breach_count"].to_dict() == breaches.groupby("fund_id").size().to_dict()
    assert got["mean_risk_score"].to_dict() == pytest.approx(breaches.groupby("fund_id")["risk_score"].mean().to_dict())
    assert got["max_breach_magnitude"].to_dict() == pytest.approx(excess.groupby(breaches["fund_id"]).max().to_dict())


def test_monthly_trend_counts_each_month_and_class(spark, sf001, scored):
    got = jobs.v_monthly_trend(spark, sf001).toPandas()
    got = {(str(r.month)[:7], r.fund_type): (r.scored_rows, r.breaches, r.anomalies) for r in got.itertuples()}
    groups = scored.groupby([pd.to_datetime(scored["price_date"]).dt.strftime("%Y-%m"), "fund_type"])
    assert got == {k: (len(g), g["is_cssf_breach"].sum(), g["flagged"].sum()) for k, g in groups}


def test_dashboard_has_each_anomaly_once(spark, sf001):
    got = jobs.v_anomaly_dashboard(spark, sf001).toPandas()
    assert len(got) and not got.duplicated(["fund_id", "price_date"]).any()
    assert (got["is_statistical_flag"] | got["is_cssf_breach"]).all()
    assert (got["anomaly_type"].notna() == got["is_injected_anomaly"]).all()
    assert got["is_injected_anomaly"].any() and got["fund_name"].notna().all()


def test_detector_recall_counts_planted_rows_only(spark):
    columns = ("is_injected_anomaly boolean, anomaly_type string, z_flag boolean, iso_flag boolean, lof_flag boolean, "
               "is_statistical_flag boolean, is_cssf_breach boolean, risk_score double, z_score double")
    rows = [(True, "fx_shock", True, False, False, True, True, 80.0, 5.0),
            (True, "fx_shock", False, False, False, False, True, 40.0, 1.0),
            (True, "stale_price", False, False, False, False, False, 0.0, 0.0),
            (True, "stale_price", False, False, True, True, False, 20.0, 0.1),
            (False, None, True, True, True, True, True, 100.0, 9.0),
            (None, None, True, True, True, True, True, 100.0, 9.0)]
    got = {r["anomaly_type"]: r.asDict() for r in reports.detector_recall(spark.createDataFrame(rows, columns)).collect()}
    assert set(got) == {"fx_shock", "stale_price"}
    shock, stale = got["fx_shock"], got["stale_price"]
    assert (shock["scored_rows"], shock["z_flagged"], shock["breach_flagged"], shock["any_flagged"]) == (2, 1, 2, 2)
    assert (shock["recall"], shock["mean_risk_score"]) == (1.0, 60.0)
    assert (stale["lof_flagged"], stale["breach_flagged"], stale["any_flagged"], stale["recall"]) == (1, 0, 1, 0.5)
