"""Jobs without a reference SQL statement, checked against brute-force recomputation
from their own inputs or outputs on the sf0.01 tables."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from navsentry import jobs


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return jobs.Workload(spark, sf001).scored.toPandas()


def test_rescaling_and_flags_follow_from_raw_scores(spark, sf001):
    df = jobs.contamination_flags(spark, sf001).toPandas()
    mm = jobs.minmax_scores(spark, sf001).toPandas()
    merged = df.merge(mm, on=["fund_id", "price_date", "raw_if", "raw_lof"])
    assert len(merged) == len(df) == len(mm)
    for _, g in merged.groupby("fund_id"):
        raw_if, raw_lof = g["raw_if"].to_numpy(), g["raw_lof"].to_numpy()
        if np.isnan(raw_if).all():
            assert not g["iso_flag"].any()
            continue
        iso = 1 - (raw_if - raw_if.min()) / (raw_if.max() - raw_if.min() + 1e-9)
        lof = (raw_lof - raw_lof.min()) / (raw_lof.max() - raw_lof.min() + 1e-9)
        assert np.allclose(g["isolation_score"], iso, rtol=0, atol=1e-12)
        assert np.allclose(g["lof_score"], lof, rtol=0, atol=1e-12)
        assert (g["iso_flag"].to_numpy() == (raw_if < np.percentile(raw_if, 3))).all()
        assert (g["lof_flag"].to_numpy() == (-raw_lof < np.percentile(-raw_lof, 3))).all()
        assert ((-1 <= raw_if) & (raw_if < 0)).all()


def test_risk_and_flags_follow_from_their_parts(scored):
    total = scored["iso_points"] + scored["lof_points"] + scored["z_points"] + scored["materiality_points"]
    assert np.allclose(scored["risk_score"], np.rint(total * 100) / 100, rtol=0, atol=1e-9)
    assert scored["risk_score"].between(0, 100).all()
    z_flag = scored["z_score"].abs() > 3
    assert (scored["z_flag"] == z_flag).all()
    assert (scored["is_statistical_flag"] == (z_flag | scored["iso_flag"] | scored["lof_flag"])).all()
    breach = scored["daily_return"].abs() > scored["cssf_threshold"]
    assert (scored["is_cssf_breach"] == breach.fillna(False)).all()


def test_anomalies_queue_and_kpis_agree(spark, sf001, scored):
    anomalies = jobs.flagged_anomalies(spark, sf001).toPandas()
    expected = scored[scored["is_statistical_flag"] | scored["is_cssf_breach"]]
    assert len(anomalies) == len(expected)
    assert set(zip(anomalies["fund_id"], anomalies["price_date"])) == \
        set(zip(expected["fund_id"], expected["price_date"]))
    queue = jobs.escalation_queue(spark, sf001).toPandas().sort_values("queue_rank")
    members = expected[expected["is_cssf_breach"] & (expected["risk_score"] >= 60)]
    assert len(queue) == len(members)
    assert list(queue["queue_rank"]) == list(range(1, len(queue) + 1))
    order = members.sort_values(["risk_score", "fund_id", "price_date"], ascending=[False, True, True])
    assert list(zip(queue["fund_id"], queue["price_date"])) == list(zip(order["fund_id"], order["price_date"]))
    kpi = jobs.headline_kpis(spark, sf001).first()
    assert kpi["prices_scored"] == len(scored) and kpi["anomalies"] == len(expected)
    assert kpi["escalations"] == len(queue) and kpi["breaches"] <= kpi["anomalies"]
    assert kpi["mean_escalated_risk"] == pytest.approx(members["risk_score"].mean())
    counts = jobs.flag_counts(spark, sf001).toPandas()
    total = counts[counts["fund_id"].isna()].iloc[0]
    assert total["flagged_rows"] == len(expected) and total["scored_rows"] == len(scored)
    per_fund = counts[counts["fund_id"].notna()]
    assert (per_fund["flagged_rows"] >= per_fund[["breach_rows", "z_rows"]].max(axis=1)).all()


def test_detector_agreement_counts(spark, sf001, scored):
    got = jobs.detector_agreement(spark, sf001).toPandas().set_index("fund_id")
    votes = scored["z_flag"].astype(int) + scored["iso_flag"].astype(int) + scored["lof_flag"].astype(int)
    for fund, g in scored.assign(votes=votes).groupby("fund_id"):
        row = got.loc[fund]
        assert row["scored_rows"] == len(g)
        assert [row["one_vote"], row["two_votes"], row["three_votes"]] == \
            [int((g["votes"] == k).sum()) for k in (1, 2, 3)]


def test_return_quantiles_within_rank_error(spark, sf001):
    w = jobs.Workload(spark, sf001)
    exact = (w.panel.join(w.funds.select("fund_id", "fund_type"), "fund_id")
             .filter("daily_return IS NOT NULL").select("fund_type", "market_regime", "daily_return")
             .toPandas())
    got = jobs.return_quantiles_approx(spark, sf001).toPandas()
    for _, row in got.iterrows():
        sel = exact[(exact["fund_type"] == row["fund_type"])
                    & (exact["market_regime"].isna() if row["market_regime"] is None
                       else exact["market_regime"] == row["market_regime"])]
        values = np.sort(sel["daily_return"].to_numpy())
        n = len(values)
        assert row["n"] == n
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            lo = np.searchsorted(values, row[col], side="left")
            hi = np.searchsorted(values, row[col], side="right")
            assert hi > lo
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_funds_estimate_within_bound(spark, sf001):
    feed = jobs.RawTables(spark, sf001).nav_prices.select("price_date", "fund_id").toPandas()
    exact = feed.dropna().groupby("price_date")["fund_id"].nunique()
    got = jobs.distinct_funds_priced_approx(spark, sf001).toPandas().set_index("price_date")["funds"]
    assert set(got.index) == set(feed["price_date"])
    for date, n in exact.items():
        assert abs(got[date] - n) <= max(0.05 * n, 1)


def _strip(text: str) -> str:
    s = text.strip().replace("```json", "").replace("```", "")
    return s.strip()


def _expected_parse(text, error):
    if error is not None or text is None:
        return "error"
    try:
        obj = json.loads(_strip(text), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "invalid"
    if not isinstance(obj, dict):
        return "error"
    conf = obj.get("confidence")
    if conf is not None and len(conf if isinstance(conf, str) else json.dumps(conf)) > 20:
        return "error"
    return "parsed"


def test_response_statuses_match_standard_json(spark, sf001):
    raw = jobs.RawTables(spark, sf001).model_responses.toPandas()
    got = jobs.response_parse(spark, sf001).toPandas().set_index("response_id")
    assert len(got) == len(raw)
    for _, row in raw.iterrows():
        text = None if row["response_text"] is None or (isinstance(row["response_text"], float)
                                                        and math.isnan(row["response_text"])) \
            else row["response_text"]
        error = row["error_message"] if isinstance(row["error_message"], str) else None
        assert got.loc[row["response_id"], "status"] == _expected_parse(text, error)
    fallback = jobs.response_fallback(spark, sf001).toPandas()
    assert (fallback["llm_confidence"] == "Low").all()
    assert fallback["llm_rationale"].map(lambda s: len(s) <= 1000 and s.isascii()).all()


def test_rationale_outcomes_are_consistent(spark, sf001):
    applied = jobs.rationale_apply(spark, sf001).toPandas()
    raw = jobs.RawTables(spark, sf001).model_responses.toPandas()
    assert len(applied) == raw.groupby(["fund_id", "price_date"]).ngroups
    assert set(applied["status"]) <= {"success", "fallback", "pending"}
    pending = applied[applied["status"] == "pending"]
    assert pending["llm_rationale"].isna().all()
    stats = jobs.rationale_run_stats(spark, sf001).first()
    assert stats["queue_size"] == len(applied)
    assert stats["attempts"] == applied["attempts_used"].sum()
    assert stats["failures"] == stats["fallbacks"] + stats["errors"]
    retry = jobs.response_retry_queue(spark, sf001).toPandas()
    assert len(retry) == len(pending)


def test_keys_are_unique_and_stable(spark, sf001):
    first = jobs.keys_and_defaults(spark, sf001, run_time="2025-01-01 00:00:00").toPandas()
    second = jobs.keys_and_defaults(spark, sf001, run_time="2025-02-01 00:00:00").toPandas()
    assert first["nav_id"].is_unique
    assert (first.sort_values("nav_id")["nav_id"].to_numpy() == second.sort_values("nav_id")["nav_id"].to_numpy()).all()
    assert not first["is_injected_anomaly"].any() and first["anomaly_type"].isna().all()


def test_plan_dates_are_eligible_distinct_and_repeatable(spark, sf001):
    dated = jobs.plan_dates(spark, sf001).toPandas()
    again = jobs.plan_dates(spark, sf001).toPandas()
    eligible = set(jobs.eligible_dates(spark, sf001).toPandas()["price_date"])
    assert set(dated["fault_date"]) <= eligible
    assert dated["fault_date"].is_unique
    assert dated.sort_values("plan_idx").equals(again.sort_values("plan_idx"))


def test_validation_report_shape(spark, sf001):
    report = jobs.validation_report(spark, sf001).toPandas().set_index("check_name")
    assert len(report) == 9
    checks = report.drop("all_checks")
    assert report.loc["all_checks", "observed"] == int(checks["passed"].sum())
    assert report.loc["all_checks", "passed"] == (report.loc["all_checks", "observed"] == 8)
    assert pd.api.types.is_bool_dtype(report["passed"])
