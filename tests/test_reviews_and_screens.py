"""Checks of rationales, screens for pricing errors, the request timetable and detector calibration, on hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from navsentry.operators import calibration, error_screens, quota, rationale, rationale_review
from navsentry.schemas import MODEL_RESPONSES

DAY = dt.date(2024, 3, 4)


@pytest.mark.parametrize(("text", "cause"), [
    ("a Fat-Finger keying error", "fat_finger"), ("stale FX rate", None), ("FX and fx again", "fx_shock"), ("fatfinger", None),
    ("fat, finger", None), ("staleness", None), ("fx_shock", "fx_shock"), ("corporate  - ACTION.", "corporate_action"),
    ("illiquidity", None), ("LIQUIDITY", "liquidity_event"), ("éfx", None), ("", None), (None, None)])
def test_named_cause(spark, text, cause):
    assert spark.createDataFrame([(text,)], "t string").select(rationale_review.named_cause("t")).first()[0] == cause


def test_fact_check_reads_the_deciding_answer(spark):
    # Made-up model answers.
    answers = [
        (1, '{"observation": "fell -1.5% (not 3%) on 2024-03-04", "recommended_action": "above 0.50%"}', None),
        (2, '{"observation": "1.2.3% on 2024-02-30, 2024-03-04", "recommended_action": 5}', None),
        (3, '{"recommended_action": null}', None), (4, "no JSON 1%", None), (5, None, "timeout"),
        (6, '{"observation": "9%", "likely_cause": ' + "9" * 5000 + "}", None)]
    rows = [(i, i, DAY, 1, dt.datetime(2024, 3, 5), text, error) for i, text, error in answers]
    rows += [(11, 1, DAY, 2, dt.datetime(2024, 3, 6), '{"observation": "7%"}', None)]
    panel = spark.createDataFrame([(i, DAY, -0.015) for i in range(1, 6)], "fund_id long, price_date date, daily_return double")
    funds = spark.createDataFrame([(1, 0.005), (2, 0.01)], "fund_id long, cssf_threshold double")
    found = rationale_review.rationale_fact_check(rationale.deciding_answers(spark.createDataFrame(rows, MODEL_RESPONSES)), panel, funds)
    assert {r.fund_id: tuple(r)[2:] for r in found.collect()} == {
        1: (-1.5, DAY, 0.5, True, True, True), 2: (2.3, None, None, False, False, False),
        3: (None, None, None, False, False, False), 6: (9.0, None, None, False, False, False)}


def test_breaches_explained_by_the_benchmark(spark):
    rows = [(1, DAY + dt.timedelta(i), 0.001 + 2 * b, b) for i in range(30) for b in [(i % 7 - 3) / 1000]]
    rows += [(1, DAY + dt.timedelta(40), None, 0.5), (2, DAY, 0.5, 0.1)]
    rows += [(3, DAY + dt.timedelta(i), 0.5, 0.1) for i in range(25)]
    df = spark.createDataFrame(rows, "fund_id long, price_date date, daily_return double, benchmark_return double").withColumn("cssf_threshold", F.lit(0.0055))
    found = error_screens.market_explained_breaches(df).collect()
    assert Counter((r.fund_id, r.beta and round(r.beta, 6), r.is_unexplained) for r in found) == {(1, 2.0, False): 4, (2, None, None): 1, (3, None, None): 25}


def test_net_assets_show_wrong_prices(spark):
    rows = [(1, 10.0, 100.0, 10.0), (1, 10.2, 100.0, 10.0), (1, 10.2, None, 10.0), (1, 10.2, 100.0, 0.0), (1, 10.2, 0.0, 10.0), (9, 99.0, 1.0, 1.0),
            (1, -10.2, -100.0, 10.0)]
    panel = spark.createDataFrame(rows, "fund_id long, nav_value double, total_net_assets double, shares_outstanding double").withColumns(
        {"price_date": F.lit(DAY), "anomaly_type": F.lit(None).cast("string")})
    funds = spark.createDataFrame([(1, 0.01)], "fund_id long, cssf_threshold double")
    found = error_screens.net_asset_reconciliation(panel, funds).collect()
    assert [(r.nav_value, r.implied_nav, round(r.difference, 6)) for r in found] == [(10.2, 10.0, 0.02), (-10.2, -10.0, 0.02)]


@pytest.mark.parametrize(("limits", "tokens"), [(quota.ModelQuota(), 300), (quota.ModelQuota(1000, 7000, 900), 300), (quota.ModelQuota(100, 10 ** 9, 10 ** 9), 100)])
def test_timetable_is_the_earliest_within_the_quota(spark, limits, tokens):
    queue = spark.range(1, 3001).select(F.col("id").cast("int").alias("queue_rank"), F.lit(1).alias("fund_id"), F.lit(DAY).alias("price_date"),
                                        (-F.col("id")).cast("double").alias("risk_score"))
    day, minute, sent, today = 1, 1, 0, 0
    for r in quota.rationale_run_schedule(queue, limits, tokens).orderBy("queue_rank").collect():
        if (sent + 1) * tokens > limits.tokens_per_minute:
            minute, sent = minute + 1, 0
        if (today + 1) * tokens > limits.tokens_per_day or today + 1 > limits.requests_per_day or minute > 1440:
            day, minute, sent, today = day + 1, 1, 0, 0
        sent, today = sent + 1, today + 1
        assert (r.run_day, r.run_minute, r.est_tokens) == (day, minute, tokens)
    with pytest.raises(ValueError):
        limits.requests(limits.tokens_per_minute + 1)


def test_calibration_matches_a_loop_over_thresholds(spark):
    rows = [(i % 3, (-1) ** i * (i % 11) / 3 if i % 13 else None, float(i * 7 % 50), -((i * 17) % 40) / 40, (i * 5 % 23) / 7 if i % 3 else None, i % 9 == 0)
            for i in range(120)]
    found = calibration.detector_calibration(spark.createDataFrame(
        rows, "fund_id int, z_score double, risk_score double, raw_if double, raw_lof double, is_injected_anomaly boolean")).collect()

    def share(k, sign):
        known = {f: [sign * r[k] for r in rows if r[0] == f and r[k] is not None] for f in range(3)}
        return [None if r[k] is None else round(sum(x <= sign * r[k] for x in known[r[0]]) / len(known[r[0]]), 4) for r in rows]

    values = {"z_score": [None if r[1] is None else round(-abs(r[1]), 4) for r in rows], "risk_score": [-r[2] for r in rows],
              "isolation_forest": share(3, 1), "local_outlier_factor": share(4, -1)}
    faults, wanted = sum(r[5] for r in rows), {}
    for name, own in values.items():
        for t in set(own) - {None}:
            flagged = [r[5] for r, v in zip(rows, own) if v is not None and v <= t]
            wanted[name, abs(t)] = (len(flagged), sum(flagged), sum(flagged) / len(flagged), sum(flagged) / faults)
    assert {(r.detector, r.threshold): tuple(r)[2:] for r in found} == wanted
