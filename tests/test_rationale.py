"""Escalation, context, prompts and the resolution of model responses."""

from __future__ import annotations

import datetime as dt

import pytest

from navsentry.operators import rationale
from navsentry.schemas import MODEL_RESPONSES

D = dt.date(2024, 3, 4)
T0 = dt.datetime(2024, 3, 5, 9, 0)


def _responses(spark, rows):
    # Made-up model responses, several of them deliberately malformed.
    full = [(i + 1, 1, D + dt.timedelta(days=k), a, T0 + dt.timedelta(hours=i), text, err)
            for i, (k, a, text, err) in enumerate(rows)]
    return spark.createDataFrame(full, MODEL_RESPONSES)


def test_classify_response_rules():
    c = rationale.classify_response
    ok = c('{"observation": "o", "likely_cause": "fx_shock", "recommended_action": "a"}', False)
    assert ok == ("parsed", "OBSERVATION: o CAUSE: fx_shock ACTION: a", "High")
    assert c("{}", False) == ("parsed", "OBSERVATION:  CAUSE:  ACTION: ", "High")
    assert c("[1]", False)[0] == "error"
    assert c('"text"', False)[0] == "error"
    assert c("{'observation': 'x'}", False)[0] == "invalid"
    assert c('{"observation": "x"', False)[0] == "invalid"
    assert c('{"observation": "x"} and more', False)[0] == "invalid"
    assert c("", False)[0] == "invalid"
    assert c('{"confidence": "' + "x" * 21 + '"}', False)[0] == "error"
    assert c('{"observation": "a", "observation": "b", "confidence": null}', False)[1:] == \
        ("OBSERVATION: b CAUSE:  ACTION: ", "High")
    assert c('{"observation": 5}', False)[1] == "OBSERVATION: 5 CAUSE:  ACTION: "
    assert c('{"a": 1}', True)[0] == "error"


def test_parse_strips_fences_and_falls_back(spark):
    fenced = '\n```json\n{"observation": "é ok", "confidence": "Low"}\n```\n'
    df = _responses(spark, [(0, 1, fenced, None), (1, 1, "é oops", None), (2, 1, None, "timeout")])
    parsed = {r["response_id"]: r for r in rationale.response_parse(df).collect()}
    assert parsed[1]["status"] == "parsed"
    assert parsed[1]["llm_rationale"] == "OBSERVATION: é ok CAUSE:  ACTION: "
    assert parsed[1]["llm_confidence"] == "Low"
    assert parsed[2]["status"] == "invalid" and parsed[3]["status"] == "error"
    fb = rationale.response_fallback(rationale.response_parse(df)).collect()
    assert [(r["llm_rationale"], r["llm_confidence"]) for r in fb] == [("? oops", "Low")]


def test_first_decisive_attempt_wins_and_failures_stay_queued(spark):
    rows = [
        (0, 1, None, "rate limited"), (0, 2, "[1]", None), (0, 3, '{"observation": "x"}', None),
        (0, 4, '{"observation": "late"}', None),
        (1, 1, None, "timeout"), (1, 2, None, "timeout"),
        (2, 1, "not json at all", None),
    ]
    applied = {r["price_date"]: r for r in rationale.rationale_apply(_responses(spark, rows)).collect()}
    first = applied[D]
    assert (first["status"], first["attempts_used"]) == ("success", 3)
    assert first["llm_rationale"] == "OBSERVATION: x CAUSE:  ACTION: "
    assert (applied[D + dt.timedelta(days=1)]["status"], applied[D + dt.timedelta(days=1)]["attempts_used"]) \
        == ("pending", 2)
    assert applied[D + dt.timedelta(days=2)]["status"] == "fallback"
    retry = rationale.response_retry_queue(rationale.rationale_apply(_responses(spark, rows))).collect()
    assert [(r["attempts"], r["last_error"]) for r in retry] == [(2, "timeout")]
    stats = rationale.rationale_run_stats(rationale.rationale_apply(_responses(spark, rows))).first()
    assert (stats["queue_size"], stats["est_tokens"], stats["attempts"]) == (3, 900, 6)
    assert (stats["successes"], stats["fallbacks"], stats["errors"], stats["failures"]) == (1, 1, 4, 5)
    assert stats["est_minutes"] == pytest.approx(0.1)


def _anomalies(spark, rows):
    return spark.createDataFrame(
        [(1, D + dt.timedelta(days=i), 100.0, 0.02, 3.5, risk, breach, 0.01, 0.01, "bull", rat)
         for i, (risk, breach, rat) in enumerate(rows)],
        "fund_id long, price_date date, nav_value double, daily_return double, z_score double, "
        "risk_score double, is_cssf_breach boolean, cssf_threshold double, breach_magnitude double, "
        "market_regime string, llm_rationale string")


def test_escalation_queue_membership_and_rank(spark):
    funds = spark.createDataFrame([(1, "Fund One", "Equity")], "fund_id long, fund_name string, fund_type string")
    an = _anomalies(spark, [(60.0, True, None), (59.99, True, None), (90.0, False, None),
                            (90.0, True, "done"), (75.5, True, None)])
    q = rationale.escalation_queue(an, funds).orderBy("queue_rank").collect()
    assert [(r["queue_rank"], r["risk_score"]) for r in q] == [(1, 75.5), (2, 60.0)]


def test_asof_context_edges(spark):
    panel = spark.createDataFrame([(1, D, 0.01, 0.02), (1, D + dt.timedelta(days=1), 0.03, None)],
                                  "fund_id long, price_date date, daily_return double, benchmark_return double")
    probes = spark.createDataFrame([(1, D - dt.timedelta(days=1)), (1, D), (1, D + dt.timedelta(days=5)),
                                    (2, D)], "fund_id long, price_date date")
    got = {(r["fund_id"], r["price_date"]): (r["rows_used"], r["avg_ret"], r["avg_bench"], r["std_ret"])
           for r in rationale.asof_context(panel, probes).collect()}
    assert got[(1, D - dt.timedelta(days=1))] == (0, 0.0, 0.0, 0.0)
    assert got[(1, D)] == (1, 0.01, 0.02, 0.0)
    rows, avg_ret, avg_bench, std = got[(1, D + dt.timedelta(days=5))]
    assert (rows, avg_ret, avg_bench) == (2, pytest.approx(0.02), pytest.approx(0.02))
    assert std == pytest.approx(0.0141421356)
    assert got[(2, D)] == (0, 0.0, 0.0, 0.0)


def test_prompt_lines(spark):
    queue = spark.createDataFrame(
        [(1, 1, D, "Fund One", "Equity", 101.23456, -0.0123456, -3.14159, 72.25, 0.01, 0.0023456, "bear")],
        "queue_rank int, fund_id long, price_date date, fund_name string, fund_type string, nav_value double, "
        "daily_return double, z_score double, risk_score double, cssf_threshold double, "
        "breach_magnitude double, market_regime string")
    ctx = spark.createDataFrame([(1, D, 0.001, -0.0005)], "fund_id long, price_date date, avg_ret double, "
                                                           "avg_bench double")
    text = rationale.prompt_build(queue, ctx).first()["prompt"]
    assert text.split("\n") == [
        "Fund: Fund One (Equity)", "Date: 2024-03-04", "NAV: 101.2346 EUR", "Daily Return: -1.2346%",
        "Z-Score: -3.14", "Risk Score: 72.2/100", "Market Regime: bear", "CSSF Threshold: 1.00%",
        "Breach by: 0.2346%", "7d Avg Return: 0.1000%", "7d Benchmark: -0.0500%", "", "JSON only:"]


def test_batch_completion_keeps_text_or_error(spark):
    prompts = spark.createDataFrame([(1, D, "ok"), (1, D + dt.timedelta(days=1), "fail")],
                                    "fund_id long, price_date date, prompt string")

    def fake_model(system, user):
        # A stand-in model for the test: answers one prompt, fails the other.
        if user == "fail":
            raise TimeoutError("no answer")
        return '{"observation": "fine"}'

    got = {r["prompt"]: r for r in rationale.batch_completion(
        prompts, fake_model, partitions=2, pause_after_success=0, pause_after_error=0).collect()}
    assert got["ok"]["response_text"] == '{"observation": "fine"}' and got["ok"]["error_message"] is None
    assert got["fail"]["response_text"] is None and "no answer" in got["fail"]["error_message"]
