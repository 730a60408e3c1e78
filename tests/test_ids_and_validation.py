"""Ids for any fund, and a validation report that runs each fund's models once."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

from pyspark.sql import functions as F

from navsentry import jobs
from navsentry.functions.columns import nav_key
from navsentry.operators import outliers, scoring
from navsentry.plans import lifecycle, pipeline, rationales
from navsentry.plans.store import TableStore
from navsentry.sources.raw import RawTables

HUGE = 10 ** 13


def test_ids_fit_every_fund(spark):
    funds = [1, 1000000, 9_223_372_036_854, 9_223_372_036_855, HUGE, 2 ** 63 - 1, -1]
    rows = spark.createDataFrame([(f,) for f in funds], "fund_id long").withColumn("price_date", F.explode(F.expr("sequence(date'2024-01-01', date'2024-02-01')")))
    ids = {(r.fund_id, r.price_date): r.id for r in rows.withColumn("id", nav_key()).collect()}
    assert len(set(ids.values())) == len(ids)
    assert all((i < 0) == (f in (HUGE, 2 ** 63 - 1, -1) or f == 9_223_372_036_855) for (f, _), i in ids.items())
    assert min(i for (f, _), i in ids.items() if f == 1000000) == 1000000 * 10 ** 6 + 45290


def test_a_fund_with_a_huge_id_gets_its_rationale(spark, sf0001):
    raw = RawTables(spark, sf0001)
    moved = F.when(F.col("fund_id") == 1000002, HUGE).otherwise(F.col("fund_id")).alias("fund_id")
    given = SimpleNamespace(**{t: getattr(raw, t).withColumn("fund_id", moved) for t in ("fund_records", "nav_prices")})
    store = TableStore(spark, f"huge_{uuid.uuid4().hex[:10]}")
    lifecycle.create_all(store)
    pipeline.load_funds(store, given)
    pipeline.load_panel(store, given, "2025-01-01")
    pipeline.compute_features(store)
    pipeline.detect_anomalies(store, scoring.DetectorParams(n_trees=10), "2025-01-01")

    def answer(prompts):
        return prompts.select("fund_id", "price_date", "prompt", F.lit(None).cast("timestamp_ntz").alias("requested_at"),
                              F.lit('{"observation": "made up"}').alias("response_text"), F.lit(None).cast("string").alias("error_message"))

    assert rationales.run_rationales(store, answer).filter(f"fund_id = {HUGE} and status = 'success'").count() > 0
    assert store.read("fact_anomalies").filter(f"fund_id = {HUGE} and llm_rationale is not null").count() > 0


def test_validation_runs_the_models_once_per_fund(spark, sf0001, monkeypatch):
    calls, scorer = spark.sparkContext.accumulator(0), outliers._scorer

    def counting(*args):
        score = scorer(*args)

        def counted(rows):
            calls.add(1)
            return score(rows)
        return counted

    monkeypatch.setattr(outliers, "_scorer", counting)
    report = {r.check_name: r for r in jobs.validation_report(spark, sf0001).collect()}
    assert calls.value == jobs.scoring_input(spark, sf0001).select("fund_id").distinct().count()
    assert len(report) == 9 and report["all_checks"].observed == sum(r.passed for n, r in report.items() if n != "all_checks")
