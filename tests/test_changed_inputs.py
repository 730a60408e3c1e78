"""Stored tables follow changed inputs, and finished work on anomalies survives."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from navsentry.operators import rationale, scoring
from navsentry.plans import lifecycle, pipeline, rationales
from navsentry.plans.store import TableStore
from navsentry.sources.raw import RawTables

KEY = ["fund_id", "price_date"]
RUN_TIME = "2025-01-31 18:00:00"


def _store(spark) -> TableStore:
    store = TableStore(spark, f"changed_{uuid.uuid4().hex[:10]}")
    lifecycle.create_all(store)
    return store


def _load(store, raw):
    pipeline.load_funds(store, raw)
    pipeline.load_panel(store, raw, RUN_TIME)
    pipeline.compute_features(store)
    pipeline.detect_anomalies(store, scoring.DetectorParams(), RUN_TIME)


def _rows(store, table):
    return sorted(map(str, store.read(table).collect()))


@pytest.fixture(scope="module")
def runs(spark, sf0001):
    """One store loaded before and after a change of the inputs, and one loaded only after it."""
    raw = RawTables(spark, sf0001)
    later = raw.nav_prices.filter("price_date = date'2023-06-01' and nav_value > 0").withColumns({
        "record_id": F.col("record_id") + 10 ** 9, "nav_value": F.col("nav_value") * 1.1, "daily_return": F.lit(0.1),
        "received_at": F.expr("received_at + interval 400 days")})
    changed = SimpleNamespace(fund_records=raw.fund_records.withColumn("initial_nav", F.col("initial_nav") + 1),
                              nav_prices=raw.nav_prices.unionByName(later), model_responses=raw.model_responses)
    store, clean = _store(spark), _store(spark)
    _load(store, raw)
    first = {t: _rows(store, t) for t in ("dim_fund", "fact_nav_pricing", "fact_anomalies")}
    _load(store, raw)
    again = {t: _rows(store, t) for t in first}
    some = store.read("fact_anomalies").select(*KEY, F.lit("checked").alias("llm_rationale"), F.lit("High").alias("llm_confidence"))
    store.update_columns("fact_anomalies", some, KEY, ["llm_rationale", "llm_confidence"])
    before = {tuple(r) for r in store.read("fact_anomalies").select(*KEY).collect()}
    _load(store, changed)
    _load(clean, changed)
    return SimpleNamespace(store=store, clean=clean, first=first, again=again, before=before)


def test_unchanged_input_changes_nothing(runs):
    assert runs.first == runs.again


@pytest.mark.parametrize("table", ["dim_fund", "fact_nav_pricing"])
def test_changed_input_gives_what_a_clean_run_gives(runs, table):
    assert _rows(runs.store, table) == _rows(runs.clean, table) != runs.first[table]


def test_anomalies_follow_the_panel_and_keep_their_rationales(runs):
    work = {"llm_rationale", "llm_confidence"}
    columns = [c for c in runs.store.read("fact_anomalies").columns if c not in work]
    found, clean = (sorted(map(str, s.read("fact_anomalies").select(columns).collect())) for s in (runs.store, runs.clean))
    assert found == clean
    for row in runs.store.read("fact_anomalies").collect():
        assert (row.llm_rationale == "checked") == ((row.fund_id, row.price_date) in runs.before)


def test_half_a_surrogate_pair_fails_no_other_answer(spark):
    # Made-up model answers.
    rows = [(1, '{"observation": "\\ud83d", "likely_cause": "a", "recommended_action": "b"}'), (2, '{"observation": "fine"}')]
    answers = spark.createDataFrame(rows, "response_id long, response_text string").withColumn("error_message", F.lit(None).cast("string"))
    found = {r.response_id: r for r in rationale.response_parse(answers).collect()}
    assert [found[i].status for i in (1, 2)] == ["parsed", "parsed"]
    assert "OBSERVATION: ?" in found[1].llm_rationale


def test_replay_goes_on_with_the_next_attempt(spark):
    # Made-up model answers: a failed first call, then a good one.
    answers = spark.sql("""select * from values
        (1L, 7L, date'2024-01-02', 1, timestamp_ntz'2024-01-03 10:00:00', null, 'timeout'),
        (2L, 7L, date'2024-01-02', 2, timestamp_ntz'2024-01-03 11:00:00', '{}', null)
        as t(response_id, fund_id, price_date, attempt, requested_at, response_text, error_message)""")
    prompts = spark.sql("select 7L fund_id, date'2024-01-02' price_date, 'why' prompt")
    asked = spark.sql("select 7L fund_id, date'2024-01-02' price_date, 1L n")
    assert rationale.replayed_completions(prompts, answers).first().error_message == "timeout"
    assert rationale.replayed_completions(prompts, answers, asked).first().response_text == "{}"
    assert callable(rationales.replay_answerer(answers))
