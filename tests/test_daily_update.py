"""An updated store equals one loaded in one go, and an update writes only what changes."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from navsentry import jobs
from navsentry.plans import daily_update
from navsentry.plans.store import TableStore
from navsentry.sources.raw import RawTables

KEY = ["fund_id", "price_date"]
TIME = "2025-01-31 18:00:00"
TABLES = ["dim_fund", "fact_nav_pricing", "fact_anomalies", "flag_counts"]


def _store(spark) -> TableStore:
    return TableStore(spark, f"daily_{uuid.uuid4().hex[:10]}", monthly=daily_update.MONTHLY)


def _rows(store, table):
    df = store.rows(table).drop("created_at")
    return sorted(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def whole(spark, sf0001):
    """Inputs with a corrected fund record and a newly registered fund, loaded at once."""
    raw = RawTables(spark, sf0001)
    new, corrected = (r[0] for r in raw.nav_prices.filter("fund_id > 1000000").select("fund_id").distinct().orderBy("fund_id").limit(2).collect())
    given = SimpleNamespace(nav_prices=raw.nav_prices, fund_records=raw.fund_records.filter(F.col("fund_id") != new))
    later = SimpleNamespace(nav_prices=raw.nav_prices, fund_records=raw.fund_records.withColumn(
        "cssf_threshold", F.when(F.col("fund_id") == corrected, 0.0001).otherwise(F.col("cssf_threshold"))))
    store = _store(spark)
    outcomes = daily_update.resolved(raw.model_responses, store)
    daily_update.first_run(store, later, later.nav_prices, outcomes, TIME)
    return SimpleNamespace(given=given, later=later, outcomes=outcomes, tables={t: _rows(store, t) for t in TABLES})


@pytest.mark.parametrize("cutoff", ["2024-11-20 00:00:00", "2023-03-01 00:00:00"])
def test_update_equals_one_run(spark, whole, cutoff):
    store = _store(spark)
    early = whole.given.nav_prices.filter(F.col("received_at") < cutoff)
    late = whole.given.nav_prices.filter(F.col("received_at") >= cutoff)
    daily_update.first_run(store, whole.given, early, whole.outcomes, TIME)
    before = {(r.fund_id, r.price_date) for r in store.read("fact_anomalies").collect()}
    reviewed = store.read("fact_anomalies").limit(1).select(*KEY, F.lit(True).alias("reviewed"))
    changes = daily_update.update(store, whole.later, late, whole.outcomes, TIME).collect()
    assert {t: _rows(store, t) for t in TABLES} == whole.tables
    after = {(r.fund_id, r.price_date) for r in store.read("fact_anomalies").collect()}
    assert {(r.fund_id, r.price_date): r.status for r in changes} == (
        dict.fromkeys(after - before, "new") | dict.fromkeys(after & before, "kept") | dict.fromkeys(before - after, "withdrawn"))

    store.update_columns("fact_anomalies", reviewed, KEY, ["reviewed"])
    files = {t: store.folders(t) for t in TABLES}
    again = daily_update.update(store, whole.later, late, whole.outcomes, TIME)
    assert {r.status for r in again.collect()} == {"kept"} and {t: store.folders(t) for t in TABLES} == files
    assert store.read("fact_anomalies").filter("reviewed").count() == 1


def test_months_without_news_keep_their_files(spark, sf0001):
    raw, store = RawTables(spark, sf0001), _store(spark)
    early, late = (raw.nav_prices.filter(f"received_at {sign} '2024-10-15'") for sign in ("<", ">="))
    daily_update.first_run(store, raw, early, daily_update.resolved(raw.model_responses, store), TIME)
    before = set(store.folders("fact_nav_pricing"))
    report = daily_update.merge_months(store, daily_update.winning_prices(store, late, TIME)).collect()
    kept = {f[-6:] for f in before & set(store.folders("fact_nav_pricing"))}
    assert kept == {f"{r.month:%Y%m}" for r in report if not r.is_rewritten} and len(kept) > 20
    panel = jobs.nav_panel_load(spark, sf0001).select(*KEY, "nav_value", "received_at")
    stored = store.rows("fact_nav_pricing").select(panel.columns)
    assert panel.exceptAll(stored).count() == stored.exceptAll(panel).count() == 0
    assert sum(r.rows_before + r.inserted_rows for r in report) == panel.count()
    again = daily_update.merge_months(store, daily_update.winning_prices(store, late, TIME))
    assert again.filter("is_rewritten").count() == 0


def test_an_anomaly_loses_a_text_of_one_zero_character(spark):
    # A made-up row: its cause is the character that once stood for a missing one.
    store = _store(spark)
    store.create("fact_anomalies")
    row = spark.createDataFrame([(1, 7, "\0")], "anomaly_id long, fund_id long, anomaly_cause string")
    missing = [f for f in store.read("fact_anomalies").schema if f.name not in row.columns]
    row = row.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}).withColumn("price_date", F.lit("2024-03-01").cast("date"))
    store.replace("fact_anomalies", row)
    funds = row.select("fund_id")
    daily_update._replace_funds(store, "fact_anomalies", funds, row.withColumn("anomaly_cause", F.lit(None).cast("string")))
    assert [r.anomaly_cause for r in store.read("fact_anomalies").collect()] == [None]
    files = store.folders("fact_anomalies")
    daily_update._replace_funds(store, "fact_anomalies", funds, row.withColumns({"anomaly_cause": F.lit(None), "fund_id": F.col("fund_id").cast("int")}))
    assert store.folders("fact_anomalies") == files
