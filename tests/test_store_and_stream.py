"""Stored tables are idempotent, the end-to-end run restarts cleanly, and the feed
stream survives a stop and gives the batch panel."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from navsentry import jobs
from navsentry.operators import funds as fund_ops
from navsentry.operators import panel as panel_ops
from navsentry.plans import lifecycle, pipeline
from navsentry.plans.store import TableStore
from navsentry.sources.raw import RawTables
from navsentry.streaming import feed as feed_stream

KEY = ["fund_id", "price_date"]


def _store(spark):
    return TableStore(spark, f"t_{uuid.uuid4().hex[:10]}")


def test_lifecycle_creates_keeps_and_resets(spark, sf0001):
    store = _store(spark)
    objects = {r["object_name"]: (r["object_kind"], r["column_count"])
               for r in lifecycle.table_lifecycle(store).collect()}
    assert objects["dim_fund"] == ("table", 9)
    assert objects["fact_nav_pricing"] == ("table", 16)
    assert objects["fact_anomalies"] == ("table", 20)
    assert {k for k, (kind, _) in objects.items() if kind == "view"} == {
        "v_anomaly_dashboard", "v_cssf_breach_summary", "v_monthly_trend", "v_nav_summary"}
    pipeline.load_funds(store, RawTables(spark, sf0001))
    n = store.read("dim_fund").count()
    assert n > 0
    lifecycle.create_all(store)
    assert store.read("dim_fund").count() == n
    lifecycle.reset_all(store)
    assert lifecycle.describe_objects(store).count() == 0
    lifecycle.create_all(store)
    assert store.read("dim_fund").count() == 0


def test_insert_new_adds_nothing_twice(spark, sf0001):
    store = _store(spark)
    store.create("dim_fund")
    dim = fund_ops.fund_master_load(RawTables(spark, sf0001).fund_records)
    store.insert_new("dim_fund", dim, ["fund_id"])
    store.insert_new("dim_fund", dim, ["fund_id"])
    assert store.read("dim_fund").count() == dim.count()


def test_end_to_end_run_is_repeatable(spark, sf0001):
    store = _store(spark)
    raw = RawTables(spark, sf0001)
    first = {r["check_name"]: r["observed"] for r in pipeline.run(store, raw, "2025-01-01 00:00:00").collect()}
    anomalies = store.read("fact_anomalies").count()
    second = {r["check_name"]: r["observed"] for r in pipeline.run(store, raw, "2025-01-02 00:00:00").collect()}
    assert first == second
    assert store.read("fact_anomalies").count() == anomalies
    assert store.read("fact_anomalies").groupBy(*KEY).count().filter("count > 1").count() == 0
    assert first["panel_rows"] == jobs.nav_panel_load(spark, sf0001).count()
    assert len(first) == 9


def test_feed_stream_stops_and_goes_on(spark, sf0001):
    raw = RawTables(spark, sf0001)
    dim = fund_ops.fund_master_load(raw.fund_records)
    root = os.path.join(tempfile.mkdtemp(prefix="stream-"), "state")
    updates = [feed_stream.update_alerts, feed_stream.update_panel, feed_stream.count_arrivals()]

    state = feed_stream.FeedState(spark, root)
    feed_stream.replay(raw.nav_prices, dim, state, updates, years=1)
    batch = panel_ops.nav_panel(raw.nav_prices, dim).select(*KEY, "record_id", "nav_value")
    assert 0 < feed_stream.streamed_panel(state).count() < batch.count()
    early = {(r["fund_id"], r["price_date"]) for r in state.alerts.read().collect()}
    assert early  # alerts are stored before later batches run

    state = feed_stream.FeedState(spark, root)
    feed_stream.replay(raw.nav_prices, dim, state, updates)
    streamed = feed_stream.streamed_panel(state).select(*KEY, "record_id", "nav_value")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert early <= {(r["fund_id"], r["price_date"]) for r in state.alerts.read().collect()}

    # Closed dates keep a number and no funds; the counts are those of the whole table.
    assert state.arrivals.read().filter("funds_on_time is not null").count() > 0
    valid = panel_ops.accepted_only(panel_ops.priced_records(raw.nav_prices), dim)
    on_time = F.expr("received_at < cast(price_date as timestamp_ntz) + interval 3 days")
    expected = valid.groupBy("price_date").agg(
        F.count_distinct(F.when(on_time, F.col("fund_id"))).alias("funds_on_time"),
        F.count_distinct(F.when(~on_time, F.col("record_id"))).alias("late_records"))
    assert sorted(map(tuple, feed_stream.feed_completeness(state).collect())) == sorted(map(tuple, expected.collect()))


def test_panel_is_stored_with_its_features_in_one_write(spark, sf0001):
    raw, found = RawTables(spark, sf0001), []
    for featured in (False, True):
        store = _store(spark)
        lifecycle.create_all(store)
        pipeline.load_funds(store, raw)
        pipeline.load_panel(store, raw, "2025-01-01 00:00:00", featured=featured)
        if not featured:
            pipeline.compute_features(store)
        found.append(store.rows("fact_nav_pricing"))
    apart, once = found
    assert once.count() > 0 and once.filter("drawdown is not null").count() > 0
    assert once.exceptAll(apart).isEmpty() and apart.exceptAll(once).isEmpty()
    writes = spark.read.parquet(f"{store.root}/_snapshots").filter("table_name = 'fact_nav_pricing'")
    assert writes.count() == 1


def test_rationale_runs_resume_and_never_redo(spark, sf0001):
    from navsentry.operators import scoring
    from navsentry.plans import rationales

    store = _store(spark)
    raw = RawTables(spark, sf0001)
    lifecycle.create_all(store)
    pipeline.load_funds(store, raw)
    pipeline.load_panel(store, raw, "2025-01-01 00:00:00")
    pipeline.compute_features(store)
    pipeline.detect_anomalies(store, scoring.DetectorParams(), "2025-01-01 00:00:00")

    def failing(prompts):
        return prompts.select("fund_id", "price_date", "prompt",
                              F.lit(None).cast("timestamp_ntz").alias("requested_at"),
                              F.lit(None).cast("string").alias("response_text"),
                              F.lit("timeout").alias("error_message"))

    def answering(prompts):
        return prompts.select("fund_id", "price_date", "prompt",
                              F.lit(None).cast("timestamp_ntz").alias("requested_at"),
                              F.lit('{"observation": "checked"}').alias("response_text"),
                              F.lit(None).cast("string").alias("error_message"))

    first = rationales.run_rationales(store, failing).collect()
    assert first and {r["status"] for r in first} == {"pending"}
    second = rationales.run_rationales(store, answering).collect()
    assert len(second) == len(first) and {r["status"] for r in second} == {"success"}
    assert {r["attempts_used"] for r in second} == {2}
    third = rationales.run_rationales(store, answering).collect()
    assert third == []
    assert store.read("rationale_attempts").count() == 2 * len(first)
    done = store.read("fact_anomalies").filter(F.col("llm_rationale").isNotNull()).count()
    assert done == len(first)


def test_feature_refresh_writes_only_changed_funds(spark):
    import datetime as dt

    from navsentry.operators import features, refresh

    start = dt.date(2024, 1, 1)
    rows = [(f, start + dt.timedelta(days=i), 100.0 + ((i * f) % 7), 0.001 * ((i + f) % 5),
             0.0005, "unchanged") for f in (1, 2, 3) for i in range(40)]
    schema = ("fund_id long, price_date date, nav_value double, daily_return double, "
              "benchmark_return double, action string")
    old = spark.createDataFrame(rows, schema)
    table = refresh.FeatureTable(spark, os.path.join(tempfile.mkdtemp(prefix="feat-"), "t"))
    table.write_full(old)
    changed_rows = [r if not (r[0] == 2 and r[1] == start + dt.timedelta(days=10))
                    else (2, r[1], 150.0, 0.05, 0.0005, "updated") for r in rows]
    merged = spark.createDataFrame(changed_rows, schema)
    assert table.refresh(merged) == 1
    stored = spark.read.parquet(f"{table.path}/rows").groupBy("fund_id").agg(F.count_distinct("v").alias("n"))
    assert {r["fund_id"]: r["n"] for r in stored.collect()} == {1: 1, 2: 2, 3: 1}
    # A version whose write was never completed is not read.
    spark.read.parquet(f"{table.path}/rows").drop("v").limit(5).write.parquet(f"{table.path}/rows/v=vhalf")
    expected = features.with_features(merged).select(*KEY, *features.FEATURES)
    got = table.read().select(*KEY, *features.FEATURES)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stored_jobs_equal_their_in_memory_results(spark, sf0001):
    pairs = [(jobs.stored_fund_master_load, jobs.fund_master_load),
             (jobs.stored_nav_panel_load, jobs.nav_panel_load),
             (jobs.stored_feature_computation, jobs.feature_computation),
             (jobs.stored_flagged_anomalies, jobs.flagged_anomalies)]
    for stored, in_memory in pairs:
        a, b = stored(spark, sf0001), in_memory(spark, sf0001)
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, stored.__name__


def test_a_new_session_finds_the_latest_snapshot(spark, sf0001):
    store = _store(spark)
    lifecycle.create_all(store)
    dim = fund_ops.fund_master_load(RawTables(spark, sf0001).fund_records)
    store.insert_new("dim_fund", dim, ["fund_id"])
    store.replace("dim_fund", store.read("dim_fund").filter("fund_type = 'Equity'"))
    equities = store.read("dim_fund").count()
    assert 0 < equities < dim.count()
    # Forget the catalog entry only, as a new session would, and register again.
    spark.sql(f"DROP VIEW IF EXISTS {store.name('v_anomaly_dashboard')}")
    spark.sql(f"DROP TABLE {store.name('dim_fund')}")
    again = TableStore(spark, store.database)
    again.create("dim_fund")
    assert again.read("dim_fund").count() == equities


def test_incremental_anomaly_refresh_equals_full_detection(spark, sf0001):
    refreshed = jobs.incremental_anomaly_refresh(spark, sf0001)
    full = jobs.flagged_anomalies(spark, sf0001)
    cols = ["fund_id", "price_date", "nav_value", "daily_return", "z_score", "isolation_score",
            "lof_score", "risk_score", "is_statistical_flag", "is_cssf_breach"]
    assert refreshed.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(refreshed.select(*cols)).count() == 0


def test_reporting_views_read_the_stored_tables(spark, sf0001):
    store = _store(spark)
    pipeline.run(store, RawTables(spark, sf0001), "2025-01-01 00:00:00")
    anomalies = store.read("fact_anomalies")
    dashboard = store.read("v_anomaly_dashboard")
    assert dashboard.count() == anomalies.count()
    breaches = store.read("v_cssf_breach_summary")
    assert breaches.agg(F.sum("breach_count")).first()[0] == anomalies.filter("is_cssf_breach").count()
    trend = store.read("v_monthly_trend")
    scored = store.read("fact_nav_pricing").filter("rolling_volatility IS NOT NULL").count()
    assert trend.agg(F.sum("scored_rows")).first()[0] == scored
    assert trend.agg(F.sum("anomalies")).first()[0] == anomalies.count()
    summary = store.read("v_nav_summary")
    assert summary.agg(F.sum("priced_days")).first()[0] == store.read("fact_nav_pricing").count()


def test_monthly_table_rewrites_only_touched_months(spark):
    store = TableStore(spark, f"t_{uuid.uuid4().hex[:10]}", monthly=("fact_nav_pricing",))
    store.create("fact_nav_pricing")
    rows = spark.sql("""
        SELECT id * 100 + m AS nav_id, id AS fund_id, add_months(DATE'2024-01-15', m) AS price_date, 1.0 AS nav_value, id + m AS record_id
        FROM range(5) CROSS JOIN (SELECT explode(sequence(0, 3)) AS m)""")
    for c in store.columns("fact_nav_pricing"):
        rows = rows if c in rows.columns else rows.withColumn(c, F.lit(None))
    assert store.rows("fact_nav_pricing").count() == 0
    store.replace("fact_nav_pricing", rows)
    before = set(store.folders("fact_nav_pricing"))
    assert len(before) == 4

    update = spark.createDataFrame([(2, "2024-02-15", 9.0), (99, "2024-03-15", 9.0)], "fund_id long, price_date string, nav_value double")
    store.update_columns("fact_nav_pricing", update.withColumn("price_date", F.col("price_date").cast("date")), KEY, ["nav_value"])
    after = set(store.folders("fact_nav_pricing"))
    assert {f[-6:] for f in before - after} == {"202402"} == {f[-6:] for f in after - before}
    stored = store.rows("fact_nav_pricing")
    assert stored.count() == 20 and [r.fund_id for r in stored.filter("nav_value = 9").collect()] == [2]
    assert stored.filter("record_id is null").count() == 0 and "record_id" not in store.columns("fact_nav_pricing")

    spark.sql(f"DROP TABLE {store.name('fact_nav_pricing')}")  # as in a later session
    store.create("fact_nav_pricing")
    assert store.read("fact_nav_pricing").filter("nav_value = 9").count() == 1
    store.append("fact_nav_pricing", rows.limit(1))
    assert store.read("fact_nav_pricing").count() == 21 and after < set(store.folders("fact_nav_pricing"))
    store.replace_months("fact_nav_pricing", rows.limit(0), {202401, 202402, 202403, 202404})
    assert store.read("fact_nav_pricing").count() == store.rows("fact_nav_pricing").count() == 0
