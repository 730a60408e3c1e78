"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each builds a lazy
plan over the raw parquet tables in ``data_dir``; the caller decides whether
to collect, write or explain it.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navsentry import schemas
from navsentry.operators import (
    calendar, error_screens, faults, features, fitted, outliers, panel, quality, quota, rationale, rationale_review, refresh,
    reports, scoring, valuation,
)
from navsentry.operators.joins import by_fund
from navsentry.plans import daily_update, lifecycle, pipeline, validation
from navsentry.plans import rationales as rationale_runs
from navsentry.plans.store import TableStore
from navsentry.session import checkpoint_dir, tables_root
from navsentry.sources.raw import RawTables
from navsentry.streaming import feed as feed_stream
from navsentry.workload import Workload

KEY = ["fund_id", "price_date"]


def fund_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fund dimension from raw fund records."""
    return Workload(spark, data_dir).funds


def nav_panel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily NAV panel from the raw feed."""
    return Workload(spark, data_dir).panel.select(*panel.PANEL_COLUMNS)


def nav_fund_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with their fund's threshold and type."""
    w = Workload(spark, data_dir)
    return features.nav_fund_join(w.panel, w.funds).select(
        *KEY, "nav_value", "daily_return", "benchmark_return", "market_regime",
        "cssf_threshold", "fund_type")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row sample deviation of daily returns per panel row."""
    return features.rolling_volatility(Workload(spark, data_dir).panel).select(*KEY, "rolling_volatility")


def tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row sample deviation of active returns per panel row."""
    return features.tracking_error(Workload(spark, data_dir).panel).select(*KEY, "tracking_error")


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance below the 60-row NAV peak per panel row."""
    return features.drawdown(Workload(spark, data_dir).panel).select(*KEY, "drawdown")


def return_7d_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-row mean daily return per panel row."""
    return features.return_avg(Workload(spark, data_dir).panel).select(*KEY, "return_7d_avg")


def feature_computation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four features per panel row, hidden during warm-up."""
    return Workload(spark, data_dir).featured.select(*KEY, *features.FEATURES)


def scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the detectors score."""
    return Workload(spark, data_dir).scoring_rows


def z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fund z-score of each scored return."""
    return scoring.with_z_score(Workload(spark, data_dir).scoring_rows).select(*KEY, "z_score")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fund standardised detector features."""
    return scoring.with_standardized(Workload(spark, data_dir).scoring_rows).select(
        *KEY, *outliers.STANDARDIZED)


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fund isolation forest score of each scored row."""
    w = Workload(spark, data_dir)
    std = scoring.with_standardized(w.scoring_rows).select(*KEY, *outliers.STANDARDIZED)
    return scoring.with_model_scores(std, w.params, density=False).select(*KEY, "raw_if")


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fund local outlier factor of each scored row."""
    w = Workload(spark, data_dir)
    std = scoring.with_standardized(w.scoring_rows).select(*KEY, *outliers.STANDARDIZED)
    return scoring.with_model_scores(std, w.params, forest=False).select(*KEY, "raw_lof")


def _raw_scores(w: Workload) -> DataFrame:
    std = scoring.with_standardized(w.scoring_rows).select(*KEY, *outliers.STANDARDIZED)
    return scoring.with_model_scores(std, w.params)


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model scores rescaled to 0..1 per fund."""
    return _raw_scores(Workload(spark, data_dir)).select(
        *KEY, "raw_if", "raw_lof", "isolation_score", "lof_score")


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's worst 3% under each model."""
    return _raw_scores(Workload(spark, data_dir)).select(
        *KEY, "raw_if", "raw_lof", "iso_flag", "lof_flag")


def materiality_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold breach and excess of each scored return."""
    return scoring.with_materiality(Workload(spark, data_dir).scoring_rows).select(
        *KEY, "daily_return", "cssf_threshold", "is_cssf_breach", "breach_magnitude")


def statistical_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three detectors' flags and their disjunction."""
    return Workload(spark, data_dir).scored.select(
        *KEY, "z_score", "z_flag", "iso_flag", "lof_flag", "is_statistical_flag")


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 risk score with its four components."""
    return Workload(spark, data_dir).scored.select(
        *KEY, "iso_points", "lof_points", "z_points", "materiality_points", "risk_score")


def flagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged by any detector or breaching, in the anomaly table's shape."""
    return Workload(spark, data_dir).anomalies.select(*scoring.ANOMALY_COLUMNS)


def breach_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaching fund-days, their excess and how unusual they were for the fund."""
    return scoring.breach_screen(Workload(spark, data_dir).scoring_rows)


def market_explained_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaching fund-days split into what the benchmark explains and the rest."""
    return error_screens.market_explained_breaches(Workload(spark, data_dir).scoring_rows)


DEFAULT_SPLIT = "2024-06-30"


def new_price_scoring(spark: SparkSession, data_dir: str, split_date=DEFAULT_SPLIT) -> DataFrame:
    """Later prices scored by detectors that were fitted and stored on prices up to ``split_date``."""
    w = Workload(spark, data_dir)
    store = job_store(spark, "new_price_scoring", data_dir)
    rows = store.materialize(w.scoring_rows.select(*KEY, *scoring.DETECTOR_FEATURES, "cssf_threshold"))
    split = F.lit(split_date).cast("date")
    store.create("detector_models", schemas.DETECTOR_MODELS)
    store.replace("detector_models", fitted.fit_detectors(rows.filter(F.col("price_date") <= split), w.params))
    scored = fitted.score_new_rows(rows.filter(F.col("price_date") > split), store.read("detector_models"), w.params)
    return scored.select(*KEY, "z_score", "raw_if", "raw_lof", "iso_flag", "lof_flag", "is_statistical_flag", "is_cssf_breach")


# ---------------------------------------------------------------------------
# Stored tables: each job that writes keeps its tables in its own database
# under the shared checkpoint folder, so jobs never overwrite each other's
# tables and a rerun on the same inputs is idempotent.
# ---------------------------------------------------------------------------

def job_store(spark: SparkSession, job: str, data_dir: str, **options) -> "TableStore":
    """The table store of one job on one input folder."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return TableStore(spark, f"navsentry_{job}_{digest}", **options)


def _run_time():
    return datetime.now(timezone.utc).replace(tzinfo=None)


def stored_fund_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fund dimension and rejections into stored tables; return the dimension."""
    store = job_store(spark, "fund_master_load", data_dir)
    lifecycle.create_all(store)
    pipeline.load_funds(store, RawTables(spark, data_dir))
    return store.read("dim_fund")


def stored_nav_panel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel into its stored table (quarantining rejected records) and return it."""
    store = job_store(spark, "nav_panel_load", data_dir)
    raw = RawTables(spark, data_dir)
    lifecycle.create_all(store)
    pipeline.load_funds(store, raw)
    dim = store.read("dim_fund")
    built = store.materialize(panel.nav_panel(raw.nav_prices, dim))
    pipeline.load_panel(store, raw, _run_time(), loaded=built)
    store.create("feed_rejections", schemas.FEED_REJECTIONS)
    store.replace("feed_rejections", panel.feed_rejections(raw.nav_prices, dim))
    return store.rows("fact_nav_pricing").select(*panel.PANEL_COLUMNS)


def keys_and_defaults(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    """Surrogate id and declared defaults of every panel row."""
    when = run_time if run_time is not None else _run_time()
    return panel.keys_and_defaults(Workload(spark, data_dir).panel, when)


def business_calendar(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Weekdays of a range, by default the feed's first to last price date."""
    if start is None or end is None:
        lo, hi = calendar.feed_date_range(RawTables(spark, data_dir).nav_prices)
        start = lo if start is None else start
        end = hi if end is None else end
    return calendar.business_calendar(spark, start, end)


def _feed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.feed_calendar(RawTables(spark, data_dir).nav_prices)


def fund_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted fund with every business day of the feed's range."""
    w = Workload(spark, data_dir)
    lo, hi = calendar.feed_date_range(w.raw.nav_prices)
    return calendar.fund_date_grid(w.funds, lo, hi, w.panel)


def missing_price_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpriced weekdays inside each fund's priced life."""
    return calendar.missing_price_dates(Workload(spark, data_dir).panel)


def regime_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline regime of every panel row."""
    w = Workload(spark, data_dir)
    return calendar.regime_tagging(w.panel, w.raw.regime_segments, _feed_calendar(spark, data_dir))


def regime_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows whose delivered regime disagrees with the timeline."""
    w = Workload(spark, data_dir)
    return calendar.regime_mismatch(w.panel, w.raw.regime_segments, _feed_calendar(spark, data_dir))


def nav_compounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """NAV path rebuilt from opening NAV and stored returns."""
    w = Workload(spark, data_dir)
    return valuation.nav_compounding(w.panel, w.funds).select(*KEY, "nav_rebuilt")


def valuation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt NAVs as stored valuation rows."""
    w = Workload(spark, data_dir)
    return valuation.valuation_rows(valuation.nav_compounding(w.panel, w.funds))


def nav_return_consistency(spark: SparkSession, data_dir: str, eps: float = 1e-6) -> DataFrame:
    """Rows whose stored return disagrees with the NAV move."""
    return valuation.nav_return_consistency(Workload(spark, data_dir).panel, eps)


def eligible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which faults may be planted."""
    return faults.eligible_dates(Workload(spark, data_dir).panel)


def plan_dates(spark: SparkSession, data_dir: str, seed: int = 99) -> DataFrame:
    """Seeded planting date of every valid fault plan entry."""
    w = Workload(spark, data_dir)
    return faults.plan_dates(w.raw.fault_plan, faults.eligible_dates(w.panel), seed)


def fault_injection(spark: SparkSession, data_dir: str, seed: int = 99) -> DataFrame:
    """Load the panel, plant the plan's faults into the stored panel, return it."""
    store = job_store(spark, "fault_injection", data_dir)
    raw = RawTables(spark, data_dir)
    lifecycle.create_all(store)
    pipeline.load_funds(store, raw)
    built = store.materialize(panel.nav_panel(raw.nav_prices, store.read("dim_fund")))
    pipeline.load_panel(store, raw, _run_time(), built)
    pipeline.inject_faults(store, raw, seed, built)
    return store.read("fact_nav_pricing").select(
        *KEY, "nav_value", "daily_return", "is_injected_anomaly", "anomaly_type")


def stored_feature_computation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four features onto the stored panel and return them."""
    store = job_store(spark, "feature_computation", data_dir)
    raw = RawTables(spark, data_dir)
    lifecycle.create_all(store)
    pipeline.load_funds(store, raw)
    pipeline.load_panel(store, raw, _run_time(), featured=True)
    return store.read("fact_nav_pricing").select(*KEY, *features.FEATURES)


def anomaly_detection(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Score the stored panel, store the flagged rows and return the anomaly table."""
    store = store or job_store(spark, "anomaly_detection", data_dir)
    raw = RawTables(spark, data_dir)
    lifecycle.create_all(store)
    pipeline.load_funds(store, raw)
    pipeline.load_panel(store, raw, _run_time(), featured=True)
    pipeline.detect_anomalies(store, scoring.DetectorParams(), _run_time())
    return store.read("fact_anomalies").select("anomaly_id", *scoring.ANOMALY_COLUMNS)


def stored_flagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert flagged rows into the anomaly table (skipping stored ones) and return them."""
    return anomaly_detection(spark, data_dir).select(*scoring.ANOMALY_COLUMNS)


def escalation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches with risk of at least 60 and no rationale, highest risk first."""
    w = Workload(spark, data_dir)
    return rationale.escalation_queue(w.anomalies, w.funds)


def asof_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row context of each fund-day a rationale was requested for."""
    w = Workload(spark, data_dir)
    return rationale.asof_context(w.panel, w.raw.model_responses)


def _prompts(w: Workload) -> tuple[DataFrame, DataFrame]:
    queue = rationale.escalation_queue(w.anomalies, w.funds)
    context = rationale.asof_context(w.panel, queue)
    return queue, rationale.prompt_build(queue, context)


def prompt_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request text of every queued anomaly."""
    return _prompts(Workload(spark, data_dir))[1]


def batch_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompts of the queue answered by replaying the stored model responses."""
    w = Workload(spark, data_dir)
    return rationale.replayed_completions(_prompts(w)[1], w.raw.model_responses)


def rationale_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies into stored tables, then run rationales for the escalation queue.

    Answers are the stored model responses played back; a rerun resumes with
    the anomalies still pending and never asks again for finished ones.
    """
    store = job_store(spark, "rationale_generation", data_dir)
    raw = RawTables(spark, data_dir)
    lifecycle.create_all(store)
    pipeline.load_funds(store, raw)
    pipeline.load_panel(store, raw, _run_time(), featured=True)
    pipeline.detect_anomalies(store, scoring.DetectorParams(), _run_time())
    return rationale_runs.run_rationales(store, rationale_runs.replay_answerer(raw.model_responses, store))


def response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored response classified and parsed."""
    parsed = rationale.response_parse(RawTables(spark, data_dir).model_responses)
    return parsed.select("response_id", *KEY, "attempt", "status", "llm_rationale",
                         "llm_confidence")


def response_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid-JSON responses as trimmed ASCII-safe text."""
    return rationale.response_fallback(
        rationale.response_parse(RawTables(spark, data_dir).model_responses))


def rationale_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies, write the resolved rationales onto them, and return every resolution."""
    store = job_store(spark, "rationale_apply", data_dir)
    raw = RawTables(spark, data_dir)
    lifecycle.create_all(store)
    pipeline.load_funds(store, raw)
    pipeline.load_panel(store, raw, _run_time(), featured=True)
    pipeline.detect_anomalies(store, scoring.DetectorParams(), _run_time())
    applied = store.materialize(rationale.rationale_apply(raw.model_responses))
    pipeline.apply_rationales(store, applied)
    return applied.select(*KEY, "llm_rationale", "llm_confidence", "status", "attempts_used")


def rationale_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, date and threshold that each finished rationale states, checked against the data."""
    w = Workload(spark, data_dir)
    return rationale_review.rationale_fact_check(rationale.deciding_answers(w.raw.model_responses), w.panel, w.funds)


def anomaly_cause_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies, write the cause that each finished rationale names onto them, and return all causes."""
    store = job_store(spark, "anomaly_cause_tagging", data_dir)
    anomaly_detection(spark, data_dir, store)
    answers = rationale.deciding_answers(RawTables(spark, data_dir).model_responses)
    tagged = store.materialize(rationale_review.anomaly_cause_tagging(answers))
    store.update_columns("fact_anomalies", tagged.filter("anomaly_cause is not null"), KEY, ["anomaly_cause"])
    return tagged


def rationale_run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and minute at which each queued anomaly's model request is sent."""
    return quota.rationale_run_schedule(escalation_queue(spark, data_dir))


def response_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies whose attempts all failed."""
    return rationale.response_retry_queue(
        rationale.rationale_apply(RawTables(spark, data_dir).model_responses))


def rationale_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of a rationale run."""
    return rationale.rationale_run_stats(
        rationale.rationale_apply(RawTables(spark, data_dir).model_responses))


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored, breaching, extreme-z and flagged rows per fund and in total."""
    return reports.flag_counts(Workload(spark, data_dir).scored)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of a run."""
    return reports.headline_kpis(Workload(spark, data_dir).scored)


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund, agreement of the three statistical detectors."""
    return reports.detector_agreement(Workload(spark, data_dir).scored)


def regime_breach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rates by timeline regime and fund class."""
    w = Workload(spark, data_dir)
    days = calendar.regime_days(w.raw.regime_segments, _feed_calendar(spark, data_dir)).select(
        "price_date", "market_regime")
    rows = scoring.with_materiality(w.scoring_rows).drop("market_regime") \
        .join(F.broadcast(days), "price_date", "left")
    return reports.regime_breach_rates(rows)


def v_cssf_breach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund breach counts, sizes and risk."""
    w = Workload(spark, data_dir)
    return reports.breach_summary(w.anomalies, w.funds)


def v_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scored rows, breaches, anomalies and risk per fund class."""
    return reports.monthly_trend(Workload(spark, data_dir).scored)


def v_nav_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund span, latest NAV, mean return and volatility, worst drawdown."""
    w = Workload(spark, data_dir)
    return reports.nav_summary(w.featured, w.funds)


def _labelled(w: Workload, seed: int = 99) -> DataFrame:
    return faults.fault_injection(w.panel, w.raw.fault_plan, seed)


def v_anomaly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies of the fault-labelled panel with fund, label and rationale."""
    w = Workload(spark, data_dir)
    labelled = _labelled(w)
    scored = scoring.score(scoring.scoring_input(features.with_features(labelled), w.funds),
                           w.params)
    outcomes = rationale.rationale_apply(w.raw.model_responses)
    return reports.anomaly_dashboard(scoring.flagged_anomalies(scored), labelled, w.funds, outcomes)


def detector_recall(spark: SparkSession, data_dir: str, seed: int = 99) -> DataFrame:
    """How many planted faults of each type every detector catches, on the labelled panel."""
    w = Workload(spark, data_dir)
    labelled = features.with_features(by_fund(_labelled(w, seed)))
    rows = scoring.scoring_input(labelled, w.funds, extra=["is_injected_anomaly", "anomaly_type"])
    return reports.detector_recall(scoring.score(rows, w.params))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate return percentiles per fund class and regime."""
    w = Workload(spark, data_dir)
    return reports.return_quantiles_approx(w.panel, w.funds)


def distinct_funds_priced_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct funds priced per date."""
    return reports.distinct_funds_priced_approx(RawTables(spark, data_dir).nav_prices)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight checks on the scored panel with rationales applied.

    Only the count of injected rows comes from the fault-labelled panel.
    """
    w = Workload(spark, data_dir)
    labels = _labelled(w).filter("is_injected_anomaly").select(*KEY, F.lit(True).alias("_injected"))
    priced = features.with_features(w.panel)
    labelled = priced.join(labels, KEY, "left").withColumn("is_injected_anomaly", F.col("_injected"))
    scored = scoring.score(scoring.scoring_input(priced, w.funds), w.params)
    outcomes = rationale.rationale_apply(w.raw.model_responses).filter(
        F.col("status") != "pending").select(*KEY, F.col("llm_rationale").alias("_r"))
    anomalies = (scoring.flagged_anomalies(scored).drop("llm_rationale")
                 .join(outcomes, KEY, "left").withColumnRenamed("_r", "llm_rationale"))
    return validation.validation_report(w.funds, labelled, anomalies)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage from raw tables to rationales, then the validation report."""
    store = job_store(spark, "end_to_end_run", data_dir)
    report = pipeline.run(store, RawTables(spark, data_dir), _run_time())
    return report


def table_lifecycle(spark: SparkSession, data_dir: str, reset_first: bool = False) -> DataFrame:
    """Create the tables and views if absent, load the funds and their prices, and list what is there."""
    store, raw = job_store(spark, "table_lifecycle", data_dir), RawTables(spark, data_dir)
    objects = lifecycle.table_lifecycle(store, reset_first)
    pipeline.load_funds(store, raw)
    pipeline.load_panel(store, raw, _run_time())
    return objects


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null, length and reference violations in the raw tables."""
    raw = RawTables(spark, data_dir)
    return quality.constraint_violations(raw.fund_records, raw.nav_prices)


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected fund and price records with every reason."""
    w = Workload(spark, data_dir)
    return quality.load_quarantine(w.raw.fund_records, w.raw.nav_prices, w.funds)


def feed_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-deliveries and restatements per fund."""
    return quality.feed_duplicate_report(RawTables(spark, data_dir).nav_prices)


def late_price_report(spark: SparkSession, data_dir: str, lag_days: float = 2.0) -> DataFrame:
    """Late records and longest delay per fund and month."""
    return quality.late_price_report(RawTables(spark, data_dir).nav_prices, lag_days)


def nav_error_materiality(spark: SparkSession, data_dir: str) -> DataFrame:
    """First against final NAV of restated fund-days."""
    w = Workload(spark, data_dir)
    return quality.nav_error_materiality(w.raw.nav_prices, w.funds)


DEFAULT_CUTOFF = "2024-07-01 00:00:00"
DEFAULT_AS_OF = "2023-12-31 23:59:59.999999"


def _cutoff(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def panel_as_of_receipt(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The panel as known at ``as_of``."""
    w = Workload(spark, data_dir)
    known = w.raw.nav_prices.filter(F.col("received_at") <= _cutoff(as_of))
    return panel.nav_panel(known, w.funds).select(
        *KEY, "record_id", "nav_value", "daily_return", "benchmark_return", "received_at")


def nav_restatement_upsert(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Merge records received from ``cutoff`` on into the panel stored before it, as a new snapshot."""
    w = Workload(spark, data_dir)
    feed = w.raw.nav_prices
    old = panel.nav_panel(feed.filter(F.col("received_at") < _cutoff(cutoff)), w.funds)
    batch = feed.filter(F.col("received_at") >= _cutoff(cutoff))
    store = job_store(spark, "nav_restatement_upsert", data_dir)
    lifecycle.create_all(store)
    pipeline.load_panel(store, w.raw, _run_time(), loaded=old)
    merged = store.materialize(panel.merge_into_panel(old, batch, w.funds))
    pipeline.load_panel(store, w.raw, _run_time(), loaded=merged)
    return merged.select(*KEY, "record_id", "nav_value", "daily_return", "received_at", "action")


def incremental_feature_refresh(spark: SparkSession, data_dir: str,
                                cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Features stored before ``cutoff``, refreshed for the funds later records change."""
    w = Workload(spark, data_dir)
    root = f"{tables_root(spark)}/incremental_{uuid.uuid4().hex}"
    feed = w.raw.nav_prices
    checkpoint_dir(spark)
    old = panel.nav_panel(feed.filter(F.col("received_at") < _cutoff(cutoff)), w.funds).checkpoint()
    table = refresh.FeatureTable(spark, root)
    table.write_full(old)
    merged = panel.merge_into_panel(old, feed.filter(F.col("received_at") >= _cutoff(cutoff)),
                                    w.funds).checkpoint()
    table.refresh(merged)
    return table.read().select(*KEY, *features.FEATURES)


def incremental_anomaly_refresh(spark: SparkSession, data_dir: str,
                                cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Anomalies detected before ``cutoff``, refreshed for the funds later records change.

    Equals a full detection over the whole panel, while only changed funds are rescored.
    """
    w = Workload(spark, data_dir)
    store = TableStore(spark, f"navsentry_refresh_{uuid.uuid4().hex[:12]}")
    store.create("fact_anomalies")
    feed = w.raw.nav_prices
    old = store.materialize(
        panel.nav_panel(feed.filter(F.col("received_at") < _cutoff(cutoff)), w.funds))
    old_rows = scoring.scoring_input(features.with_features(by_fund(old)), w.funds)
    old_anomalies = scoring.flagged_anomalies(scoring.score(old_rows, w.params)).withColumns({
        "anomaly_id": F.col("nav_id"), "llm_confidence": F.lit(None).cast("string"),
        "created_at": F.lit(_run_time()).cast("timestamp_ntz")})
    store.insert_new("fact_anomalies", old_anomalies, KEY)
    merged = store.materialize(panel.merge_into_panel(
        old, feed.filter(F.col("received_at") >= _cutoff(cutoff)), w.funds))
    pipeline.refresh_anomalies(store, merged, w.funds, w.params, _run_time())
    return store.read("fact_anomalies").select(*scoring.ANOMALY_COLUMNS)


def _by_receipt(feed: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """The records received before ``cutoff``, and all others."""
    early = F.coalesce(F.col("received_at") < _cutoff(cutoff), F.lit(False))
    return feed.filter(early), feed.filter(~early)


def monthly_panel_update(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Bring records received from ``cutoff`` on into the panel stored by month; what changed in each month."""
    raw = RawTables(spark, data_dir)
    store = job_store(spark, "monthly_panel_update", data_dir, monthly=daily_update.MONTHLY)
    lifecycle.create_all(store)
    pipeline.load_funds(store, raw)
    early, late = _by_receipt(raw.nav_prices, cutoff)
    pipeline.load_panel(store, raw, _run_time(), loaded=panel.nav_panel(early, store.read("dim_fund")))
    return daily_update.merge_months(store, daily_update.winning_prices(store, late, _run_time()))


def daily_update_run(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Store all tables for the records received before ``cutoff``, bring in all others, and list what became of each anomaly."""
    raw = RawTables(spark, data_dir)
    store = job_store(spark, "daily_update_run", data_dir, monthly=daily_update.MONTHLY)
    outcomes = daily_update.resolved(raw.model_responses, store)
    early, late = _by_receipt(raw.nav_prices, cutoff)
    daily_update.first_run(store, raw, early, outcomes, _run_time())
    return daily_update.update(store, raw, late, outcomes, _run_time())


def _replay_feed(spark: SparkSession, data_dir: str, job: str,
                 updates: list[feed_stream.Update]) -> feed_stream.FeedState:
    """Stream the feed table; equal inputs share their state, so a stopped job goes on where it was."""
    w = Workload(spark, data_dir)
    checkpoint_dir(spark)
    funds = w.funds.checkpoint(eager=True)
    content = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
               for df in (w.raw.nav_prices, funds)]
    digest = hashlib.sha1(repr((os.path.abspath(data_dir), content)).encode()).hexdigest()[:16]
    state = feed_stream.FeedState(spark, f"{tables_root(spark)}/{job}_{digest}")
    feed_stream.replay(w.raw.nav_prices, funds, state, updates)
    return state


def nav_feed_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel kept current from the feed read as a stream."""
    state = _replay_feed(spark, data_dir, "feed_upsert", [feed_stream.update_panel])
    return feed_stream.streamed_panel(state).select(
        *KEY, "nav_value", "daily_return", "benchmark_return", "total_net_assets",
        "shares_outstanding", "market_regime", "received_at")


def daily_feed_completeness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds priced on time and late records per date, from the feed as a stream."""
    return feed_stream.feed_completeness(
        _replay_feed(spark, data_dir, "feed_completeness", [feed_stream.count_arrivals()]))


def stream_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First breach alert per fund-day from the feed as a stream, and whether it still breaches."""
    return feed_stream.breach_alerts(_replay_feed(
        spark, data_dir, "breach_alerts", [feed_stream.update_alerts, feed_stream.update_panel]))
