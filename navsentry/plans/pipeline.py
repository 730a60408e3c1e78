"""The end-to-end run: raw tables to scored anomalies with rationales, then validation.

Stages run in order and each writes its table before the next starts.
Every stage writes the table that its current input gives, so a run stopped by
an error, or a lost executor, is simply started again, and a run over corrected
funds, restated prices or late records leaves what a first run over them would.
Rationales and reviews of anomalies that are still flagged stay.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.operators import faults, features, funds, panel, rationale, scoring
from navsentry.operators.joins import by_fund, small_side
from navsentry.operators.reports import flag_counts
from navsentry.plans import lifecycle
from navsentry.plans.store import TableStore
from navsentry.plans.validation import ValidationLimits, validation_report
from navsentry.schemas import FACT_ANOMALIES, FLAG_COUNTS, FUND_REJECTIONS
from navsentry.sources.raw import RawTables

log = logging.getLogger("navsentry.pipeline")

KEY = ["fund_id", "price_date"]

# What people and models have added to an anomaly since it was found.
FINISHED_WORK = ["anomaly_cause", "llm_rationale", "llm_confidence", "reviewed", "created_at"]

# What flag counts and anomalies need of the scored rows.
SCORES_KEPT = ["nav_id", *[c for c in scoring.ANOMALY_COLUMNS if c not in FINISHED_WORK]]


class StageError(RuntimeError):
    """A stage failed; the tables of earlier stages stay written."""


@dataclass
class RunOptions:
    fault_seed: int = 99
    detectors: scoring.DetectorParams = field(default_factory=scoring.DetectorParams)
    limits: ValidationLimits = field(default_factory=ValidationLimits)


def load_funds(store: TableStore, raw: RawTables) -> None:
    """Fund dimension and rejected fund records, as the current records give them."""
    store.replace("dim_fund", funds.fund_master_load(raw.fund_records))
    store.create("fund_rejections", FUND_REJECTIONS)
    store.replace("fund_rejections", funds.fund_rejections(raw.fund_records))


def load_panel(store: TableStore, raw: RawTables, run_time,
               loaded: DataFrame | None = None, featured: bool = False) -> None:
    """Store the panel built from the feed (or an already built ``loaded`` panel).

    Fund-days stored before keep their ``created_at``.  With ``featured`` the panel is stored with its features, as
    ``compute_features`` would leave it, but written once.
    """
    built = loaded if loaded is not None else panel.nav_panel(raw.nav_prices, store.read("dim_fund"))
    rows = built.withColumns({
        "rolling_volatility": F.lit(None).cast("double"),
        "tracking_error": F.lit(None).cast("double"),
        "drawdown": F.lit(None).cast("double"),
        "return_7d_avg": F.lit(None).cast("double"),
        "created_at": F.lit(run_time).cast("timestamp_ntz"),
    })
    if featured:
        rows = features.with_features(by_fund(rows))
    store.replace_carrying("fact_nav_pricing", rows, KEY, ["created_at"])


def inject_faults(store: TableStore, raw: RawTables, seed: int, loaded: DataFrame | None = None) -> int:
    """Label the stored panel with the plan's faults, from the feed's own values.

    ``loaded`` is the panel as ``load_panel`` stored it, if the caller has it; else it is built from the feed.

    Injection is computed from the loaded (unlabelled) values, so running it
    again writes the same labels instead of shocking a price twice.  Returns
    the number of plan entries skipped for a missing row.
    """
    clean = loaded if loaded is not None else store.materialize(panel.nav_panel(raw.nav_prices, store.read("dim_fund")))
    dated = store.materialize(faults.plan_dates(raw.fault_plan, faults.eligible_dates(clean), seed))
    labelled = faults.inject_dated(clean, dated)
    store.update_columns("fact_nav_pricing", labelled.select(
        *KEY, "nav_value", "daily_return", "is_injected_anomaly", "anomaly_type"),
        KEY, ["nav_value", "daily_return", "is_injected_anomaly", "anomaly_type"])
    skipped = faults.skipped_entries(clean, dated).count()
    log.info("fault plan entries skipped for a missing row: %d", skipped)
    return skipped


def compute_features(store: TableStore) -> None:
    """Write the four rolling features onto the stored panel.

    The features are a function of the panel's own rows, so the new snapshot
    is the panel with its feature columns recomputed in one windowed pass;
    every other column is carried through unchanged and no key join is needed.
    """
    store.replace("fact_nav_pricing", features.with_features(by_fund(store.rows("fact_nav_pricing"))))


def detect_anomalies(store: TableStore, params: scoring.DetectorParams, run_time) -> None:
    """Score the stored panel and make the flagged rows the anomaly table."""
    dim = store.read("dim_fund")
    rows = scoring.scoring_input(by_fund(store.read("fact_nav_pricing")), dim)
    scored = store.materialize(scoring.score(rows, params).select(*SCORES_KEPT))
    # Per-fund counts grow with the number of funds, so they go to a table;
    # only the total row reaches the log.
    store.create("flag_counts", FLAG_COUNTS)
    store.replace("flag_counts", flag_counts(scored, params.z_threshold)
                    .filter(F.col("fund_id").isNotNull()))
    total = scored.agg(F.count(F.lit(1)).alias("scored"),
                       F.count_if(F.col("is_statistical_flag") | F.col("is_cssf_breach"))
                       .alias("flagged")).first()
    log.info("flagged rows: %s of %s scored", total["flagged"], total["scored"])
    store.replace_carrying("fact_anomalies", anomaly_rows(scored, run_time), KEY, FINISHED_WORK)


def anomaly_rows(scored: DataFrame, run_time) -> DataFrame:
    """The flagged rows in the shape of the anomaly table."""
    return scoring.flagged_anomalies(scored).withColumns({
        "anomaly_id": F.col("nav_id"),
        "llm_confidence": F.lit(None).cast("string"),
        "created_at": F.lit(run_time).cast("timestamp_ntz"),
    }).select(*FACT_ANOMALIES.fieldNames())


def apply_rationales(store: TableStore, outcomes: DataFrame) -> None:
    """Write finished rationales onto anomaly rows that have none; pending rows stay queued."""
    finished = outcomes.filter(F.col("status") != "pending")
    open_rows = store.read("fact_anomalies").filter(F.col("llm_rationale").isNull()).select(*KEY)
    store.update_columns("fact_anomalies",
                         finished.join(open_rows, KEY, "left_semi")
                         .select(*KEY, "llm_rationale", "llm_confidence"),
                         KEY, ["llm_rationale", "llm_confidence"])


def validate(store: TableStore, limits: ValidationLimits) -> DataFrame:
    return validation_report(store.read("dim_fund"), store.read("fact_nav_pricing"),
                             store.read("fact_anomalies"), limits)


def run(store: TableStore, raw: RawTables, run_time, options: RunOptions = RunOptions(),
        responses: DataFrame | None = None) -> DataFrame:
    """Run every stage in order and return the validation report.

    ``responses`` are model answers for the anomalies (the stored
    ``model_responses`` table by default), resolved with ``rationale_apply``.
    A failing stage raises ``StageError`` naming it.
    """
    @cache
    def built() -> DataFrame:
        return store.materialize(panel.nav_panel(raw.nav_prices, store.read("dim_fund")))

    stages = [
        ("table_lifecycle", lambda: lifecycle.create_all(store)),
        ("fund_master_load", lambda: load_funds(store, raw)),
        ("nav_panel_load", lambda: load_panel(store, raw, run_time, built())),
        ("fault_injection", lambda: inject_faults(store, raw, options.fault_seed, built())),
        ("feature_computation", lambda: compute_features(store)),
        ("anomaly_detection", lambda: detect_anomalies(store, options.detectors, run_time)),
        ("rationale_apply", lambda: apply_rationales(
            store, rationale.rationale_apply(responses if responses is not None
                                             else raw.model_responses))),
    ]
    for name, stage in stages:
        log.info("stage %s", name)
        try:
            stage()
        except Exception as exc:
            raise StageError(f"stage {name} failed: {exc}") from exc
    return validate(store, options.limits)


def refresh_anomalies(store: TableStore, merged_panel: DataFrame, funds_dim: DataFrame,
                      params: scoring.DetectorParams, run_time, action: str = "action") -> int:
    """Rescore only funds whose panel rows changed and merge their anomalies.

    ``merged_panel`` is the full panel after a merge, with an ``action``
    column per row.  Every statistic and model is fitted per fund (and the
    forest is seeded by fund), so rescoring a changed fund alone gives what a
    full run would; other funds keep their stored anomaly rows untouched, and
    rows still flagged keep their rationale and review.
    Returns the number of funds rescored.
    """
    changed = store.materialize(merged_panel.filter(F.col(action) != "unchanged")
                                .select("fund_id").distinct())
    n_changed = changed.count()
    if n_changed == 0:
        return 0
    rows = scoring.scoring_input(
        features.with_features(by_fund(merged_panel.join(changed, "fund_id", "left_semi"))),
        funds_dim)
    rescored = anomaly_rows(scoring.score(rows, params), run_time)
    kept = store.read("fact_anomalies").join(small_side(changed), "fund_id", "left_anti")
    store.replace_carrying("fact_anomalies", kept.unionByName(rescored), KEY, FINISHED_WORK)
    return n_changed
