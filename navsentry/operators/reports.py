"""Summaries of scored rows and anomalies: counts, KPIs and the reporting views.

All are grouped aggregates with partial (map-side) aggregation; grouping
keys are funds, months, classes or regimes, never single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.operators.joins import small_side
from navsentry.operators.rationale import ESCALATION_RISK


def _flagged() -> F.Column:
    return F.col("is_statistical_flag") | F.col("is_cssf_breach")


def _z_extreme(z_threshold: float = 3.0) -> F.Column:
    return F.coalesce(F.abs("z_score") > z_threshold, F.lit(False))


def flag_counts(scored: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Scored, breaching, extreme-z and flagged rows per fund, plus a total row (fund NULL)."""
    return (scored.rollup("fund_id").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if("is_cssf_breach").alias("breach_rows"),
        F.count_if(_z_extreme(z_threshold)).alias("z_rows"),
        F.count_if(_flagged()).alias("flagged_rows"))
        .select("fund_id", *[F.col(c).cast("long").alias(c)
                             for c in ["scored_rows", "breach_rows", "z_rows", "flagged_rows"]]))


def headline_kpis(scored: DataFrame, min_risk: float = ESCALATION_RISK) -> DataFrame:
    """One row: prices scored, funds, breaches, anomalies, escalations and their mean risk.

    Escalations are counted before any rationale exists: flagged breaches with
    risk of at least ``min_risk``.
    """
    escalated = _flagged() & F.col("is_cssf_breach") & (F.col("risk_score") >= min_risk)
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("prices_scored"),
        F.count_distinct("fund_id").cast("long").alias("funds"),
        F.count_if("is_cssf_breach").cast("long").alias("breaches"),
        F.count_if(_flagged()).cast("long").alias("anomalies"),
        F.count_if(escalated).cast("long").alias("escalations"),
        F.avg(F.when(escalated, F.col("risk_score"))).alias("mean_escalated_risk"),
    )


def detector_agreement(scored: DataFrame) -> DataFrame:
    """Per fund, how many rows one, two or all three statistical detectors flag."""
    votes = (F.col("z_flag").cast("int") + F.col("iso_flag").cast("int")
             + F.col("lof_flag").cast("int"))
    z_only = F.col("z_flag") & ~F.col("iso_flag") & ~F.col("lof_flag")
    return scored.withColumn("_votes", votes).groupBy("fund_id").agg(
        F.count(F.lit(1)).cast("long").alias("scored_rows"),
        F.count_if(F.col("_votes") == 1).cast("long").alias("one_vote"),
        F.count_if(F.col("_votes") == 2).cast("long").alias("two_votes"),
        F.count_if(F.col("_votes") == 3).cast("long").alias("three_votes"),
        F.count_if(z_only).cast("long").alias("z_only"),
    )


def regime_breach_rates(scored_with_regime: DataFrame) -> DataFrame:
    """Breach counts and rates by timeline regime and fund class (NULL regime is a group)."""
    return (scored_with_regime.groupBy("market_regime", "fund_type").agg(
        F.count(F.lit(1)).cast("long").alias("scored_rows"),
        F.count_if("is_cssf_breach").cast("long").alias("breaches"))
        .withColumn("breach_rate", F.col("breaches") / F.col("scored_rows")))


def breach_summary(anomalies: DataFrame, funds: DataFrame) -> DataFrame:
    """Per fund with breaches: count, mean and largest excess, mean risk."""
    names = small_side(funds.select("fund_id", "fund_name", "fund_type"))
    per_fund = anomalies.filter("is_cssf_breach").groupBy("fund_id").agg(
        F.count(F.lit(1)).cast("long").alias("breach_count"),
        F.avg("breach_magnitude").alias("mean_breach_magnitude"),
        F.max("breach_magnitude").alias("max_breach_magnitude"),
        F.avg("risk_score").alias("mean_risk_score"))
    return per_fund.join(names, "fund_id", "inner").select(
        "fund_id", "fund_name", "fund_type", "breach_count", "mean_breach_magnitude",
        "max_breach_magnitude", "mean_risk_score")


def monthly_trend(scored: DataFrame) -> DataFrame:
    """Scored rows, breaches, anomalies and mean anomaly risk per month and fund class."""
    flagged = _flagged()
    return (scored.groupBy(F.trunc("price_date", "month").alias("month"), "fund_type").agg(
        F.count(F.lit(1)).cast("long").alias("scored_rows"),
        F.count_if("is_cssf_breach").cast("long").alias("breaches"),
        F.count_if(flagged).cast("long").alias("anomalies"),
        F.avg(F.when(flagged, F.col("risk_score"))).alias("mean_risk_score"))
        .withColumn("month", F.col("month").cast("date")))


def nav_summary(featured_panel: DataFrame, funds: DataFrame) -> DataFrame:
    """Per fund: priced span, latest NAV, mean return, mean volatility, worst drawdown."""
    names = small_side(funds.select("fund_id", "fund_name", "fund_type"))
    per_fund = featured_panel.groupBy("fund_id").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("priced_days"),
        F.max_by("nav_value", "price_date").alias("latest_nav"),
        F.avg("daily_return").alias("mean_return"),
        F.avg("rolling_volatility").alias("mean_volatility"),
        F.min("drawdown").alias("worst_drawdown"))
    return per_fund.join(names, "fund_id", "inner").select(
        "fund_id", "fund_name", "fund_type", "first_date", "last_date", "priced_days",
        "latest_nav", "mean_return", "mean_volatility", "worst_drawdown")


def anomaly_dashboard(anomalies: DataFrame, labelled_panel: DataFrame, funds: DataFrame,
                      outcomes: DataFrame | None = None) -> DataFrame:
    """Each anomaly with fund attributes, its injected-fault label and its rationale."""
    attrs = small_side(funds.select("fund_id", "fund_name", "fund_type", "asset_class",
                                    "benchmark", "base_currency"))
    labels = labelled_panel.select("fund_id", "price_date", "is_injected_anomaly", "anomaly_type")
    df = anomalies.drop("llm_rationale", "llm_confidence").join(attrs, "fund_id", "inner") \
        .join(labels, ["fund_id", "price_date"], "left")
    if outcomes is not None:
        df = df.join(outcomes.select("fund_id", "price_date", "llm_rationale", "llm_confidence",
                                     F.col("status").alias("rationale_status")),
                     ["fund_id", "price_date"], "left")
    else:
        df = df.withColumns({"llm_rationale": F.lit(None).cast("string"),
                             "llm_confidence": F.lit(None).cast("string"),
                             "rationale_status": F.lit(None).cast("string")})
    return df.select(
        "fund_id", "fund_name", "fund_type", "asset_class", "benchmark", "base_currency",
        "price_date", "nav_value", "daily_return", "z_score", "isolation_score", "lof_score",
        "risk_score", "is_statistical_flag", "is_cssf_breach", "cssf_threshold",
        "breach_magnitude", "market_regime",
        F.coalesce("is_injected_anomaly", F.lit(False)).alias("is_injected_anomaly"),
        "anomaly_type", "llm_rationale", "llm_confidence", "rationale_status")


def return_quantiles_approx(panel: DataFrame, funds: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 50th and 99th return percentiles per fund class and regime.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``n / accuracy``), so the cost does not grow with a group's size.
    """
    classes = small_side(funds.select("fund_id", "fund_type"))
    q = F.percentile_approx("daily_return", [0.01, 0.5, 0.99], accuracy)
    return (panel.filter(F.col("daily_return").isNotNull())
            .join(classes, "fund_id", "inner")
            .groupBy("fund_type", "market_regime")
            .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
            .select("fund_type", "market_regime", "n", F.col("_q")[0].alias("p01"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99")))


def distinct_funds_priced_approx(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct funds per price date (HyperLogLog++, relative error ``rsd``)."""
    return (feed.groupBy("price_date")
            .agg(F.approx_count_distinct("fund_id", rsd).cast("long").alias("funds")))


def label_recall(labelled_scored: DataFrame, labelled_panel: DataFrame) -> DataFrame:
    """Per fault type: labelled rows, and those scored, breaching or with extreme z."""
    labelled = labelled_panel.filter("is_injected_anomaly").select("fund_id", "price_date",
                                                                   "anomaly_type")
    scored = labelled_scored.select("fund_id", "price_date", "is_cssf_breach", "z_score",
                                    F.lit(True).alias("_scored"))
    return (labelled.join(scored, ["fund_id", "price_date"], "left")
            .groupBy("anomaly_type").agg(
                F.count(F.lit(1)).cast("long").alias("injected_rows"),
                F.count_if(F.col("_scored").isNotNull()).cast("long").alias("scored_rows"),
                F.count_if(F.coalesce("is_cssf_breach", F.lit(False))).cast("long").alias("breach_rows"),
                F.count_if(_z_extreme()).cast("long").alias("z_rows")))


def detector_recall(labelled_scored: DataFrame) -> DataFrame:
    """Per planted fault type: scored planted rows and how many each detector catches.

    ``labelled_scored`` is the scored panel with its fault labels.  Shows which
    kinds of pricing error each detector finds (a stale price, with its zero
    return, never breaches a threshold).
    """
    flagged = _flagged()
    return (labelled_scored.filter(F.coalesce("is_injected_anomaly", F.lit(False)))
            .groupBy("anomaly_type").agg(
                F.count(F.lit(1)).cast("long").alias("scored_rows"),
                F.count_if("z_flag").cast("long").alias("z_flagged"),
                F.count_if("iso_flag").cast("long").alias("iso_flagged"),
                F.count_if("lof_flag").cast("long").alias("lof_flagged"),
                F.count_if("is_cssf_breach").cast("long").alias("breach_flagged"),
                F.count_if(flagged).cast("long").alias("any_flagged"),
                F.avg("risk_score").alias("mean_risk_score"))
            .withColumn("recall", F.col("any_flagged") / F.col("scored_rows")))
