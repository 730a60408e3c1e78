"""Per-fund detection and scoring of post-warm-up panel rows.

Every statistic is fitted per fund over the fund's scored rows, so all of
them are window aggregates over ``partitionBy(fund_id)``: one shuffle on
``fund_id`` serves the feature windows, the z-score, the standardisation, the
grouped model call and the rescaling that follows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navsentry.functions.columns import round_half_even
from navsentry.operators import outliers
from navsentry.operators.joins import small_side

SCORING_COLUMNS = ["nav_id", "fund_id", "price_date", "nav_value", "daily_return",
                   "rolling_volatility", "tracking_error", "drawdown", "return_7d_avg",
                   "benchmark_return", "market_regime", "cssf_threshold", "fund_type",
                   "fund_name", "asset_class"]

DETECTOR_FEATURES = ["daily_return", "rolling_volatility", "tracking_error", "drawdown"]

ANOMALY_COLUMNS = ["fund_id", "price_date", "nav_value", "daily_return", "z_score",
                   "isolation_score", "lof_score", "risk_score", "is_statistical_flag",
                   "is_cssf_breach", "cssf_threshold", "breach_magnitude", "market_regime",
                   "anomaly_cause", "llm_rationale", "reviewed"]



@dataclass(frozen=True)
class DetectorParams:
    """Detector settings; the defaults are the workload's standard run."""

    z_threshold: float = 3.0
    contamination: float = 0.03
    n_trees: int = outliers.N_TREES
    seed: int = outliers.SEED
    n_neighbors: int = outliers.N_NEIGHBORS


def per_fund() -> Window:
    return Window.partitionBy("fund_id")


def scoring_input(featured_panel: DataFrame, funds: DataFrame,
                  extra: list[str] | None = None) -> DataFrame:
    """Rows past warm-up with features and fund attributes.

    The warm-up filter comes after the feature windows (which need the full
    panel) and before any per-fund statistic.  ``extra`` panel columns (for
    example fault labels) are carried along.
    """
    dims = small_side(funds.select("fund_id", "cssf_threshold", "fund_type", "fund_name",
                                   "asset_class"))
    return (featured_panel.filter(F.col("rolling_volatility").isNotNull())
            .join(dims, "fund_id", "inner")
            .select(*SCORING_COLUMNS, *(extra or [])))


def z_score_expr(c: str = "daily_return") -> Column:
    """Signed z-score of ``c`` within its fund, sample deviation.

    0 on every row when the deviation is 0; NULL on every row with fewer than
    two values.
    """
    r = F.col(c)
    w = per_fund()
    n = F.count(r).over(w)
    sd = F.stddev_samp(r).over(w)
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(sd == 0, F.lit(0.0))
            .otherwise((r - F.avg(r).over(w)) / sd))


def with_z_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn("z_score", z_score_expr())


def with_standardized(scored: DataFrame) -> DataFrame:
    """The four detector features with NULL as 0, centred and scaled by the
    population deviation within the fund; a constant feature becomes 0."""
    w = per_fund()
    cols = {}
    for feature, name in zip(DETECTOR_FEATURES, outliers.STANDARDIZED):
        x = F.coalesce(F.col(feature), F.lit(0.0))
        constant = F.max(x).over(w) == F.min(x).over(w)
        cols[name] = F.when(constant, F.lit(0.0)).otherwise(
            (x - F.avg(x).over(w)) / F.stddev_pop(x).over(w))
    return scored.withColumns(cols)


def with_model_scores(standardized: DataFrame, params: DetectorParams = DetectorParams(),
                      forest: bool = True, density: bool = True) -> DataFrame:
    """Adds the forest and LOF scores, their 0..1 rescaling and worst-share flags
    from one grouped call per fund (see ``outliers.outlier_scores``)."""
    return outliers.outlier_scores(standardized, forest=forest, density=density,
                                   n_trees=params.n_trees, seed=params.seed,
                                   n_neighbors=params.n_neighbors,
                                   contamination=params.contamination)


def with_materiality(df: DataFrame) -> DataFrame:
    """``is_cssf_breach``: absolute return strictly above the threshold;
    ``breach_magnitude``: the excess, floored at 0, NULL for a NULL return."""
    a = F.abs("daily_return")
    thr = F.col("cssf_threshold")
    return df.withColumns({
        "is_cssf_breach": F.coalesce(a > thr, F.lit(False)),
        "breach_magnitude": F.when(a.isNotNull() & thr.isNotNull(), F.greatest(a - thr, F.lit(0.0))),
    })


def with_statistical_flag(df: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    z_flag = F.coalesce(F.abs("z_score") > z_threshold, F.lit(False))
    return (df.withColumn("z_flag", z_flag)
            .withColumn("is_statistical_flag", F.col("z_flag") | F.col("iso_flag") | F.col("lof_flag")))


def with_risk_points(df: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Risk out of 100: 30 forest, 20 density, 25 z-score, 25 materiality.

    A NULL input leaves its points and the total NULL; ``least`` alone would
    skip the NULL and award full points.
    """
    z = F.abs("z_score")
    r = F.abs("daily_return")
    thr = F.col("cssf_threshold")
    return df.withColumns({
        "iso_points": F.lit(30.0) * F.col("isolation_score"),
        "lof_points": F.lit(20.0) * F.col("lof_score"),
        "z_points": F.when(z.isNotNull(), F.lit(25.0) * F.least(z / F.lit(z_threshold), F.lit(1.0))),
        "materiality_points": F.when(r.isNotNull() & thr.isNotNull(),
                                     F.lit(25.0) * F.least(r / (F.lit(5.0) * thr), F.lit(1.0))),
    }).withColumn("risk_score", round_half_even(
        F.col("iso_points") + F.col("lof_points") + F.col("z_points") + F.col("materiality_points"), 2))


# Descriptive columns no detector or anomaly output needs; dropped before the
# grouped model call so they do not cross into Python and back.
UNSCORED_COLUMNS = ["fund_name", "asset_class"]


def score(scoring_rows: DataFrame, params: DetectorParams = DetectorParams()) -> DataFrame:
    """All detector columns for every scored row (without fund name and asset class)."""
    rows = scoring_rows.drop(*UNSCORED_COLUMNS)
    df = with_model_scores(with_standardized(with_z_score(rows)), params)
    df = with_statistical_flag(with_materiality(df), params.z_threshold)
    return with_risk_points(df, params.z_threshold)


def flagged_anomalies(scored: DataFrame) -> DataFrame:
    """Scored rows flagged by a detector or breaching, in the anomaly table's shape.

    Keeps ``nav_id`` so the anomaly id can be derived from the fund-day.
    """
    return (scored.filter(F.col("is_statistical_flag") | F.col("is_cssf_breach"))
            .withColumns({"anomaly_cause": F.lit(None).cast("string"),
                          "llm_rationale": F.lit(None).cast("string"),
                          "reviewed": F.lit(False)})
            .select("nav_id", *ANOMALY_COLUMNS))


def breach_screen(scoring_rows: DataFrame) -> DataFrame:
    """Breaching fund-days with their excess and z-score (computed over all scored rows)."""
    df = with_materiality(with_z_score(scoring_rows))
    return df.filter("is_cssf_breach").select(
        "fund_id", "price_date", "fund_type", "daily_return", "cssf_threshold",
        "breach_magnitude", "z_score", "rolling_volatility")
