"""Screens that tell pricing errors from market moves: against the benchmark, and against net assets per share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.operators.joins import small_side
from navsentry.operators.scoring import per_fund, with_materiality

MIN_REGRESSION_ROWS = 20


def market_explained_breaches(scoring_rows: DataFrame) -> DataFrame:
    """Breaching rows with the return that the fund's benchmark lets expect, and whether the rest alone would breach.

    Each fund's least-squares line of its returns on its benchmark's is taken over all its scored rows that have both.
    ``beta`` is null with fewer than 20 of them or with one benchmark return only.  The line comes from aggregates over the window
    that the other per-fund statistics use, so no row is moved again.
    """
    y, x, w = F.col("daily_return"), F.col("benchmark_return"), per_fund()
    known = F.when(y.isNotNull(), x)
    enough = (F.count(known).over(w) >= MIN_REGRESSION_ROWS) & (F.min(known).over(w) < F.max(known).over(w))
    fitted = with_materiality(scoring_rows).withColumns({
        "beta": F.when(enough, F.regr_slope(y, x).over(w)), "_alpha": F.when(enough, F.regr_intercept(y, x).over(w))})
    expected = F.col("_alpha") + F.col("beta") * x
    return (fitted.filter("is_cssf_breach").withColumn("expected_return", expected)
            .withColumn("unexplained_return", y - F.col("expected_return"))
            .select("fund_id", "price_date", "daily_return", "benchmark_return", "beta", "expected_return", "unexplained_return",
                    (F.abs("unexplained_return") > F.col("cssf_threshold")).alias("is_unexplained")))


def net_asset_reconciliation(panel: DataFrame, funds: DataFrame) -> DataFrame:
    """Panel rows whose NAV differs from net assets per share by more than the fund's threshold.

    Looks at one row at a time, so it finds stale prices and errors in a fund's first weeks, which returns do not show.  Rows
    without net assets or shares, or with a quotient of 0, cannot be compared and are left out.
    """
    thresholds = small_side(funds.select("fund_id", "cssf_threshold"))
    implied = F.when(F.col("shares_outstanding") != 0, F.col("total_net_assets") / F.col("shares_outstanding"))
    return (panel.join(thresholds, "fund_id").withColumn("implied_nav", implied).filter("implied_nav != 0")
            .withColumn("difference", F.abs(F.col("nav_value") - F.col("implied_nav")) / F.abs("implied_nav"))
            .filter(F.col("difference") > F.col("cssf_threshold"))
            .select("fund_id", "price_date", "nav_value", "implied_nav", "difference", "anomaly_type"))
