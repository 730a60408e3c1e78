"""NAV paths rebuilt from returns, valuation rows and return consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navsentry.functions.columns import round_half_even
from navsentry.operators.joins import small_side


def nav_compounding(panel: DataFrame, funds: DataFrame) -> DataFrame:
    """``initial_nav * prod(1 + r)`` over the fund's rows up to and including each row.

    A NULL return counts as 0.  The running product is an incremental
    unbounded-preceding window, linear in the fund's rows.
    """
    w = Window.partitionBy("fund_id").orderBy("price_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    growth = F.product(F.lit(1.0) + F.coalesce(F.col("daily_return"), F.lit(0.0))).over(w)
    opening = small_side(funds.select("fund_id", "initial_nav"))
    return (panel.join(opening, "fund_id", "inner")
            .withColumn("nav_rebuilt", F.col("initial_nav") * growth))


def valuation_rows(compounded: DataFrame) -> DataFrame:
    """Stored valuation rows: NAV to 6 places, net assets to 2, return to 8."""
    return compounded.select(
        "fund_id", "price_date",
        round_half_even("nav_rebuilt", 6).alias("nav_value"),
        round_half_even(F.col("nav_rebuilt") * F.col("shares_outstanding"), 2).alias("total_net_assets"),
        round_half_even("daily_return", 8).alias("daily_return"),
        F.lit(False).alias("is_injected_anomaly"),
        F.lit(None).cast("string").alias("anomaly_type"),
    )


def nav_return_consistency(panel: DataFrame, eps: float = 1e-6) -> DataFrame:
    """Rows whose stored return differs by more than ``eps`` from the NAV move."""
    w = Window.partitionBy("fund_id").orderBy("price_date")
    prev = F.lag("nav_value").over(w)
    df = panel.select("fund_id", "price_date", "nav_value", "daily_return",
                      prev.alias("prev_nav"))
    implied = F.col("nav_value") / F.col("prev_nav") - F.lit(1.0)
    return (df.filter(F.col("prev_nav").isNotNull() & (F.col("prev_nav") != 0)
                      & F.col("daily_return").isNotNull())
            .withColumn("implied_return", implied)
            .filter(F.abs(F.col("implied_return") - F.col("daily_return")) > F.lit(eps))
            .select("fund_id", "price_date", "prev_nav", "nav_value", "daily_return",
                    "implied_return"))
