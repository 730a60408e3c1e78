"""Rolling features of each fund's NAV series.

Windows count a fund's rows in date order, current row included, never
calendar days.  All windows share ``partitionBy(fund_id).orderBy(price_date)``
so Spark runs them after one shuffle and one sort.  A fund's panel holds at
most one row per business day, so a window partition stays small however
many funds there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navsentry.operators.joins import small_side

VOL_WINDOW = 20
DRAWDOWN_WINDOW = 60
PEAK_ROWS = 10  # rows of the short peaks that make up a long one
AVG_WINDOW = 7

FEATURES = ["rolling_volatility", "tracking_error", "drawdown", "return_7d_avg"]


def fund_order() -> Window:
    return Window.partitionBy("fund_id").orderBy("price_date")


def trailing(rows: int) -> Window:
    """The current row and the ``rows - 1`` rows before it."""
    return fund_order().rowsBetween(-(rows - 1), Window.currentRow)


def full_window_stddev(c: Column, rows: int) -> Column:
    """Sample deviation over a trailing window, NULL unless all ``rows`` values exist."""
    w = trailing(rows)
    return F.when(F.count(c).over(w) == rows, F.stddev_samp(c).over(w))


def rolling_volatility(panel: DataFrame, window: int = VOL_WINDOW) -> DataFrame:
    """Sample standard deviation of the last ``window`` daily returns, not annualised."""
    return panel.withColumn("rolling_volatility", full_window_stddev(F.col("daily_return"), window))


def active_return() -> Column:
    return F.col("daily_return") - F.col("benchmark_return")


def tracking_error(panel: DataFrame, window: int = VOL_WINDOW) -> DataFrame:
    """Sample deviation of the last ``window`` active returns (fund minus benchmark)."""
    return panel.withColumn("tracking_error", full_window_stddev(active_return(), window))


def _short_peak(window: int) -> Column:
    return F.max("nav_value").over(trailing(min(window, PEAK_ROWS)))


def _from_short_peaks(panel: DataFrame, window: int) -> DataFrame:
    """The panel with its drawdown, where the column ``drawdown`` has held the short peaks.

    The peak of a long window is the greatest of the short peaks in it, so no row looks at the whole window again.
    """
    rows = min(window, PEAK_ROWS)
    back = sorted({min(k, window - rows) for k in range(0, window, rows)})
    peak = F.array_max(F.array(*(F.lag("drawdown", k).over(fund_order()) for k in back)))
    drop = (F.col("nav_value") - F.col("drawdown")) / F.col("drawdown")
    return panel.withColumn("drawdown", peak).withColumn("drawdown", F.when(F.col("drawdown") != 0, drop))


def drawdown(panel: DataFrame, window: int = DRAWDOWN_WINDOW) -> DataFrame:
    """``(nav - peak) / peak`` with the peak over up to ``window`` rows; NULL for a 0 peak."""
    return _from_short_peaks(panel.withColumn("drawdown", _short_peak(window)), window)


def return_avg_expr(window: int = AVG_WINDOW) -> Column:
    w = trailing(window)
    r = F.col("daily_return")
    return F.when(F.count(r).over(w) == window, F.avg(r).over(w))


def return_avg(panel: DataFrame, window: int = AVG_WINDOW) -> DataFrame:
    """Mean of the last ``window`` returns, NULL unless all of them exist."""
    return panel.withColumn("return_7d_avg", return_avg_expr(window))


def with_features(panel: DataFrame) -> DataFrame:
    """The panel with all four features; all four NULL where volatility is NULL.

    Warm-up rows are hidden but still feed later windows, because the windows
    run over the full panel before anything is masked.  All that need no other
    feature are computed in one pass over each fund.
    """
    raw = _from_short_peaks(panel.withColumns({
        "rolling_volatility": full_window_stddev(F.col("daily_return"), VOL_WINDOW),
        "tracking_error": full_window_stddev(active_return(), VOL_WINDOW),
        "drawdown": _short_peak(DRAWDOWN_WINDOW),
        "return_7d_avg": return_avg_expr(),
    }), DRAWDOWN_WINDOW)
    vol_known = F.col("rolling_volatility").isNotNull()
    return raw.withColumns({f: F.when(vol_known, F.col(f)) for f in FEATURES})


def nav_fund_join(panel: DataFrame, funds: DataFrame) -> DataFrame:
    """Panel rows of accepted funds with the fund's threshold and type (inner join)."""
    dims = small_side(funds.select("fund_id", "cssf_threshold", "fund_type"))
    return panel.join(dims, "fund_id", "inner")
