"""Business calendar, fund-date grid, price gaps and the regime timeline.

The calendar has one row per weekday of a date range, so its size follows the
length of the time span, never the number of funds or records; it is the one
table here that is broadcast without a count.  Day numbers come from weekday
arithmetic instead of a global ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navsentry.functions.columns import weekday_date, weekdays_before
from navsentry.operators.joins import bounded_broadcast


def business_calendar(spark: SparkSession, start, end) -> DataFrame:
    """Monday-to-Friday dates from ``start`` to ``end`` inclusive, numbered from 0.

    ``start`` and ``end`` are dates, date strings or date columns of a one-row
    frame's values.  An end before the start gives no rows.
    """
    bounds = spark.range(1).select(F.lit(start).cast("date").alias("s"),
                                   F.lit(end).cast("date").alias("e"))
    return calendar_from_bounds(bounds)


def calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """Calendar from a one-row frame with date columns ``s`` and ``e``."""
    first = weekdays_before("s")
    last = weekdays_before(F.date_add("e", 1))
    return (bounds
            .select(first.alias("lo"), last.alias("hi"))
            .filter(F.col("hi") > F.col("lo"))
            .select(F.col("lo"), F.explode(F.sequence("lo", F.col("hi") - 1)).alias("n"))
            .select(weekday_date("n").alias("price_date"),
                    (F.col("n") - F.col("lo")).cast("int").alias("day_idx")))


def feed_calendar(feed: DataFrame) -> DataFrame:
    """Calendar over the earliest to latest ``price_date`` of a feed or panel."""
    bounds = feed.agg(F.min("price_date").alias("s"), F.max("price_date").alias("e"))
    return calendar_from_bounds(bounds)


def feed_date_range(feed: DataFrame) -> tuple:
    """Earliest and latest ``price_date`` of a feed or panel (one small aggregate)."""
    row = feed.agg(F.min("price_date").alias("s"), F.max("price_date").alias("e")).first()
    return row["s"], row["e"]


def fund_date_grid(funds: DataFrame, start, end, panel: DataFrame) -> DataFrame:
    """Every fund paired with every weekday from ``start`` to ``end``.

    Each fund row generates its own dates from the range bounds (no join to a
    calendar table); ``in_panel`` comes from a key join with the panel.
    """
    lo = weekdays_before(F.lit(start).cast("date"))
    hi = weekdays_before(F.date_add(F.lit(end).cast("date"), 1))
    grid = (funds.filter(hi > lo)
            .select("fund_id", F.explode(F.sequence(lo, hi - 1)).alias("n"))
            .select("fund_id", weekday_date("n").alias("price_date")))
    priced = panel.select("fund_id", "price_date", F.lit(True).alias("in_panel"))
    return (grid.join(priced, ["fund_id", "price_date"], "left")
            .select("fund_id", "price_date",
                    F.coalesce("in_panel", F.lit(False)).alias("in_panel")))


def missing_price_dates(panel: DataFrame) -> DataFrame:
    """Weekdays inside each fund's priced life with no panel row.

    Each pair of consecutive panel rows of a fund bounds a gap; only the
    missing dates themselves are generated, so the work follows the output.
    """
    w = Window.partitionBy("fund_id").orderBy("price_date")
    gaps = (panel.select("fund_id", "price_date")
            .withColumn("prev", F.lag("price_date").over(w))
            .filter(F.col("prev").isNotNull())
            .select("fund_id",
                    weekdays_before(F.date_add("prev", 1)).alias("lo"),
                    weekdays_before("price_date").alias("hi"))
            .filter(F.col("hi") > F.col("lo")))
    return (gaps.select("fund_id", "lo", "hi", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("n"))
            .select("fund_id",
                    weekday_date("n").alias("price_date"),
                    weekday_date("lo").alias("gap_start"),
                    (F.col("hi") - F.col("lo")).cast("int").alias("gap_len")))


def regime_days(segments: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(price_date, segment_idx, market_regime)`` for each calendar date a segment covers.

    Segments are laid end to end in ``segment_idx`` order from day 0; the last
    one reaching the calendar's end is cut there.  The segment table is a
    short timeline, so its running sum runs in one small window.
    """
    order = Window.orderBy("segment_idx").rowsBetween(Window.unboundedPreceding, -1)
    laid = (segments.select("segment_idx", "market_regime", "duration")
            .withColumn("start", F.coalesce(F.sum("duration").over(order), F.lit(0)).cast("long")))
    spans = laid.filter(F.col("duration") > 0).select(
        "segment_idx", "market_regime",
        F.explode(F.sequence("start", F.col("start") + F.col("duration") - 1)).alias("day_idx"))
    return (bounded_broadcast(calendar).join(bounded_broadcast(spans), "day_idx", "inner")
            .select("price_date", "segment_idx", "market_regime"))


def regime_tagging(panel: DataFrame, segments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each panel row with the segment covering its date (NULL past the timeline)."""
    days = bounded_broadcast(regime_days(segments, calendar))
    return (panel.select("fund_id", "price_date")
            .join(days, "price_date", "left")
            .select("fund_id", "price_date", "segment_idx", "market_regime"))


def regime_mismatch(panel: DataFrame, segments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Panel rows whose stored regime is NULL or differs from the timeline."""
    days = bounded_broadcast(regime_days(segments, calendar)
                             .select("price_date", F.col("market_regime").alias("segment_regime")))
    tagged = panel.select("fund_id", "price_date", F.col("market_regime").alias("stored_regime")) \
        .join(days, "price_date", "left")
    return (tagged.filter(F.col("stored_regime").isNull()
                          | ~F.col("stored_regime").eqNullSafe(F.col("segment_regime")))
            .select("fund_id", "price_date", "stored_regime", "segment_regime"))



