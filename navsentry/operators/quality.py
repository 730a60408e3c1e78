"""Data-quality reports over the raw fund records and the raw price feed.

The feed re-delivers records and one fund can hold a large share of all
rows, so every report first aggregates on fine-grained keys (a record or a
fund-day).  Spark combines those partially before the shuffle, which spreads
a hot fund's rows over many keys before any per-fund total is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.functions.columns import is_missing
from navsentry.operators.funds import fund_rejections
from navsentry.operators.joins import small_side
from navsentry.operators.panel import feed_rejections, priced_records, winner_order

FUND_NOT_NULL = ["fund_name", "fund_type", "asset_class", "cssf_threshold", "initial_nav"]
FUND_MAX_LENGTH = {"fund_name": 100, "fund_type": 50, "asset_class": 50, "base_currency": 10,
                   "benchmark": 100}
FEED_MAX_LENGTH = {"market_regime": 20}


def _checks_frame(agg_row: DataFrame, table: str, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot one aggregate row into ``(table_name, check_name, column_name, violations)``."""
    stack = ", ".join(f"'{check}', '{column}', `{alias}`" for check, column, alias in checks)
    return agg_row.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(checks)}, {stack}) AS (check_name, column_name, violations)",
    ).withColumn("violations", F.col("violations").cast("long"))


def constraint_violations(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Violations of the declared keys, not-null rules, lengths and references.

    Values are checked as stored; repeated deliveries of a ``record_id`` count
    once.  Zero counts are listed.
    """
    fund_aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in FUND_NOT_NULL]
    fund_aggs += [F.count_if(F.char_length(c) > n).alias(f"len_{c}") for c, n in FUND_MAX_LENGTH.items()]
    fund_aggs += [(F.count(F.lit(1)) - F.count_distinct("fund_id")).alias("uk_fund_id")]
    fund_checks = ([("not_null", c, f"nn_{c}") for c in FUND_NOT_NULL]
                   + [("max_length", c, f"len_{c}") for c in FUND_MAX_LENGTH]
                   + [("unique_key", "fund_id", "uk_fund_id")])
    fund_report = _checks_frame(records.agg(*fund_aggs), "fund_records", fund_checks)

    too_long = {c: F.char_length(c) > n for c, n in FEED_MAX_LENGTH.items()}
    per_record = feed.groupBy("fund_id", "price_date", "record_id").agg(
        F.bool_or(is_missing("nav_value")).alias("nn_nav_value"),
        *[F.bool_or(found).alias(f"len_{c}") for c, found in too_long.items()])
    per_day = per_record.groupBy("fund_id", "price_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("nn_nav_value").alias("nn_nav_value"),
        *[F.count_if(f"len_{c}").alias(f"len_{c}") for c in too_long])
    known = small_side(records.select("fund_id").distinct().withColumn("_known", F.lit(True)))
    has_fund = F.col("fund_id").isNotNull()
    totals = {
        "nn_nav_value": F.sum("nn_nav_value"),
        **{f"len_{c}": F.sum(f"len_{c}") for c in too_long},
        "fk_fund_id": F.sum(F.when(has_fund & F.col("_known").isNull(), F.col("_n"))),
        "uk_pair": F.sum(F.when(has_fund, F.col("_n") - 1)),
    }
    feed_aggs = per_day.join(known, "fund_id", "left").agg(
        *[F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items()])
    feed_checks = ([("not_null", "nav_value", "nn_nav_value")]
                   + [("max_length", c, f"len_{c}") for c in FEED_MAX_LENGTH]
                   + [("foreign_key", "fund_id", "fk_fund_id"), ("unique_key", "fund_id,price_date", "uk_pair")])
    return fund_report.unionByName(_checks_frame(feed_aggs, "nav_prices", feed_checks))


def load_quarantine(records: DataFrame, feed: DataFrame, funds: DataFrame) -> DataFrame:
    """Rejected raw records with every reason, from both loads."""
    fund_side = fund_rejections(records).select(
        F.lit("fund_records").alias("table_name"), F.col("fund_id").alias("record_key"), "reason")
    feed_side = feed_rejections(feed, funds).select(
        F.lit("nav_prices").alias("table_name"), F.col("record_id").alias("record_key"), "reason")
    return fund_side.unionByName(feed_side)


def feed_duplicate_report(feed: DataFrame) -> DataFrame:
    """Per fund: deliveries, distinct records, re-deliveries, priced and restated days."""
    per_record = (feed.groupBy("fund_id", "price_date", "record_id")
                  .agg(F.count(F.lit(1)).alias("_deliveries")))
    per_day = (per_record.groupBy("fund_id", "price_date")
               .agg(F.sum("_deliveries").alias("_deliveries"), F.count(F.lit(1)).alias("_records")))
    return (per_day.groupBy("fund_id").agg(
        F.sum("_deliveries").cast("long").alias("delivered_rows"),
        F.sum("_records").cast("long").alias("distinct_records"),
        F.count(F.lit(1)).cast("long").alias("priced_days"),
        F.count_if(F.col("_records") > 1).cast("long").alias("restated_days"),
    ).select("fund_id", "delivered_rows", "distinct_records",
             (F.col("delivered_rows") - F.col("distinct_records")).alias("repeated_deliveries"),
             "priced_days", "restated_days"))


def delay_days(received_at: str = "received_at", price_date: str = "price_date"):
    """Days from midnight of the price date to arrival, as a fraction.

    Computed on timestamps without time zone, so the session time zone (and
    its daylight-saving changes) never shifts a delay.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, CAST({price_date} AS TIMESTAMP_NTZ), {received_at})")
    return micros / F.lit(86_400_000_000.0)


def late_price_report(feed: DataFrame, lag_days: float = 2.0) -> DataFrame:
    """Per fund and month: records, records later than ``lag_days`` and the longest delay."""
    per_record = (feed.groupBy("fund_id", "record_id")
                  .agg(F.first("price_date").alias("price_date"),
                       F.first("received_at").alias("received_at"))
                  .select("fund_id", F.trunc("price_date", "month").alias("month"),
                          delay_days().alias("delay")))
    return (per_record.groupBy("fund_id", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay") > F.lit(lag_days)).alias("late_records"),
        F.max("delay").alias("max_delay_days"))
        .select("fund_id", F.col("month").cast("date").alias("month"), "records", "late_records",
                "max_delay_days"))


def nav_error_materiality(feed: DataFrame, funds: DataFrame) -> DataFrame:
    """Restated fund-days: first delivered NAV against the final one, judged by threshold.

    One pass over valid records: per fund-day the first record (earliest
    arrival, then lowest id), the final winner and the count of distinct ids.
    """
    valid = priced_records(feed).join(small_side(funds.select("fund_id")), "fund_id", "left_semi")
    per_record = (valid.groupBy("fund_id", "price_date", "record_id")
                  .agg(F.first("nav_value").alias("nav_value"),
                       F.first("received_at").alias("received_at")))
    first_order = F.struct(F.col("received_at"), F.col("record_id"))
    per_day = (per_record.groupBy("fund_id", "price_date").agg(
        F.count(F.lit(1)).alias("_records"),
        F.min_by("nav_value", first_order).alias("first_nav"),
        F.max_by("nav_value", winner_order()).alias("final_nav"))
        .filter(F.col("_records") >= 2))
    thresholds = small_side(funds.select("fund_id", "cssf_threshold"))
    nav_error = F.when(F.col("final_nav") != 0,
                       F.abs(F.col("first_nav") - F.col("final_nav")) / F.abs(F.col("final_nav")))
    return (per_day.join(thresholds, "fund_id", "inner")
            .withColumn("nav_error", nav_error)
            .select("fund_id", "price_date", "first_nav", "final_nav", "nav_error", "cssf_threshold",
                    F.coalesce(F.col("nav_error") > F.col("cssf_threshold"), F.lit(False))
                    .alias("is_material")))
