"""The daily NAV panel: one valid, latest feed record per fund and date.

The feed re-delivers records, restates fund-days with later records and can
hold one fund with a large share of all rows.  The winner of each
(fund_id, price_date) is taken with ``max_by`` in a grouped aggregate: Spark
aggregates partially before the shuffle, so repeated deliveries of a hot fund
collapse map-side and the shuffle carries at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.functions.columns import clean_regime, is_missing, nan_to_null, nav_key
from navsentry.operators.joins import small_side

FEED_VALUE_COLUMNS = ["record_id", "total_net_assets", "shares_outstanding", "nav_value",
                      "benchmark_return", "daily_return", "market_regime", "received_at"]

PANEL_COLUMNS = ["nav_id", "fund_id", "price_date", "total_net_assets", "shares_outstanding",
                 "nav_value", "benchmark_return", "daily_return", "market_regime",
                 "is_injected_anomaly", "anomaly_type", "received_at"]



def winner_order() -> "F.Column":
    """The record that wins a fund-day: latest ``received_at``, then highest ``record_id``."""
    return F.struct("received_at", "record_id")


def priced_records(feed: DataFrame) -> DataFrame:
    """Feed records that carry a fund and a NAV (row-level validity)."""
    return feed.filter(F.col("fund_id").isNotNull() & ~is_missing("nav_value"))


def latest_records(records: DataFrame) -> DataFrame:
    """Per (fund_id, price_date), the latest record by ``winner_order``."""
    return (records
            .groupBy("fund_id", "price_date")
            .agg(F.max_by(F.struct(*FEED_VALUE_COLUMNS), winner_order()).alias("w"))
            .select("fund_id", "price_date", "w.*"))


def accepted_only(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Rows whose fund is in the fund dimension (semi-join, dimension size-checked)."""
    return df.join(small_side(funds.select("fund_id")), "fund_id", "left_semi")


def as_panel_rows(latest: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Winning records shaped as panel rows: NaN to NULL, clean regime, ids, labels."""
    return latest.select(
        nav_key().alias("nav_id"),
        "fund_id", "price_date",
        *[nan_to_null(c).alias(c) for c in ["total_net_assets", "shares_outstanding"]],
        "nav_value",
        *[nan_to_null(c).alias(c) for c in ["benchmark_return", "daily_return"]],
        clean_regime("market_regime").alias("market_regime"),
        F.lit(False).alias("is_injected_anomaly"),
        F.lit(None).cast("string").alias("anomaly_type"),
        "received_at",
        "record_id",
        *(extra or []),
    )


def nav_panel(feed: DataFrame, funds: DataFrame) -> DataFrame:
    """The panel with its winning ``record_id`` kept for lineage and merges.

    A record is valid when its fund is in ``funds`` and its NAV is neither NULL
    nor NaN; invalid records never win, even when later.
    """
    return as_panel_rows(accepted_only(latest_records(priced_records(feed)), funds))


def nav_panel_load(feed: DataFrame, funds: DataFrame) -> DataFrame:
    """The stored panel columns (see ``nav_panel``)."""
    return nav_panel(feed, funds).select(*PANEL_COLUMNS)


def feed_rejections(feed: DataFrame, funds: DataFrame) -> DataFrame:
    """One row per rejected ``record_id`` and reason.

    Reasons: ``null_fund_id``, ``unknown_fund`` (fund not in the dimension) and
    ``null_nav`` (NULL or NaN NAV).  Repeated deliveries give one row.
    """
    known = small_side(funds.select("fund_id", F.lit(True).alias("_known")))
    tagged = feed.select("record_id", "fund_id", "nav_value").join(known, "fund_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("fund_id").isNull(), F.lit("null_fund_id")),
        F.when(F.col("fund_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_fund")),
        F.when(is_missing("nav_value"), F.lit("null_nav")),
    ))
    return (tagged.select("record_id", F.explode(reasons).alias("reason"))
            .distinct())


def panel_as_of(feed: DataFrame, funds: DataFrame, as_of) -> DataFrame:
    """The panel as known at ``as_of``: built from records received by then."""
    return nav_panel(feed.filter(F.col("received_at") <= F.lit(as_of)), funds)


def merge_into_panel(old_panel: DataFrame, batch: DataFrame, funds: DataFrame) -> DataFrame:
    """Upsert a batch of feed records into a panel with the winner rule.

    ``old_panel`` must carry ``record_id`` and ``received_at`` (see ``nav_panel``).
    Returns every key of the merged panel with ``action``: ``inserted`` when the
    key was absent, ``updated`` when the winning record changed, else
    ``unchanged``.  One shuffle on the key; the old panel is not rewritten
    beyond what the union needs.
    """
    old = old_panel.select(
        "fund_id", "price_date",
        *[F.col(c) for c in FEED_VALUE_COLUMNS],
        F.col("record_id").alias("_old_record_id"),
    )
    new = accepted_only(priced_records(batch), funds).select(
        "fund_id", "price_date", *FEED_VALUE_COLUMNS,
        F.lit(None).cast("long").alias("_old_record_id"),
    )
    merged = (old.unionByName(new)
              .groupBy("fund_id", "price_date")
              .agg(F.max_by(F.struct(*FEED_VALUE_COLUMNS), winner_order()).alias("w"),
                   F.max("_old_record_id").alias("_old_record_id")))
    action = (F.when(F.col("_old_record_id").isNull(), F.lit("inserted"))
              .when(F.col("_old_record_id") != F.col("w.record_id"), F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    rows = merged.select("fund_id", "price_date", "w.*", action.alias("action"))
    return as_panel_rows(rows, extra=["action"])


def keys_and_defaults(panel: DataFrame, run_time) -> DataFrame:
    """Surrogate id and declared defaults of each panel row."""
    return panel.select(
        "fund_id", "price_date",
        nav_key().alias("nav_id"),
        F.lit(False).alias("is_injected_anomaly"),
        F.lit(None).cast("string").alias("anomaly_type"),
        F.lit(run_time).cast("timestamp_ntz").alias("created_at"),
    )
