"""Keep the NAV panel, feed completeness and breach alerts current from the price feed as a stream.

Each micro-batch is merged into stored results before the next one starts.  Results are kept by
month of the price date: a batch writes only the months that it touches, and readers see them once they are
complete.  Merging a batch again, after a failure or a restart, changes nothing, and repeated deliveries
collapse.  The panel and the alerts take records in any order and however late.  Completeness counts each
date's funds until its bound has passed and keeps only their number from then on, so it needs
batches in order of arrival.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navsentry.functions.columns import is_missing
from navsentry.operators.joins import small_side
from navsentry.operators.panel import (
    FEED_VALUE_COLUMNS, accepted_only, as_panel_rows, feed_rejections, latest_records,
    priced_records,
)
from navsentry.schemas import NAV_PRICES

LATENESS_DAYS = 3

PANEL = ("fund_id long, price_date date, record_id long, total_net_assets double, "
         "shares_outstanding double, nav_value double, benchmark_return double, "
         "daily_return double, market_regime string, received_at timestamp_ntz")
ALERTS = ("fund_id long, price_date date, received_at timestamp_ntz, record_id long, "
          "daily_return double, cssf_threshold double")
# Funds of a date while it is open, late records, and the number of funds once the date is closed.
ARRIVALS = "price_date date, fund_id long, record_id long, funds_on_time long"


def _read_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _months(df: DataFrame) -> set[int]:
    """The months of ``df``'s price dates, a set that only the calendar bounds."""
    return {r[0] for r in df.select(_month()).distinct().collect()}


def _month() -> Column:
    return F.coalesce(F.year("price_date") * 100 + F.month("price_date"), F.lit(0)).alias("month")


class MonthlyTable:
    """Rows by month of ``price_date``, of which a merge replaces whole months at once."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _published(self) -> DataFrame:
        return _read_or_empty(self.spark, f"{self.path}/published",
                              "month int, folder string, version long")

    def read(self, months: set[int] | None = None) -> DataFrame:
        """The current rows, of all months or of ``months``."""
        latest = self._published().groupBy("month").agg(F.max_by("folder", "version").alias("folder"))
        folders = [r["folder"] for r in latest.collect() if months is None or r["month"] in months]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def merge(self, new: DataFrame, combine: Callable[[DataFrame], DataFrame],
              also: set[int] = frozenset()) -> None:
        """Replace the months of ``new`` (and ``also``) by what ``combine`` makes of old and new rows."""
        months = _months(new) | also
        if not months:
            return
        folder = f"{self.path}/{uuid.uuid4().hex}"
        rows = combine(self.read(months).unionByName(new))
        (rows.withColumn("month", _month()).repartition("month", F.pmod(F.xxhash64(*rows.columns), F.lit(8)))
         .write.partitionBy("month").parquet(folder))
        version = (self._published().agg(F.max("version")).first()[0] or 0) + 1
        (self.spark.createDataFrame([(m, f"{folder}/month={m}", version) for m in sorted(months)],
                                    "month int, folder string, version long")
         .coalesce(1).write.mode("append").parquet(f"{self.path}/published"))


class FeedState:
    """What a feed stream has stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.panel = MonthlyTable(spark, f"{root}/panel", PANEL)
        self.alerts = MonthlyTable(spark, f"{root}/alerts", ALERTS)
        self.arrivals = MonthlyTable(spark, f"{root}/arrivals", ARRIVALS)


# Each update takes the state, a batch's valid records and the fund dimension.
Update = Callable[[FeedState, DataFrame, DataFrame], None]


def update_panel(state: FeedState, valid: DataFrame, funds: DataFrame) -> None:
    """Upsert a batch: a later record replaces the stored one of its fund-day."""
    state.panel.merge(valid.select("fund_id", "price_date", *FEED_VALUE_COLUMNS), latest_records)


def _breaching() -> Column:
    return (F.col("daily_return").isNotNull() & ~is_missing("daily_return")
            & (F.abs("daily_return") > F.col("cssf_threshold")))


def update_alerts(state: FeedState, valid: DataFrame, funds: DataFrame) -> None:
    """Store an alert for every fund-day whose first breaching record is in the batch."""
    thresholds = small_side(funds.select("fund_id", "cssf_threshold"))
    found = valid.join(thresholds, "fund_id").filter(_breaching())
    values = ["received_at", "record_id", "daily_return", "cssf_threshold"]
    state.alerts.merge(
        found.select("fund_id", "price_date", *values),
        lambda rows: rows.groupBy("fund_id", "price_date")
        .agg(F.min_by(F.struct(*values), F.struct("received_at", "record_id")).alias("first"))
        .select("fund_id", "price_date", "first.*"))


def count_arrivals(lateness_days: int = LATENESS_DAYS) -> Update:
    """An update that counts funds priced on time, and closes dates whose bound has passed.

    On time means received before midnight of the price date plus ``lateness_days``.
    """
    deadline = F.col("price_date").cast("timestamp_ntz") + F.make_interval(days=F.lit(lateness_days))

    def update(state: FeedState, valid: DataFrame, funds: DataFrame) -> None:
        seen = valid.agg(F.max("received_at")).first()[0]
        on_time = F.col("received_at") < deadline
        new = valid.select("price_date", F.when(on_time, F.col("fund_id")).alias("fund_id"),
                           F.when(~on_time, F.col("record_id")).alias("record_id"),
                           F.lit(None).cast("long").alias("funds_on_time"))

        def close(rows: DataFrame) -> DataFrame:
            rows = rows.distinct()
            closed = rows.filter("funds_on_time is not null").select("price_date")
            passed = F.coalesce(deadline <= F.lit(seen).cast("timestamp_ntz"), F.lit(False))
            funds_open = rows.filter("fund_id is not null").join(closed, "price_date", "left_anti")
            counts = (funds_open.filter(passed).groupBy("price_date")
                      .agg(F.count("fund_id").alias("funds_on_time")))
            return (rows.filter("fund_id is null").unionByName(funds_open.filter(~passed))
                    .unionByName(counts, allowMissingColumns=True))

        still_open = _months(state.arrivals.read().filter("fund_id is not null"))
        state.arrivals.merge(new, close, also=still_open)

    return update


def start_feed_stream(feed: DataFrame, funds: DataFrame, state: FeedState,
                      updates: Sequence[Update], available_now: bool = True) -> StreamingQuery:
    """Start the stream ``feed``: quarantine each batch's invalid records, then run the ``updates``.

    With ``available_now`` the query takes what is there and stops; start it again to go on.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (feed_rejections(batch, funds).write.mode("append")
         .parquet(f"{state.root}/quarantine/batch_id={batch_id}"))
        valid = accepted_only(priced_records(batch), funds)
        for update in updates:
            update(state, valid, funds)
        batch.unpersist()

    writer = (feed.writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{state.root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def replay(feed: DataFrame, funds: DataFrame, state: FeedState, updates: Sequence[Update],
           years: int | None = None) -> None:
    """Stream a feed table in order of arrival, one year a batch; at most ``years`` of them.

    A replay that was stopped goes on with the first year that it had not finished.
    """
    spark, inbox, log = state.spark, f"{state.root}/feed", f"{state.root}/finished"
    finished = {r[0] for r in _read_or_empty(spark, log, "year int").collect()}
    arrived = {r[0] for r in feed.select(F.coalesce(F.year("received_at"), F.lit(0))).distinct().collect()}
    for year in sorted(arrived - finished)[:years]:
        start, end = (F.lit(f"{y:04}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
        when = F.col("received_at")
        (feed.filter((when >= start) & (when < end) if year else when.isNull())
         .write.mode("append").parquet(inbox))
        stream = spark.readStream.schema(NAV_PRICES).parquet(inbox)
        start_feed_stream(stream, funds, state, updates).awaitTermination()
        spark.createDataFrame([(year,)], "year int").coalesce(1).write.mode("append").parquet(log)


def streamed_panel(state: FeedState) -> DataFrame:
    """The panel as the stream has stored it."""
    return as_panel_rows(state.panel.read())


def feed_completeness(state: FeedState) -> DataFrame:
    """Per price date: funds with a valid on-time record, and valid records that were late."""
    return state.arrivals.read().groupBy("price_date").agg(
        F.coalesce(F.max("funds_on_time"), F.count_distinct("fund_id")).alias("funds_on_time"),
        F.count_distinct("record_id").alias("late_records"))


def breach_alerts(state: FeedState) -> DataFrame:
    """Per fund-day with a breaching record: the first alert, and whether the stored price breaches."""
    final = state.panel.read().select("fund_id", "price_date", F.col("daily_return").alias("_final"))
    alerts = state.alerts.read().join(final, ["fund_id", "price_date"], "left")
    still = F.abs("_final") > F.col("cssf_threshold")
    return alerts.select(
        "fund_id", "price_date", F.col("received_at").alias("first_alert_at"),
        F.col("daily_return").alias("alert_return"), "cssf_threshold",
        F.coalesce(still & ~F.isnan("_final"), F.lit(False)).alias("still_breaching"))
