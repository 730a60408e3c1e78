"""Labelled fault injection: plant known pricing errors into a NAV panel.

A fault plan lists entries (fund, type, magnitude).  Each valid entry gets a
planting date drawn from the panel's eligible dates; price shocks scale one
row's NAV, stale prices hold a fund's NAV flat over a run of dates.  Detectors
can then be measured against the labels.

Tables whose size follows the date range (eligible dates, the list of panel
dates) are broadcast without a count; the plan grows with the data, so it is
joined through a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navsentry.functions.columns import SHOCK_TYPES, canonical_fault_type, round_half_even
from navsentry.operators.joins import bounded_broadcast, small_side
from navsentry.operators.ranking import with_row_number
from navsentry.session import checkpoint_dir

EDGE_DATES = 30
STALE_EVEN = 5
STALE_ODD = 7

LABEL_COLUMNS = ["fund_id", "price_date", "plan_idx", "nav_value", "daily_return",
                 "is_injected_anomaly", "anomaly_type"]


def panel_dates(panel: DataFrame) -> DataFrame:
    """Distinct panel dates over all funds, ascending, numbered ``day_idx`` from 0.

    At most one row per calendar date, so the numbering window is small.
    """
    dates = panel.select("price_date").distinct()
    return dates.select("price_date",
                        (F.row_number().over(Window.orderBy("price_date")) - 1)
                        .cast("int").alias("day_idx"))


def eligible_dates(panel: DataFrame, edge: int = EDGE_DATES) -> DataFrame:
    """Panel dates except the first and last ``edge``; empty with ``2 * edge`` or fewer."""
    dated = panel_dates(panel)
    total = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return (dated.withColumn("_n", total)
            .filter((F.col("day_idx") >= edge) & (F.col("day_idx") < F.col("_n") - edge))
            .select("price_date", "day_idx"))


def valid_plan(plan: DataFrame) -> DataFrame:
    """Plan entries with a known fault type, written canonically."""
    return (plan.withColumn("anomaly_type", canonical_fault_type("anomaly_type"))
            .filter(F.col("anomaly_type").isNotNull())
            .select("plan_idx", "fund_id", "anomaly_type", "magnitude"))


def plan_dates(plan: DataFrame, eligible: DataFrame, seed: int = 99) -> DataFrame:
    """Give each valid entry a planting date by seeded sampling without replacement.

    Entries are put in a seeded random order (a hash of seed and ``plan_idx``)
    and numbered; dates are put in their own seeded order.  Entry ``r`` takes
    date ``r mod E``, so no date is used more than ``ceil(N / E)`` times.
    """
    entries = valid_plan(plan)
    n_dates = eligible.count()
    if n_dates == 0:
        return entries.withColumn("fault_date", F.lit(None).cast("date")).limit(0)
    date_order = Window.orderBy(F.xxhash64(F.lit(seed), "price_date"), "price_date")
    dates = eligible.select(
        F.col("price_date").alias("fault_date"),
        (F.row_number().over(date_order) - 1).cast("long").alias("_slot"))
    numbered = with_row_number(entries, [F.xxhash64(F.lit(seed), "plan_idx"), F.col("plan_idx")],
                               "_rank", start=0)
    return (numbered.withColumn("_slot", F.pmod(F.col("_rank"), F.lit(n_dates)).cast("long"))
            .join(bounded_broadcast(dates), "_slot")
            .select("plan_idx", "fund_id", "anomaly_type", "magnitude", "fault_date"))


def _latest_entry(entries: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the entry with the highest ``plan_idx``."""
    cols = [c for c in entries.columns if c not in key]
    return (entries.groupBy(*key)
            .agg(F.max_by(F.struct(*cols), F.col("plan_idx")).alias("e"))
            .select(*key, "e.*"))


def inject_shock(panel: DataFrame, dated_plan: DataFrame) -> DataFrame:
    """Rows changed by price-shock entries: NAV x (1 + m) to 6 places, return m, labelled.

    Entries without a panel row on their date are skipped; where several hit
    one row the highest ``plan_idx`` wins, applied to the original NAV.
    """
    shocks = dated_plan.filter(F.col("anomaly_type").isin(SHOCK_TYPES)
                               & F.col("magnitude").isNotNull())
    hits = _latest_entry(shocks.withColumnRenamed("fault_date", "price_date"),
                         ["fund_id", "price_date"])
    return (panel.select("fund_id", "price_date", "nav_value")
            .join(small_side(hits), ["fund_id", "price_date"], "inner")
            .select("fund_id", "price_date", "plan_idx",
                    round_half_even(F.col("nav_value") * (F.lit(1.0) + F.col("magnitude")), 6)
                    .alias("nav_value"),
                    F.col("magnitude").alias("daily_return"),
                    F.lit(True).alias("is_injected_anomaly"),
                    "anomaly_type"))


def inject_stale(panel: DataFrame, dated_plan: DataFrame) -> DataFrame:
    """Rows changed by stale-price entries.

    The run is the 5 (even ``plan_idx``) or 7 (odd) consecutive panel dates of
    all funds from the start date, cut at the last date; the fund's rows on
    those dates take the start row's original NAV and a zero return.  Entries
    whose start row is missing are skipped; overlapping runs go to the
    highest ``plan_idx``.
    """
    dates = bounded_broadcast(panel_dates(panel))
    last_idx = F.max("day_idx").over(Window.partitionBy(F.lit(0)))
    stale = dated_plan.filter(F.col("anomaly_type") == "stale_price")
    start_rows = panel.select("fund_id", F.col("price_date").alias("fault_date"),
                              F.col("nav_value").alias("held_nav"))
    starts = (start_rows.join(small_side(stale), ["fund_id", "fault_date"], "inner")
              .join(dates.withColumnRenamed("price_date", "fault_date"), "fault_date", "inner"))
    run_len = F.when(F.pmod("plan_idx", F.lit(2)) == 0, F.lit(STALE_EVEN)).otherwise(F.lit(STALE_ODD))
    days = starts.select("plan_idx", "fund_id", "held_nav",
                         F.explode(F.sequence("day_idx", F.col("day_idx") + run_len - 1))
                         .alias("day_idx"))
    covered = (days.join(dates.withColumn("_last", last_idx), "day_idx", "inner")
               .filter(F.col("day_idx") <= F.col("_last"))
               .select("fund_id", "price_date", "plan_idx", "held_nav"))
    winners = _latest_entry(covered, ["fund_id", "price_date"])
    return (panel.select("fund_id", "price_date")
            .join(small_side(winners), ["fund_id", "price_date"], "inner")
            .select("fund_id", "price_date", "plan_idx",
                    F.col("held_nav").alias("nav_value"),
                    F.lit(0.0).alias("daily_return"),
                    F.lit(True).alias("is_injected_anomaly"),
                    F.lit("stale_price").alias("anomaly_type")))


def apply_labels(panel: DataFrame, changes: DataFrame) -> DataFrame:
    """The whole panel with changed rows replaced; the highest ``plan_idx`` wins a row."""
    winners = _latest_entry(changes.select(*LABEL_COLUMNS), ["fund_id", "price_date"])
    upd = winners.select("fund_id", "price_date",
                         F.col("nav_value").alias("_nav"), F.col("daily_return").alias("_ret"),
                         F.col("anomaly_type").alias("_type"), F.lit(True).alias("_hit"))
    merged = panel.join(upd, ["fund_id", "price_date"], "left")
    hit = F.col("_hit").isNotNull()
    return (merged.withColumns({
        "nav_value": F.when(hit, F.col("_nav")).otherwise(F.col("nav_value")),
        "daily_return": F.when(hit, F.col("_ret")).otherwise(F.col("daily_return")),
        "is_injected_anomaly": F.when(hit, F.lit(True)).otherwise(F.col("is_injected_anomaly")),
        "anomaly_type": F.when(hit, F.col("_type")).otherwise(F.col("anomaly_type")),
    }).drop("_nav", "_ret", "_type", "_hit"))


def fault_injection(panel: DataFrame, plan: DataFrame, seed: int = 99) -> DataFrame:
    """The whole panel with the plan's faults planted and labelled.

    The panel feeds the eligible dates, both injections and the final merge,
    and the dated plan feeds both injections, so each is computed once into
    the checkpoint folder instead of once per use.
    """
    checkpoint_dir(panel.sparkSession)
    panel = panel.checkpoint(eager=True)
    dated = plan_dates(plan, eligible_dates(panel), seed).checkpoint(eager=True)
    return inject_dated(panel, dated)


def inject_dated(panel: DataFrame, dated_plan: DataFrame) -> DataFrame:
    """Plant an already dated plan (see ``plan_dates``) into the panel."""
    changes = inject_shock(panel, dated_plan).unionByName(inject_stale(panel, dated_plan))
    return apply_labels(panel, changes)


def skipped_entries(panel: DataFrame, dated_plan: DataFrame) -> DataFrame:
    """Entries that plant nothing because their fund has no row on the date.

    Shock entries need a row on their date, stale entries a row on their start
    date.  Returns ``plan_idx``, ``fund_id``, ``anomaly_type``, ``fault_date``.
    """
    applicable = dated_plan.filter(
        (F.col("anomaly_type").isin(SHOCK_TYPES) & F.col("magnitude").isNotNull())
        | (F.col("anomaly_type") == "stale_price"))
    rows = panel.select("fund_id", F.col("price_date").alias("fault_date"))
    return (applicable.join(rows, ["fund_id", "fault_date"], "left_anti")
            .select("plan_idx", "fund_id", "anomaly_type", "fault_date"))


def stale_price_runs(panel: DataFrame, min_len: int = 5) -> DataFrame:
    """Runs of at least ``min_len`` consecutive rows of a fund with an unchanged NAV.

    Rows are consecutive in the fund's date order, gaps in dates ignored.  A run
    starts wherever the NAV differs from the previous row's.
    """
    w = Window.partitionBy("fund_id").orderBy("price_date")
    starts = (panel.select("fund_id", "price_date", "nav_value")
              .withColumn("_new", F.coalesce(F.lag("nav_value").over(w) != F.col("nav_value"),
                                             F.lit(True)).cast("int"))
              .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow))))
    return (starts.groupBy("fund_id", "_run")
            .agg(F.min("price_date").alias("run_start"), F.max("price_date").alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("run_len"), F.first("nav_value").alias("nav_value"))
            .filter(F.col("run_len") >= min_len)
            .select("fund_id", "run_start", "run_end", "run_len", "nav_value"))
