"""Bring the stored tables up to date with new, late and restated prices, and say which anomalies that changes.

Prices are compared with the stored ones of their months; only those that win go on.  Features and scores are then
computed again for the funds of these prices, and for funds whose own record was corrected.  A fund's features and scores depend on
no other fund, so the tables end up as one run over all records would leave them.  Each table has only the months written again in which
a row differs: an update without news writes nothing.

The store must keep the panel and the anomalies by month (``MONTHLY``).  Prices of unregistered funds wait in ``waiting_prices``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navsentry.operators import features, funds, panel, rationale, scoring
from navsentry.operators.joins import by_fund
from navsentry.operators.reports import flag_counts
from navsentry.plans import lifecycle, pipeline
from navsentry.plans.store import TableStore, month_of, months_in
from navsentry.schemas import NAV_PRICES
from navsentry.sources.raw import RawTables

KEY = ["fund_id", "price_date"]
PANEL, ANOMALIES, WAITING = "fact_nav_pricing", "fact_anomalies", "waiting_prices"
MONTHLY = (PANEL, ANOMALIES)


def _without(df: DataFrame, other: DataFrame, key: list[str]) -> DataFrame:
    return df.join(other.select(*key), key, "left_anti")


def _panel_rows(rows: DataFrame, run_time) -> DataFrame:
    """Winning records as rows of the panel table, features still to come."""
    empty = {f: F.lit(None).cast("double") for f in features.FEATURES}
    return rows.withColumns(empty | {"created_at": F.lit(run_time).cast("timestamp_ntz")})


def store_panel(store: TableStore, records: DataFrame, run_time) -> None:
    """Store the panel of ``records``, with its features, for the funds of the stored dimension."""
    built = panel.nav_panel(records, store.read("dim_fund"))
    store.replace(PANEL, features.with_features(by_fund(_panel_rows(built, run_time))))


def winning_prices(store: TableStore, records: DataFrame, run_time) -> DataFrame:
    """The panel rows that ``records`` add to the stored panel or replace there, with ``action`` (inserted or updated).

    Records that lose to a stored one, repeated deliveries and invalid records give no row.
    """
    valid = panel.accepted_only(panel.priced_records(records), store.read("dim_fund"))
    new = store.materialize(panel.latest_records(valid))
    old = store.rows(PANEL, months_in(new)).select(*KEY, panel.winner_order().alias("_old"), F.col("created_at").alias("_created"))
    won = new.join(old, KEY, "left").filter(F.col("_old").isNull() | (panel.winner_order() > F.col("_old")))
    action = F.when(F.col("_old").isNull(), "inserted").otherwise("updated").alias("action")
    rows = _panel_rows(panel.as_panel_rows(won.withColumn("action", action), extra=["action", "_created"]), run_time)
    return store.materialize(rows.withColumn("created_at", F.coalesce("_created", "created_at")).drop("_created"))


def merge_months(store: TableStore, won: DataFrame) -> DataFrame:
    """Put the winning prices into the stored panel and report on each month of it.

    One row per month: ``rows_before``, ``inserted_rows``, ``updated_rows`` and ``is_rewritten``.
    """
    month = F.trunc("price_date", "month").alias("month")
    before = store.materialize(store.rows(PANEL).groupBy(month).agg(F.count(F.lit(1)).alias("rows_before")))
    months = months_in(won)
    if months:
        stay = _without(store.rows(PANEL, months), won, KEY)
        store.replace_months(PANEL, stay.unionByName(won.drop("action")), months)
    changes = won.groupBy(month).agg(F.count_if(F.col("action") == "inserted").alias("inserted_rows"),
                                     F.count_if(F.col("action") == "updated").alias("updated_rows"))
    counts = ["rows_before", "inserted_rows", "updated_rows"]
    return (before.join(changes, "month", "full").select("month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
            .withColumn("is_rewritten", F.col("inserted_rows") + F.col("updated_rows") > 0))


def _replace_funds(store: TableStore, table: str, affected: DataFrame, rows: DataFrame) -> None:
    """Make ``rows`` all that a monthly table has of the ``affected`` funds, writing only months in which a row differs."""
    old = store.rows(table).join(affected, "fund_id", "left_semi")
    # A hash passes over NULLs, so what is missing counts by itself.
    compared = [F.col(f.name).cast(f.dataType) for f in old.schema if f.name != "created_at"]
    content = F.xxhash64(*compared, *[c.isNull() for c in compared]).alias("_content")
    both = old.select(*KEY, content).unionByName(rows.select(*KEY, content))
    months = months_in(both.groupBy(*KEY, "_content").agg(F.count(F.lit(1)).alias("n")).filter("n = 1"))
    if months:
        others = _without(store.rows(table, months), affected, ["fund_id"])
        store.replace_months(table, others.unionByName(rows.filter(month_of().isin(months)).select(*others.columns)), months)


def _corrected_funds(store: TableStore, raw: RawTables) -> DataFrame:
    """Funds whose row in the stored dimension differs from what their record gives now; the stored rows are replaced."""
    old, new = store.materialize(store.read("dim_fund")), store.materialize(funds.fund_master_load(raw.fund_records))
    differ = store.materialize(old.exceptAll(new).unionByName(new.exceptAll(old)).select("fund_id").distinct())
    if not differ.isEmpty():
        pipeline.load_funds(store, raw)
    return differ


def _keep_waiting(store: TableStore, records: DataFrame) -> None:
    """Store prices of funds that are not registered yet."""
    store.create(WAITING, NAV_PRICES)
    unknown = _without(panel.priced_records(records), store.read("dim_fund"), ["fund_id"])
    unknown = store.materialize(_without(unknown, store.read(WAITING), ["record_id"]).dropDuplicates(["record_id"]))
    if not unknown.isEmpty():
        store.append(WAITING, unknown)


def first_run(store: TableStore, raw: RawTables, records: DataFrame, outcomes: DataFrame, run_time,
              params: scoring.DetectorParams = scoring.DetectorParams()) -> None:
    """Store funds, panel, features and anomalies of ``records``, with the rationales in ``outcomes``."""
    lifecycle.create_all(store)
    pipeline.load_funds(store, raw)
    store.create(WAITING, NAV_PRICES)
    store.empty(WAITING)
    _keep_waiting(store, records)
    store_panel(store, records, run_time)
    pipeline.detect_anomalies(store, params, run_time)
    pipeline.apply_rationales(store, outcomes)


def _with_earlier_work(anomalies: DataFrame, before: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Anomalies with what was added to them before, and with finished rationales where they have none."""
    work = pipeline.FINISHED_WORK
    done = outcomes.filter("status != 'pending'").select(*KEY, F.col("llm_rationale").alias("_text"), F.col("llm_confidence").alias("_sure"))
    old = before.select(*KEY, *[F.col(c).alias(f"_old_{c}") for c in work])

    def answered(c: str, new: str) -> Column:
        return F.when(F.col("_old_llm_rationale").isNull(), F.col(new)).otherwise(F.col(f"_old_{c}"))

    return (anomalies.join(old, KEY, "left").join(done, KEY, "left")
            .withColumns({c: F.coalesce(f"_old_{c}", c) for c in work}
                         | {"llm_rationale": answered("llm_rationale", "_text"), "llm_confidence": answered("llm_confidence", "_sure")})
            .select(*anomalies.columns))


def update(store: TableStore, raw: RawTables, records: DataFrame, outcomes: DataFrame, run_time,
           params: scoring.DetectorParams = scoring.DetectorParams()) -> DataFrame:
    """Bring ``records`` into all tables; one row per anomaly before or after: ``new``, ``kept`` or ``withdrawn``."""
    before = store.rows(ANOMALIES)
    corrected = _corrected_funds(store, raw)
    waiting = store.read(WAITING).join(corrected, "fund_id", "left_semi")
    won = winning_prices(store, records.unionByName(waiting), run_time)
    _keep_waiting(store, records)
    affected = store.materialize(won.select("fund_id").unionByName(corrected).distinct())
    if not affected.isEmpty():
        dim = store.read("dim_fund")
        stored = _without(store.rows(PANEL).join(affected, "fund_id", "left_semi"), won, KEY)
        rows = panel.accepted_only(stored.unionByName(won.drop("action")), dim)
        rows = store.materialize(features.with_features(by_fund(rows)))
        _replace_funds(store, PANEL, affected, rows)

        scored = store.materialize(scoring.score(scoring.scoring_input(by_fund(rows), dim), params))
        found = _with_earlier_work(pipeline.anomaly_rows(scored, run_time), before, outcomes)
        _replace_funds(store, ANOMALIES, affected, store.materialize(found))
        counts = flag_counts(scored, params.z_threshold).filter(F.col("fund_id").isNotNull())
        store.replace("flag_counts", _without(store.read("flag_counts"), affected, ["fund_id"]).unionByName(counts))
    pipeline.apply_rationales(store, outcomes)
    return anomaly_changes(before, store.rows(ANOMALIES), store.rows(PANEL), outcomes)


def anomaly_changes(before: DataFrame, after: DataFrame, panel_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every anomaly of two states of the table with its status, its return in the panel and its rationale."""
    was = before.select(*KEY, F.lit(True).alias("_was"))
    now = after.select(*KEY, F.lit(True).alias("_is"), "is_cssf_breach")
    status = F.when(F.col("_was").isNull(), "new").when(F.col("_is").isNull(), "withdrawn").otherwise("kept")
    return (was.join(now, KEY, "full").join(panel_rows.select(*KEY, "daily_return"), KEY, "left")
            .join(outcomes.select(*KEY, "llm_rationale", "llm_confidence"), KEY, "left")
            .select(*KEY, status.alias("status"), "daily_return", F.coalesce("is_cssf_breach", F.lit(False)).alias("is_cssf_breach"),
                    "llm_rationale", "llm_confidence"))


def resolved(responses: DataFrame, store: TableStore) -> DataFrame:
    """One outcome per anomaly from the model responses, computed once."""
    return store.materialize(rationale.rationale_apply(responses).select(*KEY, "llm_rationale", "llm_confidence", "status"))
