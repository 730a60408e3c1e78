"""Create and reset the three stored tables and the four reporting views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from navsentry.plans.store import TableStore
from navsentry.schemas import STORED_TABLES

TABLES = ["dim_fund", "fact_nav_pricing", "fact_anomalies"]


def view_sql(store: TableStore) -> dict[str, str]:
    """Definitions of the reporting views over a store's tables."""
    a, f, n = (store.name(t) for t in ("fact_anomalies", "dim_fund", "fact_nav_pricing"))
    return {
        # Each anomaly with its fund and the fault label of its panel row.
        "v_anomaly_dashboard": f"""
            SELECT a.anomaly_id, a.fund_id, f.fund_name, f.fund_type, f.asset_class, f.benchmark,
                   a.price_date, a.nav_value, a.daily_return, a.z_score, a.isolation_score,
                   a.lof_score, a.risk_score, a.is_statistical_flag, a.is_cssf_breach,
                   a.cssf_threshold, a.breach_magnitude, a.market_regime,
                   n.is_injected_anomaly, n.anomaly_type, a.llm_rationale, a.llm_confidence,
                   a.reviewed
            FROM {a} a
            JOIN {f} f ON a.fund_id = f.fund_id
            LEFT JOIN {n} n ON a.fund_id = n.fund_id AND a.price_date = n.price_date""",
        # Breaches per fund.
        "v_cssf_breach_summary": f"""
            SELECT a.fund_id, f.fund_name, f.fund_type, COUNT(*) AS breach_count,
                   AVG(a.breach_magnitude) AS mean_breach_magnitude,
                   MAX(a.breach_magnitude) AS max_breach_magnitude,
                   AVG(a.risk_score) AS mean_risk_score
            FROM {a} a JOIN {f} f ON a.fund_id = f.fund_id
            WHERE a.is_cssf_breach
            GROUP BY a.fund_id, f.fund_name, f.fund_type""",
        # Scored rows, anomalies and breaches per month and fund class.
        "v_monthly_trend": f"""
            SELECT CAST(trunc(n.price_date, 'MM') AS DATE) AS month, f.fund_type,
                   COUNT(*) AS scored_rows,
                   COUNT(a.anomaly_id) AS anomalies,
                   COUNT_IF(a.is_cssf_breach) AS breaches,
                   AVG(a.risk_score) AS mean_risk_score
            FROM {n} n
            JOIN {f} f ON n.fund_id = f.fund_id
            LEFT JOIN {a} a ON a.fund_id = n.fund_id AND a.price_date = n.price_date
            WHERE n.rolling_volatility IS NOT NULL
            GROUP BY 1, 2""",
        # Per fund: priced span, latest NAV, mean return and volatility, worst drawdown.
        "v_nav_summary": f"""
            SELECT n.fund_id, f.fund_name, f.fund_type, MIN(n.price_date) AS first_date,
                   MAX(n.price_date) AS last_date, COUNT(*) AS priced_days,
                   MAX_BY(n.nav_value, n.price_date) AS latest_nav,
                   AVG(n.daily_return) AS mean_return,
                   AVG(n.rolling_volatility) AS mean_volatility,
                   MIN(n.drawdown) AS worst_drawdown
            FROM {n} n JOIN {f} f ON n.fund_id = f.fund_id
            GROUP BY n.fund_id, f.fund_name, f.fund_type""",
    }


def create_all(store: TableStore) -> None:
    """Create the tables and views that are absent; existing tables keep their rows."""
    for table in TABLES:
        store.create(table, STORED_TABLES[table])
    for view, sql in view_sql(store).items():
        if not store.view_exists(view):
            store.create_view(view, sql)


def reset_all(store: TableStore) -> None:
    """Drop the four views and the three tables, emptying the tables' files."""
    for view in view_sql(store):
        store.drop_view(view)
    for table in TABLES:
        store.drop(table)


OBJECTS_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("object_kind", T.StringType()),
    T.StructField("column_count", T.IntegerType()),
])


def describe_objects(store: TableStore) -> DataFrame:
    """One row per existing table or view of the store with its column count."""
    rows = []
    for table in TABLES:
        if store.exists(table):
            rows.append((table, "table", len(store.columns(table))))
    for view in view_sql(store):
        if store.view_exists(view):
            rows.append((view, "view", len(store.columns(view))))
    return store.spark.createDataFrame(rows, OBJECTS_SCHEMA)


def table_lifecycle(store: TableStore, reset_first: bool = False) -> DataFrame:
    """Create everything absent (after an optional reset) and list the objects."""
    if reset_first:
        reset_all(store)
    create_all(store)
    return describe_objects(store)
