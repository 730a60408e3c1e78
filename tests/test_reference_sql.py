"""Each job with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from navsentry import jobs
from navsentry.oracle import ORACLE_SQL
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root

FUND_DAY = ["fund_id", "price_date"]

KEYS = {
    "fund_master_load": ["fund_id"],
    "business_calendar": ["price_date"],
    "eligible_dates": ["price_date"],
    "constraint_violations": ["table_name", "check_name", "column_name"],
    "load_quarantine": ["table_name", "record_key", "reason"],
    "feed_duplicate_report": ["fund_id"],
    "late_price_report": ["fund_id", "month"],
    "regime_breach_rates": ["market_regime", "fund_type"],
    "v_nav_summary": ["fund_id"],
    "daily_feed_completeness_stream": ["price_date"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = str(data_root() / folder)
    result = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duckdb_result(ORACLE_SQL[name], data_dir)
    assert_same(result, expected, KEYS.get(name, FUND_DAY))


DUCKDB_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_and_reference_sql_have_the_same_columns(spark, sf001, name):
    import duckdb

    from tests.compare import RAW_TABLES

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    sql_cols = [(r[0], DUCKDB_TYPES.get(r[1], r[1]))
                for r in con.execute(f"DESCRIBE {ORACLE_SQL[name]}").fetchall()]
    job_cols = [(f.name, f.dataType.simpleString()) for f in getattr(jobs, name)(spark, sf001).schema.fields]
    assert job_cols == sql_cols
