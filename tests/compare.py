"""Compare a Spark result with a DuckDB result on a key, with float tolerance."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = ["fund_records", "nav_prices", "fault_plan", "regime_segments", "model_responses"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_by_key(df: pd.DataFrame, key: list[str]) -> dict:
    out = {}
    for rec in df.to_dict("records"):
        k = tuple(_normal(rec[c]) for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = {c: _normal(v) for c, v in rec.items()}
    return out


def assert_same(spark_df: pd.DataFrame, sql_df: pd.DataFrame, key: list[str],
                rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    assert list(spark_df.columns) == list(sql_df.columns), (list(spark_df.columns), list(sql_df.columns))
    left, right = rows_by_key(spark_df, key), rows_by_key(sql_df, key)
    assert left.keys() == right.keys(), (
        f"keys differ: only spark {list(left.keys() - right.keys())[:5]}, "
        f"only sql {list(right.keys() - left.keys())[:5]}")
    bad = []
    for k, row in left.items():
        other = right[k]
        for c, v in row.items():
            w = other[c]
            if isinstance(v, float) or isinstance(w, float):
                if v is None or w is None:
                    ok = v is None and w is None
                else:
                    ok = math.isclose(float(v), float(w), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = v == w
            if not ok:
                bad.append((k, c, v, w))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
