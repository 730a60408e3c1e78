"""Declared schemas of the raw inputs and of the three stored tables."""

from pyspark.sql import types as T

FUND_RECORDS = T.StructType([
    T.StructField("fund_id", T.LongType()),
    T.StructField("fund_name", T.StringType()),
    T.StructField("fund_type", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("benchmark", T.StringType()),
    T.StructField("cssf_threshold", T.DoubleType()),
    T.StructField("initial_nav", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

NAV_PRICES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("total_net_assets", T.DoubleType()),
    T.StructField("shares_outstanding", T.DoubleType()),
    T.StructField("nav_value", T.DoubleType()),
    T.StructField("benchmark_return", T.DoubleType()),
    T.StructField("daily_return", T.DoubleType()),
    T.StructField("market_regime", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

FAULT_PLAN = T.StructType([
    T.StructField("plan_idx", T.LongType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("description", T.StringType()),
])

REGIME_SEGMENTS = T.StructType([
    T.StructField("segment_idx", T.LongType()),
    T.StructField("market_regime", T.StringType()),
    T.StructField("duration", T.IntegerType()),
])

MODEL_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("response_text", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

RAW_SCHEMAS = {
    "fund_records": FUND_RECORDS,
    "nav_prices": NAV_PRICES,
    "fault_plan": FAULT_PLAN,
    "regime_segments": REGIME_SEGMENTS,
    "model_responses": MODEL_RESPONSES,
}

# The fund dimension, as loaded from fund_records.
DIM_FUND = T.StructType([
    T.StructField("fund_id", T.LongType(), False),
    T.StructField("fund_name", T.StringType(), False),
    T.StructField("fund_type", T.StringType(), False),
    T.StructField("asset_class", T.StringType(), False),
    T.StructField("base_currency", T.StringType()),
    T.StructField("benchmark", T.StringType()),
    T.StructField("cssf_threshold", T.DoubleType(), False),
    T.StructField("initial_nav", T.DoubleType(), False),
    T.StructField("created_at", T.TimestampNTZType()),
])

# The daily NAV panel with its features and fault labels.
FACT_NAV_PRICING = T.StructType([
    T.StructField("nav_id", T.LongType(), False),
    T.StructField("fund_id", T.LongType()),
    T.StructField("price_date", T.DateType(), False),
    T.StructField("total_net_assets", T.DoubleType()),
    T.StructField("shares_outstanding", T.DoubleType()),
    T.StructField("nav_value", T.DoubleType(), False),
    T.StructField("benchmark_return", T.DoubleType()),
    T.StructField("daily_return", T.DoubleType()),
    T.StructField("rolling_volatility", T.DoubleType()),
    T.StructField("tracking_error", T.DoubleType()),
    T.StructField("drawdown", T.DoubleType()),
    T.StructField("return_7d_avg", T.DoubleType()),
    T.StructField("market_regime", T.StringType()),
    T.StructField("is_injected_anomaly", T.BooleanType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Flagged fund-days with their scores and rationale.
FACT_ANOMALIES = T.StructType([
    T.StructField("anomaly_id", T.LongType(), False),
    T.StructField("nav_id", T.LongType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("price_date", T.DateType(), False),
    T.StructField("nav_value", T.DoubleType()),
    T.StructField("daily_return", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("isolation_score", T.DoubleType()),
    T.StructField("lof_score", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("is_statistical_flag", T.BooleanType()),
    T.StructField("is_cssf_breach", T.BooleanType()),
    T.StructField("cssf_threshold", T.DoubleType()),
    T.StructField("breach_magnitude", T.DoubleType()),
    T.StructField("market_regime", T.StringType()),
    T.StructField("anomaly_cause", T.StringType()),
    T.StructField("llm_rationale", T.StringType()),
    T.StructField("llm_confidence", T.StringType()),
    T.StructField("reviewed", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Fund records rejected by the fund master load, one row per reason.
FUND_REJECTIONS = T.StructType([
    T.StructField("fund_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])

# Feed records rejected by the panel load, one row per reason.
FEED_REJECTIONS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])

# Per-fund detector counts of the last detection run.
FLAG_COUNTS = T.StructType([
    T.StructField("fund_id", T.LongType()),
    T.StructField("scored_rows", T.LongType()),
    T.StructField("breach_rows", T.LongType()),
    T.StructField("z_rows", T.LongType()),
    T.StructField("flagged_rows", T.LongType()),
])

# Each fund's fitted detectors: statistics, trees, training points and the scores that mark the worst share.
DETECTOR_MODELS = T.StructType([
    T.StructField("fund_id", T.LongType()),
    T.StructField("trained_rows", T.IntegerType()),
    T.StructField("trained_to", T.DateType()),
    T.StructField("return_mean", T.DoubleType()),
    T.StructField("return_deviation", T.DoubleType()),
    T.StructField("feature_means", T.ArrayType(T.DoubleType())),
    T.StructField("feature_deviations", T.ArrayType(T.DoubleType())),
    T.StructField("sample_size", T.IntegerType()),
    T.StructField("tree_features", T.ArrayType(T.ByteType())),
    T.StructField("tree_values", T.ArrayType(T.DoubleType())),
    T.StructField("tree_children", T.ArrayType(T.IntegerType())),
    T.StructField("points", T.ArrayType(T.DoubleType())),
    T.StructField("k_distances", T.ArrayType(T.DoubleType())),
    T.StructField("densities", T.ArrayType(T.DoubleType())),
    T.StructField("forest_cut", T.DoubleType()),
    T.StructField("density_cut", T.DoubleType()),
])

STORED_TABLES = {
    "dim_fund": DIM_FUND,
    "fact_nav_pricing": FACT_NAV_PRICING,
    "fact_anomalies": FACT_ANOMALIES,
}

# Columns kept in a table's files beside the declared ones: which feed record a panel row came from.
LINEAGE = {
    "fact_nav_pricing": [T.StructField("record_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType())],
}

# Rows that a reader takes into memory at once, for tables with very long rows: a fund's detectors fill over 100 KB.
ROW_GROUP_ROWS = {"detector_models": 32}

# Declared string lengths of the stored tables (VARCHAR(n) in the DDL).
VARCHAR_LENGTHS = {
    "fund_name": 100,
    "fund_type": 50,
    "asset_class": 50,
    "base_currency": 10,
    "benchmark": 100,
    "market_regime": 20,
    "anomaly_type": 50,
    "anomaly_cause": 50,
    "llm_confidence": 20,
}


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, with declared string lengths."""
    parts = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StringType) and field.name in VARCHAR_LENGTHS:
            sql_type = f"VARCHAR({VARCHAR_LENGTHS[field.name]})"
        else:
            sql_type = field.dataType.simpleString().upper()
        parts.append(f"{field.name} {sql_type}" + ("" if field.nullable else " NOT NULL"))
    return ", ".join(parts)
