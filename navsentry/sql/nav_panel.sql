-- The daily NAV panel: per fund-day the valid record received last (ties to
-- the highest record_id), NaN as NULL, regime trimmed and lower-cased.
valid_records AS (
    SELECT * FROM nav_prices
    WHERE fund_id IS NOT NULL AND nav_value IS NOT NULL AND NOT isnan(nav_value)
      AND fund_id IN (SELECT fund_id FROM funds)
),
panel_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fund_id, price_date
                                 ORDER BY received_at DESC, record_id DESC) AS rn
    FROM valid_records
),
panel AS (
    SELECT fund_id * 1000000 + (price_date - DATE '1900-01-01') AS nav_id, fund_id, price_date,
           CASE WHEN isnan(total_net_assets) THEN NULL ELSE total_net_assets END AS total_net_assets,
           CASE WHEN isnan(shares_outstanding) THEN NULL ELSE shares_outstanding END AS shares_outstanding,
           nav_value,
           CASE WHEN isnan(benchmark_return) THEN NULL ELSE benchmark_return END AS benchmark_return,
           CASE WHEN isnan(daily_return) THEN NULL ELSE daily_return END AS daily_return,
           lower(regexp_replace(market_regime, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g')) AS market_regime,
           false AS is_injected_anomaly, NULL::VARCHAR AS anomaly_type, received_at, record_id
    FROM panel_ranked WHERE rn = 1
)
