-- needs: fund_dimension, nav_panel
-- The stored panel columns.
SELECT nav_id, fund_id, price_date, total_net_assets, shares_outstanding, nav_value, benchmark_return,
       daily_return, market_regime, is_injected_anomaly, anomaly_type, received_at
FROM panel
