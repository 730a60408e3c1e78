-- needs: fund_dimension, nav_panel
-- The panel the stream keeps: the same winners as the batch panel load.
SELECT fund_id, price_date, nav_value, daily_return, benchmark_return, total_net_assets, shares_outstanding,
       market_regime, received_at
FROM panel
