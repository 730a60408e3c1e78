-- needs: fund_dimension, nav_panel, rolling_features
-- Distance below the 60-row peak, no warm-up rule.
SELECT fund_id, price_date, CASE WHEN peak <> 0 THEN (nav_value - peak) / peak END AS drawdown
FROM features_raw
