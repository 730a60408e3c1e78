-- needs: fund_dimension, nav_panel, rolling_features
-- 7-row mean return, no warm-up rule.
SELECT fund_id, price_date, avg7 AS return_7d_avg FROM features_raw
