-- needs: fund_dimension, nav_panel, rolling_features
-- 20-row sample deviation of active returns.
SELECT fund_id, price_date, te AS tracking_error FROM features_raw
