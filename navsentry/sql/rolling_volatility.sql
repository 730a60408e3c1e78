-- needs: fund_dimension, nav_panel, rolling_features
-- 20-row sample deviation of returns.
SELECT fund_id, price_date, vol AS rolling_volatility FROM features_raw
