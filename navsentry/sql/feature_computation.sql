-- needs: fund_dimension, nav_panel, rolling_features
-- All four features, hidden during warm-up.
SELECT fund_id, price_date, rolling_volatility, tracking_error, drawdown, return_7d_avg FROM featured
