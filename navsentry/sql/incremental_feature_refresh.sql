-- needs: fund_dimension, nav_panel, rolling_features
-- After the refresh the stored features equal a full recompute over the whole panel.
SELECT fund_id, price_date, rolling_volatility, tracking_error, drawdown, return_7d_avg FROM featured
