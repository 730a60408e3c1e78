-- needs: fund_dimension, nav_panel, rolling_features, scoring_rows, standardized_features
-- Per-fund standardised detector features.
SELECT fund_id, price_date, s_return, s_volatility, s_tracking_error, s_drawdown FROM std
