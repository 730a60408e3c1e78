-- needs: fund_dimension, nav_panel, rolling_features, scoring_rows
-- Per-fund z-score of returns.
SELECT fund_id, price_date, z_score FROM zs
