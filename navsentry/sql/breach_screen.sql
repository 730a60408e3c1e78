-- needs: fund_dimension, nav_panel, rolling_features, scoring_rows
-- Breaching fund-days with their excess and z-score.
SELECT fund_id, price_date, fund_type, daily_return, cssf_threshold, breach_magnitude, z_score,
       rolling_volatility
FROM breach WHERE is_cssf_breach
