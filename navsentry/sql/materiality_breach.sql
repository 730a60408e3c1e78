-- needs: fund_dimension, nav_panel, rolling_features, scoring_rows
-- Threshold breach and excess.
SELECT fund_id, price_date, daily_return, cssf_threshold, is_cssf_breach, breach_magnitude FROM breach
