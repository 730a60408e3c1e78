-- needs: fund_dimension, nav_panel, rolling_features, scoring_rows
-- Rows the detectors score.
SELECT * FROM scoring
