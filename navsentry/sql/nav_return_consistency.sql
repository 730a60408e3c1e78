-- needs: fund_dimension, nav_panel
-- Rows whose stored return differs from the NAV move by more than 1e-6.
moves AS (
    SELECT fund_id, price_date, nav_value, daily_return,
           lag(nav_value) OVER (PARTITION BY fund_id ORDER BY price_date) AS prev_nav
    FROM panel
)
SELECT fund_id, price_date, prev_nav, nav_value, daily_return, nav_value / prev_nav - 1.0 AS implied_return
FROM moves
WHERE prev_nav IS NOT NULL AND prev_nav <> 0 AND daily_return IS NOT NULL
  AND abs((nav_value / prev_nav - 1.0) - daily_return) > 1e-6
