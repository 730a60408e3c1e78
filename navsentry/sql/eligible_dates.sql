-- needs: fund_dimension, nav_panel
-- Panel dates except the first and last 30.
dates AS (
    SELECT price_date, (row_number() OVER (ORDER BY price_date) - 1)::INTEGER AS day_idx,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT price_date FROM panel)
)
SELECT price_date, day_idx FROM dates WHERE day_idx >= 30 AND day_idx < n - 30
