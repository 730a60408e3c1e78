-- needs: fund_dimension, nav_panel, feed_calendar
-- Every accepted fund with every calendar date.
SELECT f.fund_id, c.price_date, (p.fund_id IS NOT NULL) AS in_panel
FROM funds f CROSS JOIN calendar c
LEFT JOIN panel p ON p.fund_id = f.fund_id AND p.price_date = c.price_date
