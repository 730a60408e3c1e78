-- needs: fund_dimension, nav_panel
-- NAV path rebuilt from opening NAV and returns.
SELECT p.fund_id, p.price_date,
       f.initial_nav * product(1.0 + coalesce(p.daily_return, 0.0)) OVER (
           PARTITION BY p.fund_id ORDER BY p.price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav_rebuilt
FROM panel p JOIN funds f USING (fund_id)
