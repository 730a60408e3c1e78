-- needs: fund_dimension, nav_panel
-- Rebuilt NAVs as valuation rows.
rebuilt AS (
    SELECT p.fund_id, p.price_date, p.shares_outstanding, p.daily_return,
           f.initial_nav * product(1.0 + coalesce(p.daily_return, 0.0)) OVER (
               PARTITION BY p.fund_id ORDER BY p.price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav_rebuilt
    FROM panel p JOIN funds f USING (fund_id)
)
SELECT fund_id, price_date,
       round_even(nav_rebuilt * 1e6, 0) / 1e6 AS nav_value,
       round_even(nav_rebuilt * shares_outstanding * 1e2, 0) / 1e2 AS total_net_assets,
       round_even(daily_return * 1e8, 0) / 1e8 AS daily_return,
       false AS is_injected_anomaly, NULL::VARCHAR AS anomaly_type
FROM rebuilt
