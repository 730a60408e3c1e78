-- needs: fund_dimension, nav_panel, rolling_features
-- Per fund: priced span, latest NAV, mean return and volatility, worst drawdown.
SELECT x.fund_id, f.fund_name, f.fund_type, min(x.price_date) AS first_date, max(x.price_date) AS last_date,
       count(*)::BIGINT AS priced_days, arg_max(x.nav_value, x.price_date) AS latest_nav,
       avg(x.daily_return) AS mean_return, avg(x.rolling_volatility) AS mean_volatility,
       min(x.drawdown) AS worst_drawdown
FROM featured x JOIN funds f USING (fund_id)
GROUP BY x.fund_id, f.fund_name, f.fund_type
