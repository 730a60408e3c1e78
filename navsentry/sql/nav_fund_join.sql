-- needs: fund_dimension, nav_panel
-- Panel rows with their fund's threshold and type.
SELECT p.fund_id, p.price_date, p.nav_value, p.daily_return, p.benchmark_return, p.market_regime,
       f.cssf_threshold, f.fund_type
FROM panel p JOIN funds f USING (fund_id)
