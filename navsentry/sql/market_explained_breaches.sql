-- needs: fund_dimension, nav_panel, rolling_features, scoring_rows
-- Breaches against each fund's least-squares line on its benchmark.
line AS (
    SELECT fund_id, regr_slope(daily_return, benchmark_return) AS beta, regr_intercept(daily_return, benchmark_return) AS alpha
    FROM breach WHERE daily_return IS NOT NULL AND benchmark_return IS NOT NULL
    GROUP BY fund_id HAVING count(*) >= 20 AND count(DISTINCT benchmark_return) > 1
)
SELECT fund_id, price_date, daily_return, benchmark_return, beta, alpha + beta * benchmark_return AS expected_return,
       daily_return - (alpha + beta * benchmark_return) AS unexplained_return,
       abs(daily_return - (alpha + beta * benchmark_return)) > cssf_threshold AS is_unexplained
FROM breach LEFT JOIN line USING (fund_id) WHERE is_cssf_breach
