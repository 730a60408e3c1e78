-- Rolling features over each fund's rows in date order, hidden where the
-- 20-row volatility is not yet defined.
features_raw AS (
    SELECT *,
           CASE WHEN count(daily_return) OVER w20 = 20 THEN stddev_samp(daily_return) OVER w20 END AS vol,
           CASE WHEN count(daily_return - benchmark_return) OVER w20 = 20
                THEN stddev_samp(daily_return - benchmark_return) OVER w20 END AS te,
           max(nav_value) OVER w60 AS peak,
           CASE WHEN count(daily_return) OVER w7 = 7 THEN avg(daily_return) OVER w7 END AS avg7
    FROM panel
    WINDOW w20 AS (PARTITION BY fund_id ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w60 AS (PARTITION BY fund_id ORDER BY price_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
           w7 AS (PARTITION BY fund_id ORDER BY price_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
featured AS (
    SELECT *,
           vol AS rolling_volatility,
           CASE WHEN vol IS NOT NULL THEN te END AS tracking_error,
           CASE WHEN vol IS NOT NULL AND peak <> 0 THEN (nav_value - peak) / peak END AS drawdown,
           CASE WHEN vol IS NOT NULL THEN avg7 END AS return_7d_avg
    FROM features_raw
)
