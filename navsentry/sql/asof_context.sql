-- needs: fund_dimension, nav_panel
-- The fund's last seven panel rows on or before each requested fund-day.
probes AS (SELECT DISTINCT fund_id, price_date FROM model_responses),
window_rows AS (
    SELECT q.fund_id, q.price_date, p.daily_return, p.benchmark_return,
           row_number() OVER (PARTITION BY q.fund_id, q.price_date ORDER BY p.price_date DESC) AS k
    FROM probes q JOIN panel p ON p.fund_id = q.fund_id AND p.price_date <= q.price_date
),
ctx AS (
    SELECT fund_id, price_date, count(*) AS n, avg(daily_return) AS avg_ret, avg(benchmark_return) AS avg_bench,
           count(daily_return) AS n_ret, stddev_samp(daily_return) AS sd
    FROM window_rows WHERE k <= 7 GROUP BY fund_id, price_date
)
SELECT q.fund_id, q.price_date, coalesce(c.n, 0)::INTEGER AS rows_used,
       coalesce(c.avg_ret, 0.0) AS avg_ret, coalesce(c.avg_bench, 0.0) AS avg_bench,
       CASE WHEN c.n_ret >= 2 THEN c.sd ELSE 0.0 END AS std_ret
FROM probes q LEFT JOIN ctx c USING (fund_id, price_date)
