-- needs: fund_dimension
-- The panel built only from records received by 2023-12-31 23:59:59.999999.
known AS (
    SELECT * FROM nav_prices
    WHERE received_at <= TIMESTAMP '2023-12-31 23:59:59.999999'
      AND fund_id IS NOT NULL AND nav_value IS NOT NULL AND NOT isnan(nav_value)
      AND fund_id IN (SELECT fund_id FROM funds)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fund_id, price_date ORDER BY received_at DESC, record_id DESC) AS rn
    FROM known
)
SELECT fund_id, price_date, record_id, nav_value,
       CASE WHEN isnan(daily_return) THEN NULL ELSE daily_return END AS daily_return,
       CASE WHEN isnan(benchmark_return) THEN NULL ELSE benchmark_return END AS benchmark_return,
       received_at
FROM ranked WHERE rn = 1
