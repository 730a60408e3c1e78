-- Detector features with NULL as 0, centred and scaled by the population deviation per fund.
filled AS (
    SELECT fund_id, price_date,
           coalesce(daily_return, 0.0) AS x1, coalesce(rolling_volatility, 0.0) AS x2,
           coalesce(tracking_error, 0.0) AS x3, coalesce(drawdown, 0.0) AS x4
    FROM scoring
),
std AS (
    SELECT fund_id, price_date,
           CASE WHEN max(x1) OVER wf = min(x1) OVER wf THEN 0.0
                ELSE (x1 - avg(x1) OVER wf) / stddev_pop(x1) OVER wf END AS s_return,
           CASE WHEN max(x2) OVER wf = min(x2) OVER wf THEN 0.0
                ELSE (x2 - avg(x2) OVER wf) / stddev_pop(x2) OVER wf END AS s_volatility,
           CASE WHEN max(x3) OVER wf = min(x3) OVER wf THEN 0.0
                ELSE (x3 - avg(x3) OVER wf) / stddev_pop(x3) OVER wf END AS s_tracking_error,
           CASE WHEN max(x4) OVER wf = min(x4) OVER wf THEN 0.0
                ELSE (x4 - avg(x4) OVER wf) / stddev_pop(x4) OVER wf END AS s_drawdown
    FROM filled WINDOW wf AS (PARTITION BY fund_id)
)
