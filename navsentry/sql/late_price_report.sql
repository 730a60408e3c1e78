-- needs:
-- Late records (over 2 days) and the longest delay per fund and month.
recs AS (
    SELECT DISTINCT record_id, fund_id, price_date, received_at FROM nav_prices
),
delays AS (
    SELECT fund_id, date_trunc('month', price_date)::DATE AS month,
           (epoch_us(received_at) - epoch_us(price_date::TIMESTAMP)) / 86400000000.0 AS delay
    FROM recs
)
SELECT fund_id, month, count(*)::BIGINT AS records, count_if(delay > 2.0)::BIGINT AS late_records,
       max(delay) AS max_delay_days
FROM delays GROUP BY fund_id, month
