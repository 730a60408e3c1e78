-- needs: fund_dimension, nav_panel
-- Per price date: funds with a valid record received within 3 days of midnight, and valid late records.
recs AS (
    SELECT DISTINCT record_id, fund_id, price_date, received_at,
           received_at < price_date::TIMESTAMP + INTERVAL 3 DAY AS on_time
    FROM valid_records
)
SELECT price_date,
       count(DISTINCT CASE WHEN on_time THEN fund_id END)::BIGINT AS funds_on_time,
       count(DISTINCT CASE WHEN NOT on_time THEN record_id END)::BIGINT AS late_records
FROM recs GROUP BY price_date
