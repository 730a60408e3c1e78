-- needs:
-- Re-deliveries and restated days per fund.
per_day AS (
    SELECT fund_id, price_date, count(*) AS deliveries, count(DISTINCT record_id) AS records
    FROM nav_prices GROUP BY fund_id, price_date
)
SELECT fund_id, sum(deliveries)::BIGINT AS delivered_rows, sum(records)::BIGINT AS distinct_records,
       (sum(deliveries) - sum(records))::BIGINT AS repeated_deliveries,
       count(*)::BIGINT AS priced_days, count_if(records > 1)::BIGINT AS restated_days
FROM per_day GROUP BY fund_id
