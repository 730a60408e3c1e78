-- Monday-to-Friday dates from the feed's first to last price date, numbered from 0.
calendar AS (
    SELECT d::DATE AS price_date, (row_number() OVER (ORDER BY d) - 1)::INTEGER AS day_idx
    FROM (SELECT unnest(generate_series((SELECT min(price_date) FROM nav_prices)::TIMESTAMP,
                                        (SELECT max(price_date) FROM nav_prices)::TIMESTAMP,
                                        INTERVAL 1 DAY)) AS d)
    WHERE isodow(d) <= 5
)
