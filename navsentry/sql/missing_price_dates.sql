-- needs: fund_dimension, nav_panel
-- Unpriced weekdays inside each fund's priced life, with the run they belong to.
life AS (SELECT fund_id, min(price_date) AS first_date, max(price_date) AS last_date FROM panel GROUP BY fund_id),
weekdays AS (
    SELECT d::DATE AS price_date, row_number() OVER (ORDER BY d) AS wn
    FROM (SELECT unnest(generate_series((SELECT min(price_date) FROM panel)::TIMESTAMP,
                                        (SELECT max(price_date) FROM panel)::TIMESTAMP,
                                        INTERVAL 1 DAY)) AS d)
    WHERE isodow(d) <= 5
),
missing AS (
    SELECT l.fund_id, w.price_date, w.wn
    FROM life l JOIN weekdays w ON w.price_date BETWEEN l.first_date AND l.last_date
    LEFT JOIN panel p ON p.fund_id = l.fund_id AND p.price_date = w.price_date
    WHERE p.fund_id IS NULL
),
runs AS (
    SELECT *, wn - row_number() OVER (PARTITION BY fund_id ORDER BY wn) AS grp FROM missing
)
SELECT fund_id, price_date,
       min(price_date) OVER (PARTITION BY fund_id, grp) AS gap_start,
       (count(*) OVER (PARTITION BY fund_id, grp))::INTEGER AS gap_len
FROM runs
