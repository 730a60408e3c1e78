-- needs: fund_dimension, nav_panel
-- The full panel with each key's action against the panel built before 2024-07-01.
old_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fund_id, price_date ORDER BY received_at DESC, record_id DESC) AS k
    FROM valid_records WHERE received_at < TIMESTAMP '2024-07-01 00:00:00'
),
old_panel AS (SELECT fund_id, price_date, record_id AS old_record_id FROM old_ranked WHERE k = 1)
SELECT p.fund_id, p.price_date, p.record_id, p.nav_value, p.daily_return, p.received_at,
       CASE WHEN o.old_record_id IS NULL THEN 'inserted'
            WHEN o.old_record_id <> p.record_id THEN 'updated' ELSE 'unchanged' END AS action
FROM panel p LEFT JOIN old_panel o USING (fund_id, price_date)
