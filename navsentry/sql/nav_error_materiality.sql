-- needs: fund_dimension, nav_panel
-- First delivered against final NAV of fund-days with two or more valid records.
recs AS (
    SELECT record_id, fund_id, price_date, nav_value, received_at,
           row_number() OVER (PARTITION BY fund_id, price_date ORDER BY received_at, record_id) AS k
    FROM (SELECT DISTINCT record_id, fund_id, price_date, nav_value, received_at FROM valid_records)
),
firsts AS (
    SELECT fund_id, price_date, count(*) AS n, max(CASE WHEN k = 1 THEN nav_value END) AS first_nav
    FROM recs GROUP BY fund_id, price_date
)
SELECT x.fund_id, x.price_date, x.first_nav, p.nav_value AS final_nav,
       CASE WHEN p.nav_value <> 0 THEN abs(x.first_nav - p.nav_value) / abs(p.nav_value) END AS nav_error,
       f.cssf_threshold,
       coalesce(CASE WHEN p.nav_value <> 0 THEN abs(x.first_nav - p.nav_value) / abs(p.nav_value) END > f.cssf_threshold, false) AS is_material
FROM firsts x JOIN panel p USING (fund_id, price_date) JOIN funds f USING (fund_id)
WHERE x.n >= 2
