-- needs: fund_dimension, nav_panel
-- First breaching record per fund-day and whether the panel's winner still breaches.
breaching AS (
    SELECT v.fund_id, v.price_date, v.record_id, v.received_at, v.daily_return, f.cssf_threshold,
           row_number() OVER (PARTITION BY v.fund_id, v.price_date ORDER BY v.received_at, v.record_id) AS k
    FROM valid_records v JOIN funds f USING (fund_id)
    WHERE v.daily_return IS NOT NULL AND NOT isnan(v.daily_return) AND abs(v.daily_return) > f.cssf_threshold
)
SELECT b.fund_id, b.price_date, b.received_at AS first_alert_at, b.daily_return AS alert_return, b.cssf_threshold,
       coalesce(abs(p.daily_return) > b.cssf_threshold, false) AS still_breaching
FROM breaching b LEFT JOIN panel p USING (fund_id, price_date)
WHERE b.k = 1
