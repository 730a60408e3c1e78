-- needs: fund_dimension, nav_panel, feed_calendar
-- Timeline regime of each panel row.
laid AS (
    SELECT segment_idx, market_regime, duration,
           coalesce(sum(duration) OVER (ORDER BY segment_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_idx
    FROM regime_segments
),
days AS (
    SELECT c.price_date, l.segment_idx, l.market_regime
    FROM calendar c JOIN laid l ON c.day_idx >= l.start_idx AND c.day_idx < l.start_idx + l.duration
)
SELECT p.fund_id, p.price_date, d.segment_idx, d.market_regime
FROM panel p LEFT JOIN days d USING (price_date)
