-- needs: fund_dimension, nav_panel, feed_calendar
-- Panel rows whose stored regime differs from the timeline.
laid AS (
    SELECT segment_idx, market_regime, duration,
           coalesce(sum(duration) OVER (ORDER BY segment_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_idx
    FROM regime_segments
),
days AS (
    SELECT c.price_date, l.market_regime AS segment_regime
    FROM calendar c JOIN laid l ON c.day_idx >= l.start_idx AND c.day_idx < l.start_idx + l.duration
)
SELECT p.fund_id, p.price_date, p.market_regime AS stored_regime, d.segment_regime
FROM panel p LEFT JOIN days d USING (price_date)
WHERE p.market_regime IS NULL OR p.market_regime IS DISTINCT FROM d.segment_regime
