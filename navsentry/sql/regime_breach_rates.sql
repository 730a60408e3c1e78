-- needs: fund_dimension, nav_panel, rolling_features, scoring_rows, feed_calendar
-- Breach counts and rates by timeline regime and fund class.
laid AS (
    SELECT segment_idx, market_regime, duration,
           coalesce(sum(duration) OVER (ORDER BY segment_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_idx
    FROM regime_segments
),
days AS (
    SELECT c.price_date, l.market_regime AS timeline_regime
    FROM calendar c JOIN laid l ON c.day_idx >= l.start_idx AND c.day_idx < l.start_idx + l.duration
)
SELECT d.timeline_regime AS market_regime, b.fund_type, count(*)::BIGINT AS scored_rows,
       count_if(b.is_cssf_breach)::BIGINT AS breaches,
       count_if(b.is_cssf_breach) / count(*) AS breach_rate
FROM breach b LEFT JOIN days d USING (price_date)
GROUP BY d.timeline_regime, b.fund_type
