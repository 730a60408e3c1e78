-- Rows past warm-up with fund attributes, their z-score and materiality breach.
scoring AS (
    SELECT f.nav_id, f.fund_id, f.price_date, f.nav_value, f.daily_return, f.rolling_volatility,
           f.tracking_error, f.drawdown, f.return_7d_avg, f.benchmark_return, f.market_regime,
           d.cssf_threshold, d.fund_type, d.fund_name, d.asset_class
    FROM featured f JOIN funds d USING (fund_id)
    WHERE f.rolling_volatility IS NOT NULL
),
zs AS (
    SELECT *,
           CASE WHEN count(daily_return) OVER wf < 2 THEN NULL
                WHEN stddev_samp(daily_return) OVER wf = 0 THEN 0.0
                ELSE (daily_return - avg(daily_return) OVER wf) / stddev_samp(daily_return) OVER wf
           END AS z_score
    FROM scoring WINDOW wf AS (PARTITION BY fund_id)
),
breach AS (
    SELECT *,
           coalesce(abs(daily_return) > cssf_threshold, false) AS is_cssf_breach,
           CASE WHEN daily_return IS NOT NULL THEN greatest(abs(daily_return) - cssf_threshold, 0.0) END
               AS breach_magnitude
    FROM zs
)
