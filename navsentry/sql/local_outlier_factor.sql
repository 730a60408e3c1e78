-- needs: fund_dimension, nav_panel, rolling_features, scoring_rows, standardized_features
-- Local outlier factor by a self-join of each fund's rows: k = min(20, n - 1) nearest other rows,
-- ties to the earlier date; reach(p, o) = max(kdist(o), d(p, o)); lrd = 1 / (mean reach + 1e-10).
sized AS (SELECT *, count(*) OVER (PARTITION BY fund_id) AS n FROM std),
pairs AS (
    SELECT p.fund_id, p.price_date AS p_date, o.price_date AS o_date, least(20, p.n - 1) AS k,
           sqrt((p.s_return - o.s_return) * (p.s_return - o.s_return)
                + (p.s_volatility - o.s_volatility) * (p.s_volatility - o.s_volatility)
                + (p.s_tracking_error - o.s_tracking_error) * (p.s_tracking_error - o.s_tracking_error)
                + (p.s_drawdown - o.s_drawdown) * (p.s_drawdown - o.s_drawdown)) AS dist
    FROM sized p JOIN sized o ON p.fund_id = o.fund_id AND p.price_date <> o.price_date
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fund_id, p_date ORDER BY dist, o_date) AS r FROM pairs
),
neighbours AS (SELECT * FROM ranked WHERE r <= k),
kdist AS (SELECT fund_id, p_date AS o_date, dist AS k_distance FROM neighbours WHERE r = k),
lrd AS (
    SELECT nb.fund_id, nb.p_date, 1.0 / (avg(greatest(kd.k_distance, nb.dist)) + 1e-10) AS lrd
    FROM neighbours nb JOIN kdist kd ON kd.fund_id = nb.fund_id AND kd.o_date = nb.o_date
    GROUP BY nb.fund_id, nb.p_date
),
lof AS (
    SELECT nb.fund_id, nb.p_date, avg(lo.lrd) / max(lp.lrd) AS raw_lof
    FROM neighbours nb
    JOIN lrd lo ON lo.fund_id = nb.fund_id AND lo.p_date = nb.o_date
    JOIN lrd lp ON lp.fund_id = nb.fund_id AND lp.p_date = nb.p_date
    GROUP BY nb.fund_id, nb.p_date
)
SELECT s.fund_id, s.price_date, l.raw_lof
FROM std s LEFT JOIN lof l ON l.fund_id = s.fund_id AND l.p_date = s.price_date
