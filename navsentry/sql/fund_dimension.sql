-- The fund dimension: cleaned fund records with their rejection reasons
-- (fund_checks) and the accepted ones (funds).
fund_clean AS (
    SELECT fund_id,
           regexp_replace(fund_name, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g') AS name_t,
           lower(regexp_replace(fund_type, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g')) AS type_l,
           regexp_replace(asset_class, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g') AS asset_t,
           base_currency, benchmark,
           CASE WHEN isnan(cssf_threshold) THEN NULL ELSE cssf_threshold END AS thr_own,
           initial_nav, created_at
    FROM fund_records
),
fund_typed AS (
    SELECT *,
           CASE type_l WHEN 'equity' THEN 'Equity' WHEN 'bond' THEN 'Bond'
                       WHEN 'mixed' THEN 'Mixed' WHEN 'mmf' THEN 'MMF' END AS type_c
    FROM fund_clean
),
fund_thr AS (
    SELECT *,
           coalesce(thr_own, CASE type_c WHEN 'Equity' THEN 0.01::DOUBLE WHEN 'Bond' THEN 0.005::DOUBLE
                                         WHEN 'Mixed' THEN 0.005::DOUBLE WHEN 'MMF' THEN 0.002::DOUBLE END) AS thr
    FROM fund_typed
),
fund_checks AS (
    SELECT *,
           (name_t IS NULL OR name_t = '') AS r_null_name,
           coalesce(length(name_t) > 100, false) AS r_name_too_long,
           type_c IS NULL AS r_unknown_type,
           (asset_t IS NULL OR asset_t = '') AS r_null_asset_class,
           (thr IS NULL OR NOT (thr > 0)) AS r_bad_threshold,
           (initial_nav IS NULL OR isnan(initial_nav)) AS r_null_initial_nav
    FROM fund_thr
),
funds AS (
    SELECT fund_id, name_t AS fund_name, type_c AS fund_type, asset_t AS asset_class,
           coalesce(base_currency, 'EUR') AS base_currency, benchmark,
           thr AS cssf_threshold, initial_nav, created_at
    FROM fund_checks
    WHERE NOT (r_null_name OR r_name_too_long OR r_unknown_type OR r_null_asset_class
               OR r_bad_threshold OR r_null_initial_nav)
)
