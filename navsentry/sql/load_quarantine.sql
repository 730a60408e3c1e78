-- needs: fund_dimension
-- Rejected fund and feed records with every reason.
fund_reasons AS (
    SELECT fund_id AS record_key, 'null_name' AS reason FROM fund_checks WHERE r_null_name
    UNION ALL SELECT fund_id, 'name_too_long' FROM fund_checks WHERE r_name_too_long
    UNION ALL SELECT fund_id, 'unknown_type' FROM fund_checks WHERE r_unknown_type
    UNION ALL SELECT fund_id, 'null_asset_class' FROM fund_checks WHERE r_null_asset_class
    UNION ALL SELECT fund_id, 'bad_threshold' FROM fund_checks WHERE r_bad_threshold
    UNION ALL SELECT fund_id, 'null_initial_nav' FROM fund_checks WHERE r_null_initial_nav
),
feed_reasons AS (
    SELECT DISTINCT record_id AS record_key, 'null_fund_id' AS reason FROM nav_prices WHERE fund_id IS NULL
    UNION SELECT DISTINCT record_id, 'unknown_fund' FROM nav_prices
        WHERE fund_id IS NOT NULL AND fund_id NOT IN (SELECT fund_id FROM funds)
    UNION SELECT DISTINCT record_id, 'null_nav' FROM nav_prices WHERE nav_value IS NULL OR isnan(nav_value)
)
SELECT 'fund_records' AS table_name, record_key, reason FROM fund_reasons
UNION ALL SELECT 'nav_prices', record_key, reason FROM feed_reasons
