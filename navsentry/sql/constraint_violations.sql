-- needs:
-- Declared-constraint violations of the raw tables, repeated deliveries counted once.
recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS k FROM nav_prices) WHERE k = 1),
fund_counts AS (
    SELECT count_if(fund_name IS NULL) AS nn_fund_name, count_if(fund_type IS NULL) AS nn_fund_type,
           count_if(asset_class IS NULL) AS nn_asset_class, count_if(cssf_threshold IS NULL) AS nn_cssf_threshold,
           count_if(initial_nav IS NULL) AS nn_initial_nav,
           count_if(length(fund_name) > 100) AS len_fund_name, count_if(length(fund_type) > 50) AS len_fund_type,
           count_if(length(asset_class) > 50) AS len_asset_class, count_if(length(base_currency) > 10) AS len_base_currency,
           count_if(length(benchmark) > 100) AS len_benchmark,
           count(*) - count(DISTINCT fund_id) AS uk_fund_id
    FROM fund_records
),
feed_counts AS (
    SELECT count_if(nav_value IS NULL OR isnan(nav_value)) AS nn_nav_value,
           count_if(length(market_regime) > 20) AS len_market_regime,
           count_if(fund_id IS NOT NULL AND fund_id NOT IN (SELECT fund_id FROM fund_records)) AS fk_fund_id
    FROM recs
),
pair_counts AS (
    SELECT coalesce(sum(n - 1), 0) AS uk_pair
    FROM (SELECT fund_id, price_date, count(*) AS n FROM recs WHERE fund_id IS NOT NULL GROUP BY 1, 2)
),
checks AS (
SELECT 'fund_records' AS table_name, 'not_null' AS check_name, 'fund_name' AS column_name, nn_fund_name::BIGINT AS violations FROM fund_counts
UNION ALL SELECT 'fund_records', 'not_null', 'fund_type', nn_fund_type FROM fund_counts
UNION ALL SELECT 'fund_records', 'not_null', 'asset_class', nn_asset_class FROM fund_counts
UNION ALL SELECT 'fund_records', 'not_null', 'cssf_threshold', nn_cssf_threshold FROM fund_counts
UNION ALL SELECT 'fund_records', 'not_null', 'initial_nav', nn_initial_nav FROM fund_counts
UNION ALL SELECT 'fund_records', 'max_length', 'fund_name', len_fund_name FROM fund_counts
UNION ALL SELECT 'fund_records', 'max_length', 'fund_type', len_fund_type FROM fund_counts
UNION ALL SELECT 'fund_records', 'max_length', 'asset_class', len_asset_class FROM fund_counts
UNION ALL SELECT 'fund_records', 'max_length', 'base_currency', len_base_currency FROM fund_counts
UNION ALL SELECT 'fund_records', 'max_length', 'benchmark', len_benchmark FROM fund_counts
UNION ALL SELECT 'fund_records', 'unique_key', 'fund_id', uk_fund_id FROM fund_counts
UNION ALL SELECT 'nav_prices', 'not_null', 'nav_value', nn_nav_value FROM feed_counts
UNION ALL SELECT 'nav_prices', 'max_length', 'market_regime', len_market_regime FROM feed_counts
UNION ALL SELECT 'nav_prices', 'foreign_key', 'fund_id', fk_fund_id FROM feed_counts
UNION ALL SELECT 'nav_prices', 'unique_key', 'fund_id,price_date', uk_pair::BIGINT FROM pair_counts
)
SELECT table_name, check_name, column_name, violations::BIGINT AS violations FROM checks
