-- uses: complete_staging, ods_upsert_from_staging
WITH merged AS (
    SELECT *, strftime(rate_date, '%Y%m%d')::BIGINT AS date_key, year(rate_date) BETWEEN 2020 AND 2029 AS accepted
    FROM ods_upsert_from_staging
),
stored(table_name, row_key) AS (
    SELECT 'ods_rates', rate_date || '/' || char_code FROM ods_rates
    UNION ALL SELECT 'dim_date', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_currency', char_code FROM dim_currency
    UNION ALL SELECT 'fact_rates', rate_date_key || '/' || currency_key FROM fact_rates
),
offered(table_name, row_key) AS (
    SELECT 'ods_rates', rate_date || '/' || char_code FROM complete_staging
    UNION SELECT 'dim_date', date_key::VARCHAR FROM merged
    UNION SELECT 'dim_currency', char_code FROM merged
    UNION SELECT 'fact_rates', date_key || '/' || coalesce(currency_key::VARCHAR, 'new ' || char_code)
    FROM merged LEFT JOIN dim_currency USING (char_code) WHERE accepted
)
SELECT
    table_name,
    count(stored.row_key) AS rows_before,
    count(*) FILTER (stored.row_key IS NULL) AS inserted,
    count(*) FILTER (stored.row_key = offered.row_key) AS updated,
    CASE table_name
        WHEN 'ods_rates' THEN (SELECT count(*) FROM stg_rates) - (SELECT count(*) FROM complete_staging)
        WHEN 'fact_rates' THEN (SELECT count(*) FROM merged WHERE NOT accepted)
        ELSE 0
    END AS rejected,
    count(*) AS rows_after
FROM stored FULL JOIN offered USING (table_name, row_key)
GROUP BY table_name
