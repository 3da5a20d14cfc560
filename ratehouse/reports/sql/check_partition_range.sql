SELECT table_name, date_key, if(date_key < 20200101, 'before', 'after') AS side, count(*) AS row_count
FROM (
    SELECT 'raw_rates' AS table_name, strftime(rate_date, '%Y%m%d')::BIGINT AS date_key FROM raw_rates
    UNION ALL SELECT 'stg_rates', strftime(rate_date, '%Y%m%d')::BIGINT FROM stg_rates
    UNION ALL SELECT 'ods_rates', strftime(rate_date, '%Y%m%d')::BIGINT FROM ods_rates
    UNION ALL SELECT 'fact_rates', rate_date_key FROM fact_rates
)
WHERE date_key < 20200101 OR date_key >= 20300101
GROUP BY ALL
