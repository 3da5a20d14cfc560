WITH keyed(table_name, key_columns, copies) AS (
    SELECT 'raw_payloads', 'board_id, rate_date', count(*) FROM raw_payloads GROUP BY board_id, rate_date
    UNION ALL SELECT 'dim_date', 'date_key', count(*) FROM dim_date GROUP BY date_key
    UNION ALL SELECT 'dim_date', 'full_date', count(*) FROM dim_date GROUP BY full_date
    UNION ALL SELECT 'dim_currency', 'currency_key', count(*) FROM dim_currency GROUP BY currency_key
    UNION ALL SELECT 'dim_currency', 'char_code', count(*) FROM dim_currency GROUP BY char_code
    UNION ALL SELECT 'rate_alerts', 'alert_id', count(*) FROM rate_alerts GROUP BY alert_id
    UNION ALL SELECT 'mart_top_rates', 'month_start, char_code', count(*)
    FROM mart_top_rates GROUP BY month_start, char_code
    UNION ALL SELECT 'fact_rates', 'rate_date_key, currency_key', count(*)
    FROM fact_rates GROUP BY rate_date_key, currency_key
)
SELECT
    table_name, key_columns, count(*) FILTER (copies > 1) AS repeated_keys, sum(copies - 1)::BIGINT AS surplus_rows,
    max(copies) = 1 AS passed
FROM keyed
GROUP BY ALL
