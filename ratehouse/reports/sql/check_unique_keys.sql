SELECT table_name, rate_date, char_code, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'raw_rates' AS table_name, rate_date, char_code, to_json(raw_rates) AS whole_row FROM raw_rates
    UNION ALL SELECT 'stg_rates', rate_date, char_code, to_json(stg_rates) FROM stg_rates
    UNION ALL SELECT 'ods_rates', rate_date, char_code, to_json(ods_rates) FROM ods_rates
    UNION ALL SELECT 'rate_alerts', rate_date, char_code, to_json(rate_alerts) FROM rate_alerts
)
WHERE rate_date IS NOT NULL AND char_code IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
