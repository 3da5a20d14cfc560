WITH candidates AS (
    SELECT strftime(rate_date, '%Y%m%d')::BIGINT AS rate_date_key, char_code, value
    FROM ods_rates
    WHERE year(rate_date) BETWEEN 2020 AND 2029 AND (load_ts > (SELECT max(load_ts) FROM fact_rates)) IS NOT FALSE
)
SELECT
    rate_date_key, char_code, if(rate_value IS NULL, 'insert', 'update') AS action,
    rate_value AS old_value, value AS new_value
FROM candidates
LEFT JOIN dim_currency USING (char_code)
LEFT JOIN fact_rates USING (rate_date_key, currency_key)
WHERE value IS DISTINCT FROM rate_value
