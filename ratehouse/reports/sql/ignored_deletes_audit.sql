-- uses: distinct_changes
SELECT
    rate_date, char_code, ods_rates.value, lsn AS delete_lsn, make_timestamptz(ts_ms * 1000) AS deleted_at,
    EXISTS (
        SELECT 1 FROM fact_rates JOIN dim_currency USING (currency_key)
        WHERE dim_currency.char_code = ods_rates.char_code
            AND rate_date_key = strftime(ods_rates.rate_date, '%Y%m%d')::BIGINT
    ) AS in_facts
FROM ods_rates
JOIN (
    SELECT * FROM distinct_changes QUALIFY lsn = max(lsn) OVER (PARTITION BY rate_date, char_code) AND op = 'd'
) USING (rate_date, char_code)
