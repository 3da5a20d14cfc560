-- The facts after a full load of the star schema. New currency keys appear as null.
-- uses: upserted_currencies, date_dimension_upsert
SELECT
    rate_date_key, char_code, currency_key, full_date, name, nominal,
    coalesce(value, rate_value) AS rate_value,
    if(value IS NULL, load_ts, TIMESTAMPTZ '2026-01-31 06:00:00+00') AS load_ts
FROM (SELECT rate_date_key, char_code, rate_value, load_ts FROM fact_rates JOIN dim_currency USING (currency_key))
FULL JOIN (
    SELECT strftime(rate_date, '%Y%m%d')::BIGINT AS rate_date_key, char_code, value
    FROM ods_rates WHERE year(rate_date) BETWEEN 2020 AND 2029
) USING (rate_date_key, char_code)
JOIN upserted_currencies USING (char_code)
LEFT JOIN date_dimension_upsert ON date_key = rate_date_key
