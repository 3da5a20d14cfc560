-- The currency dimension after an upsert. New keys are the job's choice and appear as null.
WITH earliest AS (
    SELECT * FROM ods_rates QUALIFY rate_date = min(rate_date) OVER (PARTITION BY char_code)
)
SELECT
    currency_key, char_code,
    coalesce(earliest.num_code, dim_currency.num_code) AS num_code,
    coalesce(earliest.val_id, dim_currency.val_id) AS val_id,
    coalesce(earliest.name, dim_currency.name) AS name,
    coalesce(earliest.nominal, dim_currency.nominal) AS nominal,
    if(rate_date IS NULL, effective_from, least(effective_from, DATE '2026-01-31')) AS effective_from,
    if(currency_key IS NULL, DATE '9999-12-31', effective_to) AS effective_to
FROM dim_currency FULL JOIN earliest USING (char_code)
