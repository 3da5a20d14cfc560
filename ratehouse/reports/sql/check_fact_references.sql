SELECT * FROM (
    SELECT
        rate_date_key, currency_key, rate_value,
        rate_date_key NOT IN (SELECT date_key FROM dim_date) AS missing_date,
        currency_key NOT IN (SELECT currency_key FROM dim_currency) AS missing_currency
    FROM fact_rates
)
WHERE missing_date OR missing_currency
