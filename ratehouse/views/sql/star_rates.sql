-- The facts found in both dimensions.
SELECT full_date AS rate_date, month_start, char_code, currency_key, rate_value
FROM fact_rates
JOIN dim_date ON date_key = rate_date_key
JOIN dim_currency USING (currency_key)
