-- uses: star_rates
SELECT
    currency_key, dim_currency.char_code, nominal, rate_date, rate_value,
    (DATE '2025-12-28' - rate_date)::INT AS age_days
FROM dim_currency
LEFT JOIN (SELECT * FROM star_rates WHERE rate_date <= DATE '2025-12-28') USING (currency_key)
QUALIFY row_number() OVER (PARTITION BY currency_key ORDER BY rate_date DESC) = 1
