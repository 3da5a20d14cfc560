SELECT
    rate_date, char_code, date_key AS rate_date_key, currency_key, value AS rate_value,
    if(
        date_key IS NULL,
        if(currency_key IS NULL, 'neither', 'no_date'),
        if(currency_key IS NULL, 'no_currency', 'resolved')
    ) AS outcome
FROM ods_rates
LEFT JOIN dim_currency USING (char_code)
LEFT JOIN dim_date ON date_key = strftime(rate_date, '%Y%m%d')::BIGINT
