SELECT
    char_code, min(rate_date) AS first_date, max(rate_date) AS last_date, count(*) AS record_count, value, nominal,
    bool_or(is_last) AS is_open
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY char_code ORDER BY rate_date)
            - row_number() OVER (PARTITION BY char_code, value, nominal ORDER BY rate_date) AS island,
        rate_date = max(rate_date) OVER (PARTITION BY char_code) AS is_last
    FROM ods_rates
)
GROUP BY char_code, value, nominal, island
HAVING count(*) >= 5
