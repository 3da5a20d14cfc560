SELECT
    char_code, normal_code,
    first_value(char_code) OVER (PARTITION BY normal_code ORDER BY row_count DESC, char_code) AS preferred_code,
    row_count, first_date, last_date
FROM (
    SELECT
        char_code, translate(upper(trim(char_code, ' ')), 'АВЕКМНОРСТХ', 'ABEKMHOPCTX') AS normal_code,
        count(*) AS row_count, min(rate_date) AS first_date, max(rate_date) AS last_date
    FROM ods_rates GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY normal_code) > 1
