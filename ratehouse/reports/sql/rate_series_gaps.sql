SELECT
    *,
    (gap_end - gap_start + 1)::INT AS missing_days,
    len([day FOR day IN generate_series(gap_start, gap_end, INTERVAL 1 DAY) IF isodow(day) <= 5])::INT
        AS missing_weekdays
FROM (
    SELECT
        char_code, rate_date + 1 AS gap_start,
        lead(rate_date) OVER (PARTITION BY char_code ORDER BY rate_date) - 1 AS gap_end
    FROM ods_rates
)
WHERE missing_weekdays > 0
