WITH days AS (
    SELECT
        char_code,
        unnest(generate_series(
            greatest(min(rate_date), DATE '2025-05-18'), least(max(rate_date), DATE '2026-01-30'), INTERVAL 1 DAY
        ))::DATE AS calendar_date
    FROM ods_rates GROUP BY char_code
)
SELECT days.char_code, calendar_date, rate_date AS source_date, value, nominal, rate_date < calendar_date AS is_filled
FROM days ASOF JOIN ods_rates ON ods_rates.char_code = days.char_code AND calendar_date >= rate_date
