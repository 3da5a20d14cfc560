-- uses: latest_values
SELECT
    rate_date, char_code, prev_date,
    (((20000 * gain + base) // (2 * base))::DECIMAL(30, 0) * 0.0001)::DECIMAL(24, 4) AS change_pct,
    prev_value, value AS new_value
FROM (
    SELECT
        *,
        lag(rate_date) OVER series AS prev_date,
        lag(value) OVER series AS prev_value,
        ((value::DECIMAL(30, 4) - prev_value) * 10000)::HUGEINT * sign(prev_value) AS gain,
        nullif((abs(prev_value)::DECIMAL(30, 4) * 10000)::HUGEINT, 0) AS base
    FROM latest_values
    WINDOW series AS (PARTITION BY char_code ORDER BY rate_date)
)
WHERE 20 * gain >= base
