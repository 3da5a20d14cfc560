-- Each dated fact beside its code's preceding one. The change is gain / base, both whole numbers.
WITH lagged AS (
    SELECT
        rate_date_key, char_code, rate_value AS new_value, load_ts,
        lag(rate_value) OVER series AS prev_value,
        lag(load_ts) OVER series AS prev_load_ts
    FROM fact_rates JOIN dim_currency USING (currency_key)
    WINDOW series AS (PARTITION BY char_code ORDER BY rate_date_key)
)
SELECT
    lagged.*, full_date AS rate_date, month_start,
    ((new_value::DECIMAL(30, 4) - prev_value) * 10000)::HUGEINT * sign(prev_value) AS gain,
    nullif((abs(prev_value)::DECIMAL(30, 4) * 10000)::HUGEINT, 0) AS base,
    ((sign(gain) * ((20000 * abs(gain) + base) // (2 * base)))::DECIMAL(30, 0) * 0.0001)::DECIMAL(24, 4) AS change_pct
FROM lagged JOIN dim_date ON date_key = rate_date_key
