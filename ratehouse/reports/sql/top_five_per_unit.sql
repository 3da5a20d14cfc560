WITH units AS (
    SELECT
        date_trunc('month', rate_date)::DATE AS month_start, char_code,
        sign(value) * (((abs(value)::DECIMAL(38, 4) * 20000000000)::HUGEINT + nominal) // (2 * nominal::BIGINT)) AS unit
    FROM ods_rates WHERE rate_date >= DATE '2025-09-01' AND nominal > 0
),
months AS (
    SELECT month_start, char_code, sum(unit) AS total, count(*) AS rate_count FROM units GROUP BY ALL
)
SELECT
    month_start, char_code,
    ((sign(total) * ((abs(total) + 5000 * rate_count) // (10000 * rate_count)))::DECIMAL(30, 0) * 0.000001)
        ::DECIMAL(20, 6) AS avg_unit_rate,
    rate_count,
    dense_rank() OVER (PARTITION BY month_start ORDER BY total * 1000000 // rate_count DESC)::INT AS rank_in_month
FROM months
QUALIFY rank_in_month <= 5
