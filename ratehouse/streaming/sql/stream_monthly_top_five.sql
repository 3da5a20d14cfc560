-- uses: latest_values
SELECT
    month_start, char_code,
    ((sign(total) * ((2 * abs(total) + rate_count) // (2 * rate_count)))::DECIMAL(30, 0) * 0.0001)::DECIMAL(18, 4)
        AS avg_rate,
    rate_count,
    dense_rank() OVER (PARTITION BY month_start ORDER BY total * 1000000000000 // rate_count DESC)::INT AS rank_in_month
FROM (
    SELECT
        date_trunc('month', rate_date)::DATE AS month_start, char_code,
        count(*) AS rate_count, (sum(value) * 10000)::HUGEINT AS total
    FROM latest_values WHERE rate_date >= DATE '2025-09-01' GROUP BY ALL
)
QUALIFY rank_in_month <= 5
