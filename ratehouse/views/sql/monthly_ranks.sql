-- Every code's monthly average and its dense rank, in whole-number arithmetic.
-- uses: star_rates
SELECT
    month_start, char_code, rate_count,
    ((sign(total) * ((2 * abs(total) + rate_count) // (2 * rate_count)))::DECIMAL(30, 0) * 0.0001)::DECIMAL(18, 4)
        AS avg_rate,
    dense_rank() OVER (PARTITION BY month_start ORDER BY total * 1000000000000 // rate_count DESC)::INT AS rank_in_month
FROM (
    SELECT month_start, char_code, count(*) AS rate_count, (sum(rate_value) * 10000)::HUGEINT AS total
    FROM star_rates GROUP BY ALL
)
