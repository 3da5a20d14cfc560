-- uses: monthly_ranks
SELECT * FROM mart_top_rates WHERE month_start < DATE '2025-09-01'
UNION ALL
SELECT month_start, char_code, avg_rate, rank_in_month, TIMESTAMPTZ '2026-01-31 06:00:00+00'
FROM monthly_ranks
WHERE month_start >= DATE '2025-09-01' AND rank_in_month <= 5
