-- uses: star_rates, monthly_ranks
SELECT
    month_start, char_code, rate_count, avg_rate,
    arg_min(rate_value, rate_date) AS open_rate, arg_max(rate_value, rate_date) AS close_rate,
    min(rate_value) AS low_rate, max(rate_value) AS high_rate
FROM star_rates JOIN monthly_ranks USING (month_start, char_code)
GROUP BY ALL
