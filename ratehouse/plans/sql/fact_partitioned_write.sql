SELECT
    (rate_date_key // 100)::INT AS month_key, count(*) AS row_count, count(DISTINCT currency_key) AS currencies,
    min(rate_date_key) AS min_date_key, max(rate_date_key) AS max_date_key, sum(rate_value) AS value_sum
FROM fact_rates
WHERE rate_date_key >= 20200101 AND rate_date_key < 20300101
GROUP BY ALL
