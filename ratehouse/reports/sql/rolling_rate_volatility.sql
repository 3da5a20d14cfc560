-- uses: log_returns
SELECT
    rate_date, char_code, count(*) OVER recent AS rate_count, avg(unit_rate) OVER recent AS avg_unit_rate,
    stddev_samp(log_return) OVER recent AS volatility
FROM log_returns
WINDOW recent AS (PARTITION BY char_code ORDER BY rate_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
