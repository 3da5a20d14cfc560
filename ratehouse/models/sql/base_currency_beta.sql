-- uses: log_returns
SELECT
    char_code, count(y) AS observations, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta,
    corr(y, x) ** 2 AS r_squared
FROM (
    SELECT
        own.char_code,
        ln(own.unit_rate) - lag(ln(own.unit_rate)) OVER series AS y,
        ln(base.unit_rate) - lag(ln(base.unit_rate)) OVER series AS x
    FROM log_returns AS own JOIN log_returns AS base USING (rate_date)
    WHERE base.char_code = 'ZQX' AND own.char_code <> 'ZQX'
    WINDOW series AS (PARTITION BY own.char_code ORDER BY rate_date)
)
GROUP BY char_code
HAVING count(y) >= 20 AND stddev_samp(x) > 1e-9 AND stddev_samp(y) > 1e-9
