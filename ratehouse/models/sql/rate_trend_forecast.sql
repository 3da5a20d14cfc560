-- uses: log_returns
SELECT lines.char_code, DATE '2025-12-31' + ahead AS forecast_date, train_rows, exp(level + slope * ahead) AS forecast,
    unit_rate AS actual
FROM (
    SELECT
        char_code, count(*) AS train_rows, unnest([1, 2, 3, 4, 5, 6, 7]) AS ahead,
        regr_intercept(ln(unit_rate), rate_date - DATE '2025-12-31') AS level,
        regr_slope(ln(unit_rate), rate_date - DATE '2025-12-31') AS slope
    FROM log_returns
    WHERE rate_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
    GROUP BY char_code HAVING count(*) >= 10
) AS lines
LEFT JOIN log_returns ON log_returns.char_code = lines.char_code AND rate_date = DATE '2025-12-31' + ahead
