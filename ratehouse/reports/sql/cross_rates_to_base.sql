-- uses: log_returns
SELECT own.rate_date, own.char_code, base.rate_date AS base_date, own.unit_rate / base.unit_rate AS cross_rate
FROM log_returns AS own
LEFT JOIN (SELECT * FROM log_returns WHERE char_code = 'ZQX') AS base
    ON base.rate_date BETWEEN own.rate_date - 7 AND own.rate_date
QUALIFY row_number() OVER (PARTITION BY own.rate_date, own.char_code ORDER BY base.rate_date DESC) = 1
