-- Every run is played out in full, in whole-number arithmetic.
-- uses: valid_rows
WITH runs AS (
    SELECT day::DATE AS run_date FROM range(DATE '2025-05-20', DATE '2026-02-01', INTERVAL 1 DAY) AS days(day)
), seen AS MATERIALIZED (
    SELECT
        run_date, rate_date, char_code, date_trunc('month', rate_date)::DATE AS month_start,
        (arg_max(value, (log_offset, log_partition))::DECIMAL(30, 4) * 10000)::HUGEINT AS units
    FROM runs JOIN valid_rows ON epoch_us(arrived_at) < epoch_us(run_date + INTERVAL 6 HOUR)
    WHERE op <> 'd' AND year(rate_date) BETWEEN 2020 AND 2029
    GROUP BY ALL
), months AS (
    SELECT run_date, month_start, char_code, sum(units) AS total, count(*) AS days
    FROM seen WHERE month_start >= date_trunc('month', run_date) - INTERVAL 4 MONTH
    GROUP BY ALL
), steps AS (
    SELECT
        *, lag(units) OVER (PARTITION BY run_date, char_code ORDER BY rate_date) AS previous,
        (units - previous) * sign(previous) AS gain, nullif(abs(previous), 0) AS base,
        (20000 * gain + base) // (2 * base) AS change
    FROM seen
)
SELECT
    'top5' AS kind, month_start AS report_date, char_code,
    ((sign(total) * ((2 * abs(total) + days) // (2 * days)))::DECIMAL(30, 0) * 0.0001)::DECIMAL(18, 4) AS figure,
    dense_rank() OVER (PARTITION BY run_date, month_start ORDER BY total * 1000000000000 // days DESC)::INT
        AS rank_in_month,
    run_date
FROM months
QUALIFY rank_in_month <= 5 AND run_date = max(run_date) OVER (PARTITION BY month_start)
UNION ALL
SELECT 'alert', rate_date, char_code, (arg_min(change, run_date)::BIGINT * 0.0001)::DECIMAL(18, 4), NULL, min(run_date)
FROM steps WHERE 20 * gain >= base AND change < 1000000000000
GROUP BY rate_date, char_code
