WITH steps AS (
    SELECT
        rate_date, char_code, nominal,
        (value::DECIMAL(30, 4) * 10000)::HUGEINT AS now,
        lag(now) OVER series AS was,
        lag(nominal) OVER series AS prev_nominal,
        100 * now >= 105 * was AS quoted,
        100 * now * prev_nominal >= 105 * was * nominal AS per_unit
    FROM ods_rates
    WHERE value > 0 AND nominal > 0
    WINDOW series AS (PARTITION BY char_code ORDER BY rate_date)
)
SELECT
    rate_date, char_code, if(quoted, if(per_unit, 'real', 'nominal_only'), 'hidden') AS verdict,
    (now - was) / was AS quoted_change, (now * prev_nominal - was * nominal) / (was * nominal) AS unit_change,
    prev_nominal, nominal
FROM steps
WHERE quoted OR per_unit
