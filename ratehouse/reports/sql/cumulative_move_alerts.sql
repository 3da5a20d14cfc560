WITH RECURSIVE numbered AS (
    SELECT char_code, rate_date, value, nominal, row_number() OVER (PARTITION BY char_code ORDER BY rate_date) AS step
    FROM ods_rates WHERE value > 0 AND nominal > 0
),
walk(char_code, step, anchor, compared_with, direction) AS (
    SELECT char_code, step, numbered, numbered, NULL::VARCHAR FROM numbered WHERE step = 1
    UNION ALL
    SELECT char_code, step, if(moved IS NULL AND rate.nominal = anchor.nominal, anchor, rate), anchor, moved
    FROM (
        SELECT
            rate.char_code, rate.step, rate, anchor,
            CASE
                WHEN rate.nominal <> anchor.nominal THEN NULL
                WHEN rate.value >= 1.05 * anchor.value::DECIMAL(30, 4) THEN 'up'
                WHEN rate.value <= 0.95 * anchor.value::DECIMAL(30, 4) THEN 'down'
            END AS moved
        FROM walk JOIN numbered AS rate ON rate.char_code = walk.char_code AND rate.step = walk.step + 1
    )
)
SELECT
    char_code, anchor.rate_date AS rate_date, row_number() OVER (PARTITION BY char_code ORDER BY step)::INT AS alert_no,
    direction, compared_with.rate_date AS anchor_date, compared_with.value AS anchor_value, anchor.value AS value
FROM walk
WHERE direction IS NOT NULL
