-- uses: complete_staging, star_rates
WITH staged AS (
    SELECT * FROM complete_staging
    QUALIFY row_number() OVER (PARTITION BY rate_date, char_code ORDER BY event_ts DESC NULLS LAST, value DESC) = 1
),
hops(hop, rate_date, up, down) AS (
    SELECT 'raw_to_stg', rate_date, raw_rates.value, staged.value
    FROM raw_rates FULL JOIN staged USING (rate_date, char_code)
    UNION ALL
    SELECT 'stg_to_ods', rate_date, staged.value, ods_rates.value
    FROM staged FULL JOIN ods_rates USING (rate_date, char_code)
    UNION ALL
    SELECT 'ods_to_fact', rate_date, value, rate_value
    FROM ods_rates FULL JOIN star_rates USING (rate_date, char_code)
)
SELECT
    hop, rate_date,
    count(*) FILTER (up = down) AS matching, count(*) FILTER (up <> down) AS differing,
    count(*) FILTER (down IS NULL) AS missing, count(*) FILTER (up IS NULL) AS extra,
    coalesce(sum(up), 0) - coalesce(sum(down), 0) AS value_gap
FROM hops
GROUP BY ALL
