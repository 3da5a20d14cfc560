-- uses: star_rates
SELECT
    char_code, max(raw) AS raw_date, max(stg) AS stg_date, max(ods) AS ods_date, max(fact) AS fact_date,
    (raw_date - fact_date)::INT AS days_behind
FROM (
    SELECT char_code, rate_date AS raw FROM raw_rates
    UNION ALL BY NAME SELECT char_code, rate_date AS stg FROM stg_rates
    UNION ALL BY NAME SELECT char_code, rate_date AS ods FROM ods_rates
    UNION ALL BY NAME SELECT char_code, rate_date AS fact FROM star_rates
)
WHERE char_code IS NOT NULL AND coalesce(raw, stg, ods, fact) <= DATE '2026-01-31'
GROUP BY char_code
