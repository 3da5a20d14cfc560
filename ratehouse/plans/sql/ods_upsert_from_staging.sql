-- uses: complete_staging
SELECT rate_date, char_code, val_id, num_code, nominal, name, value, TIMESTAMPTZ '2026-01-31 06:00:00+00' AS load_ts
FROM complete_staging
QUALIFY row_number() OVER (
    PARTITION BY rate_date, char_code
    ORDER BY event_ts DESC NULLS LAST, value DESC, nominal DESC, name DESC, val_id DESC, num_code DESC
) = 1
UNION ALL BY NAME
SELECT * FROM ods_rates ANTI JOIN complete_staging USING (rate_date, char_code)
