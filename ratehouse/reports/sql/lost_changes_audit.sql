-- uses: valid_rows
WITH replayed AS (
    SELECT * FROM valid_rows
    WHERE ts_ms < epoch_ms(TIMESTAMP '2026-01-19')
    QUALIFY row_number() OVER (
        PARTITION BY rate_date, char_code ORDER BY lsn DESC, log_offset DESC, log_partition DESC
    ) = 1 AND op <> 'd'
)
SELECT
    rate_date, char_code,
    CASE WHEN replayed.value IS NULL THEN 'create' WHEN raw_rates.value IS NULL THEN 'delete' ELSE 'update' END AS lost,
    replayed.value AS log_value, raw_rates.value AS source_value
FROM replayed FULL JOIN raw_rates USING (rate_date, char_code)
WHERE (replayed.val_id, replayed.num_code, replayed.nominal, replayed.name, replayed.value)
    IS DISTINCT FROM (raw_rates.val_id, raw_rates.num_code, raw_rates.nominal, raw_rates.name, raw_rates.value)
