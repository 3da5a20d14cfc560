-- uses: valid_rows
SELECT rate_date, char_code, val_id, num_code, nominal, name, value, lsn AS last_lsn
FROM (
    SELECT * FROM raw_rates
    UNION ALL BY NAME
    SELECT * FROM valid_rows WHERE op <> 'd' AND ts_ms >= epoch_ms(TIMESTAMP '2026-01-19')
)
QUALIFY row_number() OVER (
    PARTITION BY rate_date, char_code ORDER BY lsn DESC NULLS LAST, log_offset DESC, log_partition DESC
) = 1
