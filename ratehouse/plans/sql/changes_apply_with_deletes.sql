-- uses: distinct_changes
SELECT rate_date, char_code, val_id, num_code, nominal, name, value, lsn
FROM distinct_changes
QUALIFY lsn = max(lsn) OVER (PARTITION BY rate_date, char_code) AND op <> 'd'
