-- uses: valid_rows
SELECT
    min(arrived_at) OVER (PARTITION BY rate_date, char_code) AS event_ts,
    rate_date, char_code, val_id, num_code, nominal, name, value
FROM valid_rows
WHERE op <> 'd'
QUALIFY row_number() OVER (PARTITION BY rate_date, char_code ORDER BY log_offset DESC, log_partition DESC) = 1
