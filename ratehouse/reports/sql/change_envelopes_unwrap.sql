-- uses: valid_rows
SELECT DISTINCT
    log_offset, log_partition, feed, op, lsn, make_timestamptz(ts_ms * 1000) AS changed_at,
    rate_date, char_code, val_id, num_code, nominal, name, value
FROM valid_rows
