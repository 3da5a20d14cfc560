-- The last delivery of each change.
-- uses: valid_rows
SELECT * FROM valid_rows
QUALIFY row_number() OVER (PARTITION BY rate_date, char_code, lsn ORDER BY log_offset DESC, log_partition DESC) = 1
