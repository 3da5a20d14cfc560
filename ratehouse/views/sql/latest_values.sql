-- Each rate's newest row by commit order, deletes ignored.
-- uses: valid_rows
SELECT * FROM valid_rows
WHERE op <> 'd'
QUALIFY row_number() OVER (PARTITION BY rate_date, char_code ORDER BY lsn DESC, log_offset DESC, log_partition DESC) = 1
