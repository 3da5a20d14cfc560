-- uses: valid_rows, changes_apply_with_deletes
SELECT
    rate_date, char_code, was.value AS value_then, now.value AS value_now,
    CASE WHEN now.value IS NULL THEN 'deleted' WHEN now.value = was.value THEN 'same' ELSE 'revised' END AS fate
FROM (
    SELECT * FROM valid_rows
    WHERE ts_ms < epoch_ms(TIMESTAMP '2025-10-01')
    QUALIFY row_number() OVER (
        PARTITION BY rate_date, char_code ORDER BY lsn DESC, log_offset DESC, log_partition DESC
    ) = 1
) AS was
LEFT JOIN changes_apply_with_deletes AS now USING (rate_date, char_code)
WHERE was.op <> 'd'
