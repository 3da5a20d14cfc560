-- uses: change_envelopes_unwrap
SELECT
    log_offset, log_partition, rate_date, char_code, lsn,
    max(lsn) OVER earlier AS newer_lsn,
    value AS stale_value,
    arg_max(value, (lsn, log_offset, log_partition)) OVER earlier AS newer_value,
    lead(lsn) OVER series IS NULL AS is_last
FROM change_envelopes_unwrap
WHERE op <> 'd'
WINDOW series AS (PARTITION BY rate_date, char_code ORDER BY log_offset, log_partition),
    earlier AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY lsn < newer_lsn
