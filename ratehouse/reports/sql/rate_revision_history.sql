-- uses: distinct_changes
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY rate_date, char_code ORDER BY lsn)
            - row_number() OVER (PARTITION BY rate_date, char_code, value ORDER BY lsn) AS island
    FROM distinct_changes
),
versions AS (
    SELECT
        rate_date, char_code, value, count(*) AS writes, min(lsn) AS first_lsn,
        make_timestamptz(arg_min(ts_ms, lsn) * 1000) AS valid_from
    FROM islands GROUP BY rate_date, char_code, value, island
)
SELECT
    rate_date, char_code, row_number() OVER series AS version, value, writes, first_lsn, valid_from,
    lead(valid_from) OVER series AS valid_to
FROM versions
WINDOW series AS (PARTITION BY rate_date, char_code ORDER BY first_lsn)
