-- The alert log after a run. New ids are the job's choice and appear as null.
-- uses: unalerted_rises
SELECT * FROM rate_alerts
UNION ALL
SELECT NULL, rate_date, char_code, change_pct, prev_value, new_value, TIMESTAMPTZ '2026-01-31 06:00:00+00'
FROM unalerted_rises
