-- uses: unalerted_rises
SELECT
    rate_date, char_code,
    if(load_ts <= TIMESTAMPTZ '2025-12-20 23:00:00+00', 'previous', 'own') AS cause,
    change_pct, prev_value, new_value
FROM unalerted_rises
WHERE cause = 'own' OR (prev_load_ts > TIMESTAMPTZ '2025-12-20 23:00:00+00') IS NOT FALSE
