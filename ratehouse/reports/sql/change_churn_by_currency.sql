-- uses: distinct_changes
SELECT
    char_code, count(DISTINCT rate_date) AS rate_dates,
    count(*) FILTER (op = 'r') AS snapshots, count(*) FILTER (op = 'c') AS creates,
    count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    count(*) FILTER (op = 'u' AND earlier IS NOT DISTINCT FROM (val_id, num_code, nominal, name, value)) AS idle_updates
FROM (
    SELECT
        *,
        lag((val_id, num_code, nominal, name, value)) OVER (PARTITION BY rate_date, char_code ORDER BY lsn) AS earlier
    FROM distinct_changes
)
GROUP BY ALL
