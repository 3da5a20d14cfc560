-- uses: judged_messages
SELECT
    feed,
    timezone('UTC', date_trunc('hour', timezone('UTC', arrived_at))) AS window_start,
    count(*) AS messages,
    count(reason) AS invalid,
    count(*) FILTER (reason IS NULL AND op = 'd') AS deletes,
    max(epoch_ms(arrived_at) - try_cast(envelope ->> 'ts_ms' AS BIGINT)) FILTER (reason IS NULL) AS max_lag_ms
FROM (SELECT DISTINCT * FROM judged_messages)
GROUP BY ALL
