WITH moments AS (
    SELECT
        feed, arrived_at, count(DISTINCT (log_offset, log_partition)) AS messages,
        lag(arrived_at) OVER (PARTITION BY feed ORDER BY arrived_at) AS earlier
    FROM rate_changes GROUP BY feed, arrived_at
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (epoch_us(arrived_at) - epoch_us(earlier) > 21600000000)
            OVER (PARTITION BY feed ORDER BY arrived_at) AS spell
    FROM moments
)
SELECT
    feed, min(arrived_at) AS first_at, max(arrived_at) AS last_at, sum(messages)::BIGINT AS messages,
    arg_min_null(earlier, arrived_at) AS silent_since
FROM numbered
GROUP BY feed, spell
