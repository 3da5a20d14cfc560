-- uses: change_envelopes_unwrap
SELECT
    commit_date, count(*) AS changes,
    count(*) FILTER (feeds = ['feed_a', 'feed_b']) AS in_both,
    count(*) FILTER (feeds = ['feed_a']) AS only_a,
    count(*) FILTER (feeds = ['feed_b']) AS only_b,
    (sum(deliveries) - count(*))::BIGINT AS extra_deliveries
FROM (
    SELECT
        timezone('UTC', min(changed_at))::DATE AS commit_date,
        list(DISTINCT feed ORDER BY feed) AS feeds, count(*) AS deliveries
    FROM change_envelopes_unwrap
    WHERE op <> 'r' AND feed IN ('feed_a', 'feed_b')
    GROUP BY rate_date, char_code, lsn
)
GROUP BY ALL
