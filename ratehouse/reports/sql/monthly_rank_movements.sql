-- uses: monthly_ranks
SELECT
    month_start, char_code, rank_in_month, prev_rank,
    CASE
        WHEN coalesce(prev_rank, 6) > 5 THEN 'entered'
        WHEN coalesce(rank_in_month, 6) > 5 THEN 'left'
        ELSE ['up', 'same', 'down'][sign(rank_in_month - prev_rank) + 2]
    END AS movement
FROM monthly_ranks
FULL JOIN (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, char_code, rank_in_month AS prev_rank
    FROM monthly_ranks
) USING (month_start, char_code)
WHERE (rank_in_month <= 5 OR prev_rank <= 5) AND month_start IN (SELECT month_start FROM monthly_ranks)
