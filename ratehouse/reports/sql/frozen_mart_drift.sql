-- uses: monthly_ranks
SELECT
    month_start, char_code, kept.avg_rate AS stored_avg, fresh.avg_rate AS fresh_avg,
    kept.rank_in_month AS stored_rank, fresh.rank_in_month AS fresh_rank,
    CASE
        WHEN fresh_rank IS NULL THEN 'only_stored'
        WHEN stored_rank IS NULL THEN 'only_fresh'
        WHEN stored_rank <> fresh_rank THEN 'rank_changed'
        WHEN stored_avg <> fresh_avg THEN 'average_changed'
        ELSE 'same'
    END AS finding
FROM mart_top_rates AS kept
FULL JOIN (SELECT * FROM monthly_ranks WHERE rank_in_month <= 5) AS fresh USING (month_start, char_code)
WHERE month_start < DATE '2025-09-01'
