-- uses: fact_steps
SELECT
    rate_date, char_code, if(change_pct > 0, 'up', 'down') AS direction, change_pct,
    dense_rank() OVER (PARTITION BY rate_date, direction ORDER BY abs(change_pct) DESC)::INT AS move_rank
FROM fact_steps
WHERE change_pct <> 0
QUALIFY move_rank <= 5
