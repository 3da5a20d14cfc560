-- uses: fact_steps
SELECT rate_date, char_code, if(gain > 0, 'up', 'down') AS direction, change_pct, prev_value, new_value
FROM fact_steps
WHERE 20 * abs(gain) >= base
