-- uses: fact_steps
SELECT
    alert_id, rate_date, char_code,
    CASE
        WHEN rate_date_key IS NULL THEN 'no_fact'
        WHEN base IS NULL THEN 'undefined'
        WHEN 20 * gain >= base THEN 'holds'
        ELSE 'void'
    END AS status,
    rate_alerts.change_pct AS stored_change, fact_steps.change_pct AS current_change,
    row_number() OVER (PARTITION BY rate_date, char_code ORDER BY alert_id) > 1 AS is_repeat
FROM rate_alerts LEFT JOIN fact_steps USING (rate_date, char_code)
