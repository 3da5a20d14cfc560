-- The storable rises of five percent or more that have no alert yet.
-- uses: fact_steps
SELECT * REPLACE (change_pct::DECIMAL(12, 4) AS change_pct)
FROM fact_steps ANTI JOIN rate_alerts USING (rate_date, char_code)
WHERE 20 * gain >= base AND change_pct < 100000000
