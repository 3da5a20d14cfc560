-- uses: top_five_mart_refresh, appended_alerts
SELECT
    month_start,
    count(rank_in_month) AS mart_rows,
    count(rank_in_month) FILTER (month_start >= DATE '2025-09-01') AS refreshed_rows,
    count(rate_date) AS alert_rows,
    count(rate_date) FILTER (alert_id IS NULL) AS new_alerts
FROM (
    SELECT month_start, rank_in_month FROM top_five_mart_refresh
    UNION ALL BY NAME
    SELECT date_trunc('month', rate_date)::DATE AS month_start, rate_date, alert_id FROM appended_alerts
)
GROUP BY ALL
