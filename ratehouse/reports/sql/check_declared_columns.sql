WITH filled AS (
    SELECT 'raw_payloads' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (load_ts))) FROM raw_payloads
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_currency' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (effective_from, effective_to)))
    FROM dim_currency
    UNION ALL BY NAME
    SELECT 'mart_top_rates' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (refreshed_at)))
    FROM mart_top_rates
    UNION ALL BY NAME
    SELECT 'rate_alerts' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (created_at))) FROM rate_alerts
)
SELECT table_name, column_name, row_count, row_count - present AS null_count, present = row_count AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
