WITH filled AS (
    SELECT 'raw_rates' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (load_ts))) FROM raw_rates
    UNION ALL BY NAME
    SELECT 'stg_rates' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (event_ts))) FROM stg_rates
    UNION ALL BY NAME
    SELECT 'ods_rates' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (load_ts))) FROM ods_rates
    UNION ALL BY NAME
    SELECT 'fact_rates' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (load_ts))) FROM fact_rates
)
SELECT table_name, column_name, row_count, row_count - present AS null_count, present = row_count AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
