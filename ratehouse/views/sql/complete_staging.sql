-- The staging rows without a null in any rate column.
SELECT * FROM stg_rates WHERE COLUMNS(* EXCLUDE (event_ts)) IS NOT NULL
