SELECT
    rate_date, char_code,
    CASE WHEN was.value IS NULL THEN 'c' WHEN now.value IS NULL THEN 'd' ELSE 'u' END AS op,
    was.val_id AS before_val_id, was.num_code AS before_num_code, was.nominal AS before_nominal,
    was.name AS before_name, was.value AS before_value,
    now.val_id AS after_val_id, now.num_code AS after_num_code, now.nominal AS after_nominal,
    now.name AS after_name, now.value AS after_value
FROM ods_rates AS was FULL JOIN raw_rates AS now USING (rate_date, char_code)
WHERE (was.val_id, was.num_code, was.nominal, was.name, was.value)
    IS DISTINCT FROM (now.val_id, now.num_code, now.nominal, now.name, now.value)
