-- uses: judged_messages
WITH images AS (
    SELECT DISTINCT log_offset, log_partition, arrived_at, envelope -> 'after' AS image
    FROM judged_messages
    WHERE reason IS DISTINCT FROM 'out_of_scope' AND json_type(envelope, '$.after') = 'OBJECT'
),
fields AS (
    SELECT
        *,
        unnest(list_distinct(
            json_keys(image) || ['rate_date', 'nominal', 'value', 'val_id', 'num_code', 'char_code', 'name']
        )) AS field_name
    FROM images
),
judged AS (
    SELECT
        field_name, arrived_at,
        json_type(image, '/' || field_name) AS kind,
        CASE
            WHEN field_name IN ('rate_date', 'nominal') THEN ['BIGINT', 'UBIGINT']
            WHEN field_name = 'value' THEN ['BIGINT', 'UBIGINT', 'DOUBLE']
            WHEN field_name IN ('val_id', 'num_code', 'char_code', 'name') THEN ['VARCHAR']
        END AS allowed,
        CASE
            WHEN allowed IS NULL THEN 'unknown'
            WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'NULL' THEN 'null'
            WHEN NOT list_contains(allowed, kind) THEN 'wrong_type'
        END AS problem
    FROM fields
)
SELECT field_name, problem, count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
