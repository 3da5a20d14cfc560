-- Every row of the change log with its envelope and the first reason why it is not valid.
-- `fault` is what would be wrong with it whatever its source.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(record_value) THEN record_value::JSON END AS envelope FROM rate_changes
),
imaged AS (
    SELECT *, envelope ->> 'op' AS op, json_extract(envelope, if(op = 'd', '$.before', '$.after')) AS image
    FROM parsed
),
typed AS (
    SELECT
        *,
        json_type(image, ['$.rate_date', '$.nominal'])[:if(op = 'd', 1, 2)] AS integers,
        json_type(image, ['$.char_code', '$.val_id', '$.num_code', '$.name'])[:if(op = 'd', 1, 4)] AS texts,
        json_type(image, ['$.value'])[:if(op = 'd', 0, 1)] AS numbers
    FROM imaged
)
SELECT
    * EXCLUDE (integers, texts, numbers),
    CASE
        WHEN (op IN ('r', 'c', 'u', 'd')
            AND json_type(envelope, '$.source.lsn') LIKE '%BIGINT'
            AND json_type(envelope, '$.ts_ms') LIKE '%BIGINT'
            AND try_cast(envelope ->> '$.source.lsn' AS BIGINT) IS NOT NULL
            AND try_cast(envelope ->> '$.ts_ms' AS BIGINT) IS NOT NULL) IS NOT TRUE THEN 'bad_envelope'
        WHEN len([kind FOR kind IN integers || texts || numbers IF kind <> 'NULL']) IS DISTINCT FROM if(op = 'd', 2, 7)
            THEN 'missing_field'
        WHEN (list_has_all(['BIGINT', 'UBIGINT'], integers)
            AND list_has_all(['VARCHAR'], texts)
            AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], numbers)
            AND try_cast(image ->> 'rate_date' AS INT) BETWEEN -719162 AND 2932896
            AND (op = 'd' OR try_cast(image ->> 'nominal' AS INT) IS NOT NULL
                AND try_cast(image ->> 'value' AS DECIMAL(18, 4)) IS NOT NULL)) IS NOT TRUE THEN 'bad_type'
    END AS fault,
    CASE
        WHEN record_value IS NULL THEN 'no_value'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN (envelope ->> '$.source.schema') IS DISTINCT FROM 'raw'
            OR (envelope ->> '$.source.table') IS DISTINCT FROM 'daily_rates' THEN 'out_of_scope'
        ELSE fault
    END AS reason
FROM typed
