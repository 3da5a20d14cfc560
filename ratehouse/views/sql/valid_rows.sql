-- The rows of the change log that hold valid messages, typed; repeated rows stay.
-- uses: judged_messages
SELECT
    log_offset, log_partition, feed, arrived_at, op,
    try_cast(envelope ->> '$.source.lsn' AS BIGINT) AS lsn,
    try_cast(envelope ->> '$.ts_ms' AS BIGINT) AS ts_ms,
    try(DATE '1970-01-01' + try_cast(image ->> 'rate_date' AS INT)) AS rate_date,
    image ->> 'char_code' AS char_code,
    if(op = 'd', NULL, image ->> 'val_id') AS val_id,
    if(op = 'd', NULL, image ->> 'num_code') AS num_code,
    if(op = 'd', NULL, try_cast(image ->> 'nominal' AS INT)) AS nominal,
    if(op = 'd', NULL, image ->> 'name') AS name,
    if(op = 'd', NULL, try_cast(image ->> 'value' AS DECIMAL(18, 4))) AS value
FROM judged_messages
WHERE reason IS NULL
