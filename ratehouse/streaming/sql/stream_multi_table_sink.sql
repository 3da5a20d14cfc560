-- uses: judged_messages
SELECT
    envelope ->> '$.source.schema' AS source_schema, envelope ->> '$.source.table' AS source_table,
    try(DATE '1970-01-01' + try_cast(image ->> 'rate_date' AS INT)) AS rate_date,
    image ->> 'char_code' AS char_code, image ->> 'val_id' AS val_id, image ->> 'num_code' AS num_code,
    try_cast(image ->> 'nominal' AS INT) AS nominal, image ->> 'name' AS name,
    try_cast(image ->> 'value' AS DECIMAL(18, 4)) AS value
FROM judged_messages
WHERE fault IS NULL AND op <> 'd'
    AND [source_schema, source_table] IN (['raw', 'daily_rates'], ['raw', 'daily_rates_copy'], ['trial', 'daily_rates'])
QUALIFY row_number() OVER (
    PARTITION BY source_schema, source_table, rate_date, char_code ORDER BY log_offset DESC, log_partition DESC
) = 1
