WITH RECURSIVE uses AS (
    SELECT char_code, nullif(val_id, '') AS val_id, max(rate_date) AS last_date FROM ods_rates GROUP BY ALL
),
reached(char_code, relative) AS (
    SELECT char_code, char_code FROM uses
    UNION
    SELECT reached.char_code, there.char_code
    FROM reached
    JOIN uses AS here ON here.char_code = relative
    JOIN uses AS there ON there.val_id = here.val_id
)
SELECT
    reached.char_code, min(relative) AS lineage_code, count(DISTINCT relative) AS lineage_size,
    first(relative ORDER BY last_date DESC, relative) AS latest_code
FROM reached JOIN uses ON uses.char_code = relative
GROUP BY ALL
