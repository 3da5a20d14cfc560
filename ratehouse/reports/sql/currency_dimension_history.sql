WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY char_code ORDER BY rate_date)
            - row_number() OVER (PARTITION BY char_code, num_code, val_id, name, nominal ORDER BY rate_date) AS island
    FROM ods_rates
),
versions AS (
    SELECT char_code, num_code, val_id, name, nominal, island, min(rate_date) AS effective_from, count(*) AS rate_count
    FROM islands GROUP BY ALL
)
SELECT
    char_code, (row_number() OVER series)::INT AS version, num_code, val_id, name, nominal, effective_from,
    coalesce(lead(effective_from) OVER series - 1, DATE '9999-12-31') AS effective_to,
    lead(effective_from) OVER series IS NULL AS is_current, rate_count
FROM versions
WINDOW series AS (PARTITION BY char_code ORDER BY effective_from)
