SELECT * FROM (
    SELECT
        currency_key, char_code, rate_date AS latest_date,
        unnest(['num_code', 'val_id', 'name', 'nominal']) AS attribute,
        unnest([kept.num_code, kept.val_id, kept.name, kept.nominal::VARCHAR]) AS stored_value,
        unnest([latest.num_code, latest.val_id, latest.name, latest.nominal::VARCHAR]) AS latest_value
    FROM dim_currency AS kept
    JOIN (
        SELECT * FROM ods_rates
        WHERE rate_date <= DATE '2026-01-31'
        QUALIFY rate_date = max(rate_date) OVER (PARTITION BY char_code)
    ) AS latest USING (char_code)
)
WHERE stored_value <> latest_value
