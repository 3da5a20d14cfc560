SELECT *, (SELECT count(*) FROM fact_rates WHERE rate_date_key = date_key) AS facts
FROM (
    SELECT
        date_key,
        unnest(['date_key', 'month_start', 'year_num', 'month_num']) AS column_name,
        unnest([date_key::VARCHAR, month_start::VARCHAR, year_num::VARCHAR, month_num::VARCHAR]) AS stored_value,
        unnest([
            strftime(full_date, '%Y%m%d'), strftime(full_date, '%Y-%m-01'),
            strftime(full_date, '%Y'), strftime(full_date, '%-m')
        ]) AS expected_value
    FROM dim_date
)
WHERE stored_value <> expected_value
