SELECT DISTINCT
    strftime(rate_date, '%Y%m%d')::BIGINT AS date_key,
    rate_date AS full_date,
    date_trunc('month', rate_date)::DATE AS month_start,
    year(rate_date)::INT AS year_num,
    month(rate_date)::INT AS month_num
FROM ods_rates
UNION ALL
SELECT * FROM dim_date WHERE date_key NOT IN (SELECT strftime(rate_date, '%Y%m%d')::BIGINT FROM ods_rates)
