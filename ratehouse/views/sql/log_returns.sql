-- The positive rates with their price per unit and its log return.
SELECT *, ln(unit_rate / lag(unit_rate) OVER (PARTITION BY char_code ORDER BY rate_date)) AS log_return
FROM (SELECT *, value::DOUBLE / nominal AS unit_rate FROM ods_rates WHERE value > 0 AND nominal > 0)
