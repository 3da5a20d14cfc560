-- uses: fact_steps
SELECT
    month_start, (percent * 0.01)::DECIMAL(4, 2) AS threshold, count(*) AS comparisons,
    count(*) FILTER (100 * gain >= percent * base) AS alerts,
    count(DISTINCT char_code) FILTER (100 * gain >= percent * base) AS currencies
FROM (SELECT *, unnest([1, 2, 3, 5, 10, 20]) AS percent FROM fact_steps WHERE base IS NOT NULL)
GROUP BY ALL
