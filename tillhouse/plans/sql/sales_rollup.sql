WITH lines AS (
    SELECT *, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter
    FROM $sale_lines
    JOIN retail_branches USING (branch_id)
)
SELECT CASE grouping(region_id, branch_id) WHEN 0 THEN 'branch' WHEN 1
    THEN 'region' ELSE 'chain' END
           AS place_level,
       CASE grouping(year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'all' END
           AS time_level,
       region_id, branch_id, year, quarter,
       sum(amount)::DECIMAL(20, 2) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM lines
GROUP BY ROLLUP (region_id, branch_id), ROLLUP (year, quarter)
HAVING count(*) > 0
