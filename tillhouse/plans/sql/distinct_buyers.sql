-- Exact orders and buyers per region and month, with totals.
SELECT region_id, month_start, count(*) AS orders, count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', order_timestamp)::DATE AS month_start FROM retail_orders)
JOIN retail_branches USING (branch_id)
WHERE month_start IS NOT NULL
GROUP BY CUBE (region_id, month_start)
ORDER BY ALL NULLS FIRST
