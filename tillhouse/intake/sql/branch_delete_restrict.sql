WITH judged AS (
    SELECT branch_id,
           CASE WHEN bool_or(order_timestamp >= '2024-01-01') THEN 'kept'
                WHEN count(order_id) > 0 THEN 'refused'
                ELSE 'deleted' END AS outcome,
           count(order_id) AS referring_orders
    FROM retail_branches
    LEFT JOIN retail_orders USING (branch_id)
    GROUP BY branch_id
)
SELECT branch_id, outcome, referring_orders,
       count(employee_id) FILTER (outcome = 'deleted') AS employees_detached
FROM judged
LEFT JOIN retail_employees USING (branch_id)
GROUP BY ALL
