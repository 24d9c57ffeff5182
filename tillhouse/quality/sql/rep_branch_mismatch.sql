SELECT o.branch_id, e.employee_id, e.branch_id AS employee_branch_id,
       count(DISTINCT o.order_id) AS orders,
       coalesce(sum(quantity * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS amount,
       max(order_timestamp) AS last_order_at
FROM retail_orders o
JOIN retail_employees e ON e.employee_id = o.employee_id
LEFT JOIN retail_order_items i ON i.order_id = o.order_id
WHERE e.branch_id IS DISTINCT FROM o.branch_id
GROUP BY ALL
