SELECT branch_id, date_trunc('hour', order_timestamp) AS hour_start, count(*) AS orders,
       count(*) FILTER (employee_id IS NULL) AS without_rep,
       count(*) FILTER (sent_at > order_timestamp + INTERVAL 24 HOURS) AS late_orders
FROM (SELECT DISTINCT * FROM incoming_orders)
WHERE branch_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY ALL
