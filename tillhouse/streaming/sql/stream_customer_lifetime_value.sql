SELECT customer_id, count(*) AS lines, sum(amount)::DECIMAL(20, 2) AS total_purchase,
       min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
FROM $sale_lines
GROUP BY ALL
