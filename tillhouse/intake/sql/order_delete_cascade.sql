SELECT *
FROM retail_order_items
WHERE order_id NOT IN (SELECT order_id FROM retail_orders WHERE order_timestamp < '2023-07-01')
