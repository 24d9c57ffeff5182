-- Per order and product that is not stored yet, the first valid line with its dated header.
SELECT order_id, product_id, order_timestamp, strftime(order_timestamp, '%Y%m%d')::INT AS date_key,
       o.branch_id, customer_id, e.employee_id, quantity, unit_price::DECIMAL(10, 2) AS unit_price,
       (quantity * unit_price::DECIMAL(20, 2))::DECIMAL(10, 2) AS line_total
FROM incoming_order_items i
JOIN incoming_orders o USING (order_id)
SEMI JOIN retail_products USING (product_id)
ANTI JOIN retail_order_items USING (order_id, product_id)
LEFT JOIN retail_employees e ON e.employee_id = o.employee_id
WHERE order_timestamp IS NOT NULL AND quantity > 0 AND i.unit_price > 0
  AND quantity * i.unit_price::DECIMAL(20, 2) < 100000000
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY line_id) = 1
