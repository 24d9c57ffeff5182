SELECT *, NULL::BIGINT AS line_id FROM retail_order_items
UNION ALL
SELECT order_id, product_id, quantity, unit_price::DECIMAL(10, 2), line_id
FROM incoming_order_items
ANTI JOIN retail_order_items USING (order_id, product_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity > 0 AND unit_price > 0 AND unit_price < 100000000
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY line_id) = 1
