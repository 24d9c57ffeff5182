SELECT line_id, order_id, product_id, arg_max(price, step) AS list_price,
       unit_price = arg_max(price, step) AS price_matches
FROM incoming_order_items
JOIN incoming_orders USING (order_id)
SEMI JOIN retail_products USING (product_id)
JOIN $product_states USING (product_id)
WHERE order_timestamp IS NOT NULL AND (step = 0 OR changed_at <= order_timestamp)
GROUP BY line_id, order_id, product_id, unit_price
