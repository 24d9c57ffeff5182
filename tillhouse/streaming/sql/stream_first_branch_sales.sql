SELECT product_id, branch_id, order_timestamp AS first_sold_at, order_id
FROM incoming_order_items
JOIN incoming_orders USING (order_id)
SEMI JOIN retail_products USING (product_id)
SEMI JOIN retail_branches USING (branch_id)
ANTI JOIN $sale_lines USING (product_id, branch_id)
WHERE quantity > 0 AND order_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, branch_id
                           ORDER BY order_timestamp, order_id) = 1
