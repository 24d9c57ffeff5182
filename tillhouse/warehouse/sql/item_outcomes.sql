SELECT i.*, o.* EXCLUDE (order_id), quantity * unit_price::DECIMAL(20, 2) AS amount,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN order_timestamp IS NULL THEN 'undated'
            WHEN customer_id NOT IN (SELECT customer_id FROM retail_customers)
              OR product_id NOT IN (SELECT product_id FROM $products_with_category)
              OR branch_id NOT IN (SELECT branch_id FROM $branches_with_region) THEN 'no_dimension'
            WHEN quantity < 1 OR unit_price < 0 OR amount >= 100000000 THEN 'bad_value'
            ELSE 'loaded' END AS outcome
FROM retail_order_items i
LEFT JOIN retail_orders o ON o.order_id = i.order_id
