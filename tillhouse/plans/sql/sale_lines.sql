-- The items of dated orders, with their order's columns.
SELECT o.*, i.product_id, i.quantity, i.unit_price,
       o.order_timestamp::DATE AS order_date,
       i.quantity * i.unit_price::DECIMAL(20, 2) AS amount
FROM retail_order_items i
JOIN retail_orders o ON o.order_id = i.order_id
WHERE o.order_timestamp IS NOT NULL
