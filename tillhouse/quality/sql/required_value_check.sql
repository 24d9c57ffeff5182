WITH cells AS (
    SELECT 'incoming_customers' AS table_name,
           unnest(['customer_id', 'first_name', 'last_name', 'phone', 'email']) AS column_name,
           count(*) AS rows_checked,
           unnest([count(customer_id), count(first_name), count(last_name), count(phone),
                   count(email)]) AS filled
    FROM incoming_customers
    UNION ALL
    SELECT 'incoming_orders', unnest(['order_id', 'customer_id', 'branch_id']), count(*),
           unnest([count(order_id), count(customer_id), count(branch_id)])
    FROM incoming_orders
    UNION ALL
    SELECT 'incoming_order_items', unnest(['order_id', 'product_id', 'quantity', 'unit_price']),
           count(*),
           unnest([count(order_id), count(product_id), count(quantity), count(unit_price)])
    FROM incoming_order_items
    UNION ALL
    SELECT 'retail_orders', 'order_timestamp', count(*), count(order_timestamp) FROM retail_orders
)
SELECT table_name, column_name, rows_checked, rows_checked - filled AS null_rows
FROM cells
