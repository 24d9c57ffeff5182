WITH checks(number, table_name, key_columns) AS (
    VALUES (1, 'retail_products', 'name'),
           (2, 'retail_customers', 'email'),
           (3, 'retail_order_items', 'order_id,product_id'),
           (4, 'incoming_customers', 'customer_id'),
           (5, 'incoming_customers', 'email'),
           (6, 'incoming_orders', 'order_id'),
           (7, 'incoming_order_items', 'order_id,product_id')
), keyed(number, value, holders, variants) AS (
    SELECT 1, name, count(*), count(DISTINCT t) FROM retail_products t GROUP BY 2
    UNION ALL
    SELECT 2, email, count(*), count(DISTINCT t) FROM retail_customers t GROUP BY 2
    UNION ALL
    SELECT 3, order_id || ',' || product_id, count(*), count(DISTINCT t)
    FROM retail_order_items t GROUP BY 2
    UNION ALL
    SELECT 4, customer_id::TEXT, count(*), count(DISTINCT t) FROM incoming_customers t GROUP BY 2
    UNION ALL
    SELECT 5, email, count(*), count(DISTINCT t) FROM incoming_customers t GROUP BY 2
    UNION ALL
    SELECT 6, order_id::TEXT, count(*), count(DISTINCT t) FROM incoming_orders t GROUP BY 2
    UNION ALL
    SELECT 7, order_id || ',' || product_id, count(*), count(DISTINCT t)
    FROM incoming_order_items t GROUP BY 2
)
SELECT table_name, key_columns, count(value) AS repeated_keys,
       coalesce(sum(holders - 1), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (variants > 1) AS conflicting_keys
FROM checks
LEFT JOIN (SELECT * FROM keyed WHERE value IS NOT NULL AND holders > 1) USING (number)
GROUP BY ALL
