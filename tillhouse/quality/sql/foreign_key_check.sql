WITH children(table_name, column_name, ids) AS (
    SELECT 'retail_branches', 'region_id', list(region_id) FROM retail_branches
    UNION ALL SELECT 'retail_employees', 'branch_id', list(branch_id) FROM retail_employees
    UNION ALL SELECT 'retail_products', 'category_id', list(category_id) FROM retail_products
    UNION ALL SELECT 'product_updates', 'category_id', list(category_id) FROM product_updates
    UNION ALL SELECT 'retail_orders', 'customer_id', list(customer_id) FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'branch_id', list(branch_id) FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'employee_id', list(employee_id) FROM retail_orders
    UNION ALL SELECT 'incoming_orders', 'customer_id', list(customer_id) FROM incoming_orders
    UNION ALL SELECT 'incoming_orders', 'branch_id', list(branch_id) FROM incoming_orders
    UNION ALL SELECT 'incoming_orders', 'employee_id', list(employee_id) FROM incoming_orders
    UNION ALL SELECT 'retail_order_items', 'order_id', list(order_id) FROM retail_order_items
    UNION ALL SELECT 'retail_order_items', 'product_id', list(product_id) FROM retail_order_items
    UNION ALL SELECT 'incoming_order_items', 'order_id', list(order_id) FROM incoming_order_items
    UNION ALL SELECT 'incoming_order_items', 'product_id', list(product_id)
              FROM incoming_order_items
), parents(column_name, id) AS (
    SELECT 'region_id', region_id FROM retail_regions
    UNION ALL SELECT 'category_id', category_id FROM retail_categories
    UNION ALL SELECT 'branch_id', branch_id FROM retail_branches
    UNION ALL SELECT 'employee_id', employee_id FROM retail_employees
    UNION ALL SELECT 'product_id', product_id FROM retail_products
    UNION ALL SELECT 'customer_id', customer_id FROM retail_customers
    UNION ALL SELECT 'order_id', order_id FROM retail_orders
), checked AS (
    -- The added null keeps a row for an empty table.
    SELECT c.*, p.id IS NULL AND o.order_id IS NULL AS orphan
    FROM (SELECT table_name, column_name, unnest(list_append(ids, NULL)) AS id FROM children) c
    LEFT JOIN parents p ON p.column_name = c.column_name AND p.id = c.id
    LEFT JOIN (SELECT DISTINCT order_id FROM incoming_orders) o
        ON o.order_id = CASE WHEN c.table_name = 'incoming_order_items'
                              AND c.column_name = 'order_id' THEN c.id END
)
SELECT table_name, column_name, count(id) AS rows_checked, count(id) FILTER (orphan) AS orphan_rows,
       count(DISTINCT id) FILTER (orphan) AS orphan_values
FROM checked
GROUP BY ALL
