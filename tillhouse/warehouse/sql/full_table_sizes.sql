-- What each warehouse table holds after a full load, and whether that load aborts.
WITH sizes(table_name, row_count, revenue) AS (
    SELECT 'fact_retail', count(*), sum(amount)::DECIMAL(20, 2) FROM $sale_lines
    UNION ALL SELECT 'dim_time', count(*), NULL FROM $dim_time_load
    UNION ALL SELECT 'dim_employee', count(*), NULL FROM retail_employees
    UNION ALL SELECT 'dim_branch', count(*), NULL FROM $branches_with_region
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM retail_customers
    UNION ALL SELECT 'dim_product', count(*), NULL FROM $products_with_category
)
SELECT *, (SELECT count(order_timestamp) = 0 FROM retail_orders)
          OR EXISTS (SELECT 1 FROM $item_outcomes WHERE outcome IN ('no_dimension', 'bad_value'))
          AS aborts
FROM sizes
