WITH findings(table_name, finding) AS (
    SELECT 'retail_regions', unnest([
        ('region_id', 'missing', count(*) - count(region_id)),
        ('name', 'missing', count(*) - count(name)),
        ('name', 'too_long', count(*) FILTER (length(name) > 100)),
        ('region_id', 'repeated', count(region_id) - count(DISTINCT region_id)),
        ('name', 'repeated', count(name) - count(DISTINCT name))
    ]) FROM retail_regions
    UNION ALL
    SELECT 'retail_categories', unnest([
        ('category_id', 'missing', count(*) - count(category_id)),
        ('category_name', 'missing', count(*) - count(category_name)),
        ('category_name', 'too_long', count(*) FILTER (length(category_name) > 100)),
        ('category_id', 'repeated', count(category_id) - count(DISTINCT category_id)),
        ('category_name', 'repeated', count(category_name) - count(DISTINCT category_name))
    ]) FROM retail_categories
    UNION ALL
    SELECT 'retail_branches', unnest([
        ('branch_id', 'missing', count(*) - count(branch_id)),
        ('city', 'missing', count(*) - count(city)),
        ('region_id', 'missing', count(*) - count(region_id)),
        ('city', 'too_long', count(*) FILTER (length(city) > 100)),
        ('branch_id', 'repeated', count(branch_id) - count(DISTINCT branch_id)),
        ('region_id', 'no_parent',
         (SELECT count(region_id) FROM retail_branches ANTI JOIN retail_regions USING (region_id)))
    ]) FROM retail_branches
    UNION ALL
    SELECT 'retail_employees', unnest([
        ('employee_id', 'missing', count(*) - count(employee_id)),
        ('first_name', 'missing', count(*) - count(first_name)),
        ('last_name', 'missing', count(*) - count(last_name)),
        ('email', 'missing', count(*) - count(email)),
        ('first_name', 'too_long', count(*) FILTER (length(first_name) > 255)),
        ('last_name', 'too_long', count(*) FILTER (length(last_name) > 255)),
        ('email', 'too_long', count(*) FILTER (length(email) > 100)),
        ('employee_id', 'repeated', count(employee_id) - count(DISTINCT employee_id)),
        ('email', 'repeated', count(email) - count(DISTINCT email)),
        ('branch_id', 'no_parent',
         (SELECT count(branch_id) FROM retail_employees
          ANTI JOIN retail_branches USING (branch_id)))
    ]) FROM retail_employees
    UNION ALL
    SELECT 'retail_products', unnest([
        ('product_id', 'missing', count(*) - count(product_id)),
        ('category_id', 'missing', count(*) - count(category_id)),
        ('name', 'missing', count(*) - count(name)),
        ('price', 'missing', count(*) - count(price)),
        ('name', 'too_long', count(*) FILTER (length(name) > 255)),
        ('price', 'not_positive', count(*) FILTER (price <= 0)),
        ('product_id', 'repeated', count(product_id) - count(DISTINCT product_id)),
        ('name', 'repeated', count(name) - count(DISTINCT name)),
        ('category_id', 'no_parent',
         (SELECT count(category_id) FROM retail_products
          ANTI JOIN retail_categories USING (category_id)))
    ]) FROM retail_products
    UNION ALL
    SELECT 'retail_customers', unnest([
        ('customer_id', 'missing', count(*) - count(customer_id)),
        ('first_name', 'missing', count(*) - count(first_name)),
        ('last_name', 'missing', count(*) - count(last_name)),
        ('phone', 'missing', count(*) - count(phone)),
        ('email', 'missing', count(*) - count(email)),
        ('first_name', 'too_long', count(*) FILTER (length(first_name) > 255)),
        ('last_name', 'too_long', count(*) FILTER (length(last_name) > 255)),
        ('phone', 'too_long', count(*) FILTER (length(phone) > 30)),
        ('email', 'too_long', count(*) FILTER (length(email) > 100)),
        ('address', 'too_long', count(*) FILTER (length(address) > 255)),
        ('customer_id', 'repeated', count(customer_id) - count(DISTINCT customer_id)),
        ('email', 'repeated', count(email) - count(DISTINCT email))
    ]) FROM retail_customers
    UNION ALL
    SELECT 'retail_orders', unnest([
        ('order_id', 'missing', count(*) - count(order_id)),
        ('customer_id', 'missing', count(*) - count(customer_id)),
        ('branch_id', 'missing', count(*) - count(branch_id)),
        ('order_id', 'repeated', count(order_id) - count(DISTINCT order_id)),
        ('customer_id', 'no_parent',
         (SELECT count(customer_id) FROM retail_orders
          ANTI JOIN retail_customers USING (customer_id))),
        ('branch_id', 'no_parent',
         (SELECT count(branch_id) FROM retail_orders ANTI JOIN retail_branches USING (branch_id))),
        ('employee_id', 'no_parent',
         (SELECT count(employee_id) FROM retail_orders
          ANTI JOIN retail_employees USING (employee_id)))
    ]) FROM retail_orders
    UNION ALL
    SELECT 'retail_order_items', unnest([
        ('order_id', 'missing', count(*) - count(order_id)),
        ('product_id', 'missing', count(*) - count(product_id)),
        ('quantity', 'missing', count(*) - count(quantity)),
        ('unit_price', 'missing', count(*) - count(unit_price)),
        ('quantity', 'not_positive', count(*) FILTER (quantity <= 0)),
        ('unit_price', 'not_positive', count(*) FILTER (unit_price <= 0)),
        ('order_id,product_id', 'repeated', count(*) - count(DISTINCT (order_id, product_id))),
        ('order_id', 'no_parent',
         (SELECT count(order_id) FROM retail_order_items ANTI JOIN retail_orders USING (order_id))),
        ('product_id', 'no_parent',
         (SELECT count(product_id) FROM retail_order_items
          ANTI JOIN retail_products USING (product_id)))
    ]) FROM retail_order_items
)
SELECT table_name, finding[1] AS columns, finding[2] AS rule, finding[3] AS bad_rows
FROM findings
