SELECT * EXCLUDE (order_timestamp)
FROM $new_feed_sales
SEMI JOIN retail_customers USING (customer_id)
SEMI JOIN retail_branches USING (branch_id)
