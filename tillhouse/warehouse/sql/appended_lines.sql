SELECT * EXCLUDE (order_timestamp)
FROM $new_feed_sales
SEMI JOIN retail_customers USING (customer_id)
SEMI JOIN $branches_with_region USING (branch_id)
SEMI JOIN $products_with_category USING (product_id)
