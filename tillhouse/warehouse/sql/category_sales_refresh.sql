WITH lines AS (
    SELECT product_id, order_timestamp, quantity, amount, false AS added FROM $sale_lines
    UNION ALL
    SELECT product_id, order_timestamp, quantity, line_total, true FROM $new_feed_sales
)
SELECT year(order_timestamp)::INT AS year, month(order_timestamp)::INT AS month, category_name,
       sum(quantity)::BIGINT AS units_sold, sum(amount)::DECIMAL(20, 2) AS total_revenue,
       count(*) FILTER (added) AS added_lines
FROM lines
JOIN $products_with_category USING (product_id)
GROUP BY ALL
