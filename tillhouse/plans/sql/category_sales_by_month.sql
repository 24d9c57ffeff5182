SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, category_name,
       sum(quantity)::BIGINT AS units_sold, sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM $sale_lines
JOIN $products_with_category USING (product_id)
GROUP BY ALL
ORDER BY category_name, year, month
