SELECT category_name, sum(amount)::DECIMAL(20, 2) AS total_revenue,
       sum(quantity)::BIGINT AS total_units
FROM $sale_lines
JOIN $products_with_category USING (product_id)
WHERE customer_id IN (SELECT customer_id FROM $top_decile_customers)
GROUP BY ALL
ORDER BY 2 DESC, 1
