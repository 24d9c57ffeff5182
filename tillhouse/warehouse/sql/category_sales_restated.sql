SELECT year(order_date)::INT AS year, loaded.category_id AS loaded_category_id,
       final.category_id AS current_category_id, count(DISTINCT product_id) AS products,
       sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(20, 2) AS revenue
FROM $sale_lines
JOIN $products_with_category loaded USING (product_id)
JOIN $final_products final USING (product_id)
GROUP BY ALL
