SELECT product_id, category_id, category_name, name, price
FROM retail_products
JOIN retail_categories USING (category_id)
