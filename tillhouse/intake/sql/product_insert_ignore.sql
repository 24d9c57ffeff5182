SELECT *, false AS inserted FROM retail_products
UNION ALL
SELECT product_id, category_id, name, price, true
FROM $final_products
ANTI JOIN retail_products USING (product_id)
WHERE category_id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL
  AND name NOT IN (SELECT name FROM retail_products)
QUALIFY product_id = min(product_id) OVER (PARTITION BY name)
