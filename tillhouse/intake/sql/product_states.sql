-- Every product as it is stored (step 0) and after each of its valid updates.
SELECT product_id, step, changed_at,
       last_value(category_id IGNORE NULLS) OVER so_far AS category_id,
       last_value(name IGNORE NULLS) OVER so_far AS name,
       last_value(price IGNORE NULLS) OVER so_far AS price
FROM (SELECT *, 0 AS step FROM retail_products
      UNION ALL BY NAME SELECT * FROM $valid_product_updates)
WINDOW so_far AS (PARTITION BY product_id ORDER BY step)
