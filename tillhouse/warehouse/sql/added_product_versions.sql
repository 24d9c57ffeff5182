SELECT product_id, category_id, category_name, name, price,
       DATE '2025-04-01' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM $product_insert_ignore
JOIN retail_categories USING (category_id)
WHERE inserted
