-- The dimension after one merge on 2025-04-01.
WITH moved AS (
    SELECT s.product_id, s.category_id, c.category_name, s.name, s.price
    FROM $final_products s
    JOIN $first_product_versions d ON d.product_id = s.product_id AND d.category_id <> s.category_id
    JOIN retail_categories c ON c.category_id = s.category_id
)
SELECT * FROM $first_product_versions ANTI JOIN moved USING (product_id)
UNION ALL
SELECT * REPLACE (DATE '2025-04-01' AS valid_to, false AS is_current)
FROM $first_product_versions SEMI JOIN moved USING (product_id)
UNION ALL
SELECT *, DATE '2025-04-01', NULL, true FROM moved
