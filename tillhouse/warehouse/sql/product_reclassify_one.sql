WITH RECURSIVE versions AS (
    SELECT product_id, 1 AS version, category_id, valid_from FROM $first_product_versions
    UNION ALL
    SELECT product_id, version + 1, min(c.category_id), DATE '2025-04-01'
    FROM versions v
    JOIN retail_categories c ON c.category_id <> v.category_id
    WHERE version < 3 AND product_id = (SELECT min(product_id) FROM retail_products)
    GROUP BY product_id, version
)
SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
