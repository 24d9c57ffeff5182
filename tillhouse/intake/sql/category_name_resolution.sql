WITH looked_up AS (
    SELECT DISTINCT *, (
        SELECT min(c.category_id) FROM retail_categories c WHERE c.category_name = u.category_name
    ) AS resolved_category_id
    FROM product_updates u
    WHERE category_name IS NOT NULL
)
SELECT update_id, product_id, category_name, resolved_category_id,
       CASE WHEN resolved_category_id IS NULL THEN 'unknown'
            WHEN category_id <> resolved_category_id THEN 'conflict'
            ELSE 'resolved' END AS status
FROM looked_up
