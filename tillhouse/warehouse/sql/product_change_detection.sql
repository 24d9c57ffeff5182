SELECT s.product_id,
       CASE WHEN d.product_id IS NULL THEN 'new'
            WHEN d.category_id <> s.category_id THEN 'reclassified'
            WHEN d.name <> s.name OR d.price <> s.price THEN 'untracked' END AS change,
       d.category_id AS old_category_id, s.category_id AS new_category_id,
       d.price AS old_price, s.price AS new_price
FROM $final_products s
LEFT JOIN $products_with_category d ON d.product_id = s.product_id
WHERE change IS NOT NULL
