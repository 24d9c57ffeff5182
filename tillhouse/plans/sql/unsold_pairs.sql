-- Brute force: every combination, less those that sold.
SELECT product_id, p.name AS product_name, branch_id, region_name
FROM $products_with_category p, $branches_with_region b
WHERE NOT EXISTS (
    SELECT 1 FROM $sale_lines s WHERE s.product_id = p.product_id AND s.branch_id = b.branch_id
)
