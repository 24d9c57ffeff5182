WITH unsold AS (
    SELECT branch_id, is_current, valid_from = '2025-01-01' AS is_first
    FROM retail_branches b, $merged_product_versions v
    WHERE valid_from > '2025-01-01' OR NOT EXISTS (
        SELECT 1 FROM $sale_lines s WHERE s.product_id = v.product_id AND s.branch_id = b.branch_id
    )
)
SELECT branch_id, count(is_first) AS unsold_versions,
       count(*) FILTER (is_current) AS unsold_current_versions,
       count(*) FILTER (is_first) AS unsold_products
FROM retail_branches
LEFT JOIN unsold USING (branch_id)
GROUP BY ALL
