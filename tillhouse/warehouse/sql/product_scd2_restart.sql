WITH products AS (
    SELECT arg_min(category_id, step) AS loaded,
           arg_max(category_id, step) FILTER (step = 0 OR changed_at < '2025-02-01') AS interim,
           arg_max(category_id, step) AS final
    FROM $product_states
    SEMI JOIN $products_with_category USING (product_id)
    GROUP BY product_id
), runs AS (
    SELECT unnest([1, 2, 3, 4]) AS run,
           unnest([count(*) FILTER (interim <> loaded), 0, 0, count(*) FILTER (final <> interim)])
               AS reclassified,
           count(*) AS current_versions
    FROM products
)
SELECT run, reclassified,
       (current_versions + sum(reclassified) OVER (ORDER BY run))::BIGINT AS versions,
       current_versions
FROM runs
