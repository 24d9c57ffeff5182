WITH moves AS (
    SELECT product_id, step, category_id,
           greatest(changed_at::DATE, DATE '2025-01-01') AS valid_from
    FROM $product_states
    SEMI JOIN $products_with_category USING (product_id)
    QUALIFY category_id
            IS DISTINCT FROM lag(category_id) OVER (PARTITION BY product_id ORDER BY step)
)
SELECT product_id, (row_number() OVER history)::INT AS version, category_id, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY product_id ORDER BY step)
