WITH dated AS (
    SELECT *, if(step = 0, DATE '2025-01-01', greatest(changed_at::DATE + 1, DATE '2025-01-02'))
                  AS valid_from
    FROM $product_states
    SEMI JOIN $products_with_category USING (product_id)
), seen AS (
    SELECT * FROM dated QUALIFY step = max(step) OVER (PARTITION BY product_id, valid_from)
), versions AS (
    SELECT product_id, category_id, name, price, valid_from
    FROM seen
    QUALIFY category_id
            IS DISTINCT FROM lag(category_id) OVER (PARTITION BY product_id ORDER BY step)
)
SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
