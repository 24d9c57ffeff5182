-- Stored and new products after all updates.
SELECT product_id, category_id, name, price, count(changed_at) OVER product AS updates_applied
FROM $product_states
WHERE product_id IS NOT NULL
WINDOW product AS (PARTITION BY product_id)
QUALIFY step = max(step) OVER product
