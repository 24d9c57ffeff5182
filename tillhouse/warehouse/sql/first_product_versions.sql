SELECT *, DATE '2025-01-01' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM $products_with_category
