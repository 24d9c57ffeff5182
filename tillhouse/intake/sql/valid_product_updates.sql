-- Each valid update once, numbered in the order in which they take effect.
SELECT *, row_number() OVER (ORDER BY changed_at, update_id) AS step
FROM (SELECT DISTINCT * FROM product_updates)
WHERE (category_id IS NULL OR category_id IN (SELECT category_id FROM retail_categories))
  AND (price > 0) IS NOT FALSE
  AND (length(name) <= 255) IS NOT FALSE
