WITH versions AS (
    FROM (SELECT DISTINCT * FROM legacy_dim_product)
    QUALIFY count(*) OVER (PARTITION BY product_key) = 1
), chained AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, product_key) AS ends
    FROM versions
    WHERE product_id IS NOT NULL AND valid_from IS NOT NULL
)
SELECT product_key, product_id, category_id, valid_from,
       ends AS valid_to,
       ends IS NULL AS is_current,
       chained.valid_to IS DISTINCT FROM ends OR chained.is_current IS DISTINCT FROM (ends IS NULL)
           AS repaired
FROM chained
