WITH singles AS (SELECT product_id, count(*) AS baskets FROM retail_order_items GROUP BY ALL)
SELECT product_a, product_b, p.baskets AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       p.baskets * (SELECT count(DISTINCT order_id) FROM retail_order_items)
           / (a.baskets * b.baskets) AS lift
FROM $shared_baskets p
JOIN singles a ON a.product_id = product_a
JOIN singles b ON b.product_id = product_b
WHERE product_a < product_b AND p.baskets >= 5
