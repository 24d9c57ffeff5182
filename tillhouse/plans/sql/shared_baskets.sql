-- Brute force: every two products of every basket, in both directions.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM retail_order_items a
JOIN retail_order_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
