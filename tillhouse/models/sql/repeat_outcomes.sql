-- What the repeat-purchase prediction is measured against.
SELECT customer_id,
       (DATE '2024-10-01' - max(order_date) FILTER (order_date < '2024-10-01'))::INT
           AS recency_days,
       bool_or(order_date BETWEEN '2024-10-01' AND '2024-12-31') AS bought_again
FROM $sold_orders
GROUP BY customer_id
HAVING min(order_date) < '2024-10-01'
