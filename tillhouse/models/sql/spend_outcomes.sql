-- What the spend prediction is measured against.
SELECT customer_id,
       sum(if(order_date BETWEEN '2024-07-01' AND '2024-09-30', amount, 0))::DECIMAL(20, 2)
           AS previous_revenue,
       sum(if(order_date BETWEEN '2024-10-01' AND '2024-12-31', amount, 0))::DECIMAL(20, 2)
           AS actual_revenue
FROM $sold_orders
GROUP BY customer_id
HAVING min(order_date) < '2024-10-01'
